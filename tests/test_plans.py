import pytest

from tests.helpers import landing_rows
from tillroll.plans import jobs

# Made-up landing lines: two products bought together by seven customers.
LINES = [("INV-%d" % i, c, c.lower(), 1, "10", "2024-01-%02d" % (1 + i % 9), str(100 + i % 7)) for i in range(30) for c in ("A-1", "B-2")]


def test_command_line_refresh_and_ingest(spark, scratch, capsys):
    from tillroll.__main__ import main

    raw = landing_rows(spark, LINES)
    raw.write.parquet(f"{scratch}/landing/day1")
    assert main(["refresh", "--landing", f"{scratch}/landing", "--format", "parquet", "--target", f"{scratch}/marts"], spark) == 0
    assert "customer_segmentation\t7" in capsys.readouterr().out
    args = ["ingest", "--landing", f"{scratch}/landing", "--history", f"{scratch}/history", "--checkpoint", f"{scratch}/ckpt", "--format", "parquet"]
    assert main(args, spark) == 0 and main(args, spark) == 0
    assert spark.read.parquet(f"{scratch}/history").count() == 60


@pytest.fixture()
def tables(spark, scratch):
    """A folder with the landing lines."""
    landing_rows(spark, LINES).write.parquet(f"{scratch}/tables/invoice_lines.parquet")
    return f"{scratch}/tables"


def plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_reports_read_the_refreshed_tables(spark, scratch, tables):
    from tillroll.__main__ import main
    from tillroll.operators import reports

    args = ["refresh", "--landing", f"{tables}/invoice_lines.parquet", "--format", "parquet", "--target", f"{scratch}/marts", "--for-reports"]
    assert main(args, spark) == 0
    rules, segments = (spark.read.parquet(f"{scratch}/marts/{t}") for t in ("market_basket_analysis", "customer_segmentation"))
    assert [r.id for r in reports.top_rules(rules).collect()] == [1, 2]
    assert reports.top_customers(segments).count() == 7
    assert sorted(r.id for r in segments.collect()) == list(range(1, 8))
    reports.segment_spend(segments).collect()


def test_upsert_in_place_twice(spark, tables):
    published = f"{tables}/segment_mart.parquet"
    old = [(4, 100, 1, 1, "At Risk"), (9, 555, 2, 3, "Champions")]
    df = spark.createDataFrame(old, "id long, customer_id long, recency int, frequency int, customer_segment string")
    df = df.selectExpr("id", "customer_id", "recency", "frequency", "cast(5 as decimal(12,2)) as monetary", "customer_segment", "timestamp'2024-01-01' as created_at")
    df.write.parquet(published)
    first = jobs.upsert_segment_mart(spark, tables, published).collect()
    once = {r.customer_id: r.id for r in spark.read.parquet(published).collect()}
    assert sorted(first) == sorted(jobs.upsert_segment_mart(spark, tables, published).collect())
    again = spark.read.parquet(published)
    assert again.columns == df.columns and {r.customer_id: r.id for r in again.collect()} == once
    assert once == {100: 4, 555: 9} | {c: 9 + c - 100 for c in range(101, 107)}


def test_lines_are_read_once(spark, tables):
    for job in (jobs.stage_counts, jobs.basket_size_profile):
        assert plan(job(spark, tables)).count("FileScan parquet") == 1


def test_date_ranges_reach_the_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # show all pushed filters
    lines = jobs.cleaned_between(spark, tables, "2024-01-02", "2024-01-03")
    assert "GreaterThanOrEqual(invoice_date,2024-01-02)" in plan(lines) and "LessThan(invoice_date,2024-01-04)" in plan(lines)
    assert {str(r.invoice_date) for r in lines.collect()} == {"2024-01-02", "2024-01-03"}


def test_sample_is_taken_before_baskets_are_grouped(spark, tables):
    from tillroll.operators import mining

    seen = []
    real, mining.association_rules = mining.association_rules, lambda rows, *_: seen.append(rows) or rows
    try:
        jobs.sampled_association_rules(spark, tables)
    finally:
        mining.association_rules = real
    optimized = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.index("Aggregate") < optimized.index("xxhash64")


def test_refresh_leaves_no_copy_of_the_lines(spark, scratch, tables):
    import pathlib

    from tillroll.sources.storage import checkpoint_dir

    folder = pathlib.Path(checkpoint_dir(spark).removeprefix("file:")) / "tables"
    before = set(folder.glob("*"))
    jobs.refresh_mart(spark, tables, f"{scratch}/marts").collect()
    assert set(folder.glob("*")) == before
