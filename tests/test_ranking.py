import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.tiles import tile_from_position
from tillroll.operators.ranking import with_ntile, with_positions, with_row_number


def test_tile_formula_matches_ntile_for_small_sizes(spark):
    for n in range(1, 61):
        df = spark.range(n).withColumn("size", F.lit(n))
        got = [r[0] for r in df.orderBy("id").select(tile_from_position(F.col("id"), F.col("size"), 5)).collect()]
        want = [r[0] for r in df.select(F.ntile(5).over(Window.orderBy("id"))).orderBy("id").collect()]
        assert got == sorted(want), n
    seven = [r[0] for r in spark.range(7).select(tile_from_position(F.col("id"), F.lit(7), 5)).collect()]
    assert seven == [1, 1, 2, 2, 3, 4, 5]


def _builtin(df, order, name):
    return df.withColumn(name, F.ntile(5).over(Window.orderBy(*order)))


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), min_size=1, max_size=80),
    ranges=st.integers(min_value=1, max_value=9),
)
def test_distributed_ntile_equals_builtin(spark, values, ranges):
    rows = [(i, v) for i, v in enumerate(values)]
    random.Random(len(rows)).shuffle(rows)
    df = spark.createDataFrame(rows, "customer_id long, metric int").repartition(3)
    for order in (
        [F.col("metric").desc_nulls_last(), F.col("customer_id").asc()],
        [F.col("metric").asc_nulls_first(), F.col("customer_id").asc()],
    ):
        got = {r["customer_id"]: r["t"] for r in with_ntile(df, order, "t", 5, ranges=ranges).collect()}
        want = {r["customer_id"]: r["t"] for r in _builtin(df, order, "t").collect()}
        assert got == want


def test_grouped_positions_and_row_numbers(spark):
    rows = [(g, i, (i * 7) % 5) for g in ("a", "b", "c") for i in range(40 if g != "c" else 3)]
    df = spark.createDataFrame(rows, "g string, customer_id long, metric int")
    order = [F.col("metric").asc(), F.col("customer_id").asc()]
    got = with_positions(df, order, partition_by=["g"], position="pos", size="n", ranges=5)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1)
    assert sorted((r.g, r.customer_id, r.pos) for r in got.collect()) == sorted(
        (r.g, r.customer_id, r.pos) for r in want.collect()
    )
    sizes = {(r.g, r.n) for r in got.collect()}
    assert sizes == {("a", 40), ("b", 40), ("c", 3)}
    numbered = with_row_number(df, [F.col("customer_id"), F.col("g")], ranges=4)
    ids = [r.id for r in numbered.orderBy("customer_id", "g").collect()]
    assert ids == list(range(1, len(rows) + 1))


def test_empty_input(spark):
    df = spark.createDataFrame([], "customer_id long, metric int")
    assert with_ntile(df, [F.col("metric"), F.col("customer_id")], "t").count() == 0


def test_hot_metric_value_is_spread_over_ranges(spark):
    # Nine in ten customers share one frequency; the unique tie-breaker in the
    # ordering key still splits them over all range partitions.
    df = spark.range(20000).select(
        F.col("id").alias("customer_id"), F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(1).alias("frequency")
    )
    order = [F.col("frequency").asc(), F.col("customer_id").asc()]
    sizes = [r[1] for r in df.repartitionByRange(8, *order).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 0.25 * 20000
    tiles = with_ntile(df, order, "f_score", ranges=8).groupBy("f_score").count().collect()
    assert sorted(r["count"] for r in tiles) == [4000] * 5
