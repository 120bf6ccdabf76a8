import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import ARRIVED, landing_rows, rows_of
from tillroll.operators import cleaning
from tillroll.schema import STANDARD_COLUMNS
from tillroll.sources import daily
from tillroll.sources.landing import infer_landing_types, read_landing
from tillroll.sources.marts import read_keyed, replace_buckets, table_exists
from tillroll.streaming import ingest

# Made-up landing text with the awkward values the files carry.
RAW = [
    ("INV-1", "NDL-0001", " Udon, large", 2, " 1500", "2024-01-01", "101.0"),
    ("INV-1", "NDL-0002 ", 'Noodle "thin"', 1, "1100", "2024-01-01 07:51:00", "101"),
    ("INV-2", "SNK-0001", "", -1, "abc", "n/a", " "),
    ("INV-2", "SNK-0001", "Crème brûlée", 1, "200.0", "2024-01-02", None),
    (None, None, None, None, None, None, None),
]


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    import csv

    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_csv_binds_columns_by_header_name(spark, scratch):
    cols = ["invoice", "stock_code", "description", "quantity", "price", "invoice_date", "customer_id", "source_file", "arrived_at"]
    rows = [("INV-1", "A-1", " Apple", "2", "3000.0", "2024-01-01", "12.0", "lines_2024-01-01.csv", "2024-01-02 02:00:00")]
    write_csv(f"{scratch}/landing/a.csv", cols, rows)
    order = [8, 0, 6, 1, 5, 2, 4, 3, 7]
    write_csv(f"{scratch}/landing/b.csv", [cols[i] for i in order], [tuple(r[i] for i in order) for r in rows])
    inferred = {r.column_name: r.inferred_type for r in infer_landing_types(spark, f"{scratch}/landing/a.csv").collect()}
    assert inferred["quantity"] == "int" and inferred["customer_id"] == "double" and inferred["invoice"] == "string"
    got = read_landing(spark, f"{scratch}/landing").collect()
    assert len(got) == 2 and got[0] == got[1]
    assert got[0].description == " Apple" and got[0].quantity == 2 and got[0].arrived_at == ARRIVED
    with pytest.raises(AnalysisException):
        read_landing(spark, f"{scratch}/nothing-here/*.csv").count()


def test_daily_export_round_trip(spark, scratch):
    std = cleaning.standardize(landing_rows(spark, RAW + RAW[:1]))
    daily.write_daily(std, f"{scratch}/daily")
    back = daily.read_daily(spark, f"{scratch}/daily").drop("day")
    assert rows_of(back) == rows_of(std)
    counts = rows_of(daily.daily_line_counts(spark, f"{scratch}/daily"))
    assert counts == [(dt.date(2024, 1, 1), 3), (dt.date(2024, 1, 2), 1), (None, 2)]
    assert os.path.isdir(f"{scratch}/daily/day=2024-01-01")


def test_stream_ingest_restarts_without_duplicates(spark, scratch):
    cols = ["invoice", "stock_code", "description", "quantity", "price", "invoice_date", "customer_id", "source_file", "arrived_at"]
    day1 = [("INV-1", "A-1", "Apple", "1", "10", "2024-01-01", "1", "lines_2024-01-01.csv", "2024-01-02 02:00:00")] * 2
    day1 += [("INV-1", "DELIVERY", "Fee", "1", "5", "2024-01-01", "", "lines_2024-01-01.csv", "2024-01-02 02:00:00")]
    day2 = [("INV-0", "B-2", "Bread", "1", "3", "2023-12-01", "2", "lines_2024-01-02.csv", "2024-01-03 02:00:00")]
    landing, history, ckpt = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/ckpt"
    write_csv(f"{landing}/lines_2024-01-01.csv", cols, day1)
    ingest.ingest_new_files(spark, landing, history, ckpt)
    ingest.ingest_new_files(spark, landing, history, ckpt)
    assert spark.read.parquet(history).count() == 2
    # The second file lists its columns in another order; they are bound by name.
    order = [8, 3, 0, 7, 6, 1, 5, 2, 4]
    write_csv(f"{landing}/lines_2024-01-02.csv", [cols[i] for i in order], [tuple(r[i] for i in order) for r in day2])
    ingest.ingest_new_files(spark, landing, history, ckpt)
    got = spark.read.parquet(history)
    assert got.count() == 3 and got.where(F.col("invoice_date") == F.lit(dt.date(2023, 12, 1))).count() == 1
    assert sorted(r.batch_id for r in got.select("batch_id").distinct().collect()) == [0, 1]
    batch = cleaning.keep(cleaning.standardize(read_landing(spark, landing)), cleaning.CLEANING_RULES).select(*STANDARD_COLUMNS)
    assert rows_of(ingest.read_history(spark, history)) == rows_of(batch)
    log = f"{scratch}/log"
    ingest.log_file_quality(spark, landing, log, f"{scratch}/ckpt2")
    ingest.log_file_quality(spark, landing, log, f"{scratch}/ckpt2")
    quality = {r.source_file: (r.loaded_lines, r.clean_lines, r.rejected_lines, r.anonymous_lines) for r in ingest.file_quality(spark, log).collect()}
    assert quality == {"lines_2024-01-01.csv": (3, 2, 1, 0), "lines_2024-01-02.csv": (1, 1, 0, 0)}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_replayed_micro_batch_adds_no_rows(spark, scratch, fmt):
    cols = ["invoice", "stock_code", "description", "quantity", "price", "invoice_date", "customer_id", "source_file", "arrived_at"]
    day = [("INV-1", "A-1", "Apple", "1", "10", "2024-01-01", "1", "lines_2024-01-01.csv", "2024-01-02 02:00:00")] * 3
    landing, history, ckpt = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/ckpt"
    if fmt == "csv":
        write_csv(f"{landing}/lines_2024-01-01.csv", cols, day)
    else:
        landing_rows(spark, [r[:3] + (int(r[3]),) + r[4:7] for r in day]).coalesce(1).write.parquet(f"{landing}/day1")
    ingest.ingest_new_files(spark, landing, history, ckpt, fmt=fmt)
    first_files = set(os.listdir(glob.glob(f"{history}/*/batch_id=0")[0]))
    # Forget that batch 0 finished, as after a crash between writing and committing it:
    # the restart runs batch 0 again and must replace, not add to, its rows.
    for name in ("0", ".0.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    ingest.ingest_new_files(spark, landing, history, ckpt, fmt=fmt)
    assert set(os.listdir(glob.glob(f"{history}/*/batch_id=0")[0])) != first_files
    assert ingest.read_history(spark, history).count() == 3


SHOP = ["StockCode", "Description", "Price", "Quantity", "Invoice", "InvoiceDate", "Customer ID"]


def test_files_with_other_headers(spark, scratch):
    # Made-up lines: a line break, an empty and a missing description.
    with_break = ("A-1", "Two\nlines", "3", "2", "INV-1", "2024-01-01", "7.0")
    os.makedirs(f"{scratch}/shop")
    write_csv(f"{scratch}/shop/a.csv", SHOP, [with_break])
    order = [0, 1, 2, 4, 3, 5, 6]
    with open(f"{scratch}/shop/b.csv", "w") as f:
        f.write(",".join(SHOP[i] for i in order) + '\nB-2,"",1,INV-2,5,2024-01-02,\nB-3,,1,INV-2,5,2024-01-02,8\n')
    rows = {r.stock_code: r for r in read_landing(spark, f"{scratch}/shop").collect()}
    assert (rows["A-1"].description, rows["B-2"].description, rows["B-3"].description) == ("Two\nlines", "", None)
    assert (rows["B-2"].quantity, rows["B-2"].invoice, rows["B-2"].customer_id) == (5, "INV-2", None)
    assert rows["A-1"].source_file != rows["B-2"].source_file == rows["B-3"].source_file and rows["A-1"].arrived_at
    write_csv(f"{scratch}/other/c.csv", [*SHOP[:-1], "Colour"], [with_break])
    with pytest.raises(ValueError):
        read_landing(spark, f"{scratch}/other")
    os.makedirs(f"{scratch}/none")
    with pytest.raises(FileNotFoundError):
        read_landing(spark, f"{scratch}/none")


def test_old_files_and_two_folders_feed_one_history(spark, scratch):
    line = ("A-1", "Apple", "3", "2", "INV-1", "2024-01-01", "7")
    for folder in ("north", "south"):
        write_csv(f"{scratch}/{folder}/new.csv", SHOP, [line])
        ingest.ingest_new_files(spark, f"{scratch}/{folder}", f"{scratch}/history", f"{scratch}/from-{folder}")
    assert ingest.read_history(spark, f"{scratch}/history").count() == 2
    write_csv(f"{scratch}/north/old.csv", SHOP, [line])
    month_ago = os.path.getmtime(f"{scratch}/north/new.csv") - 30 * 86400
    os.utime(f"{scratch}/north/old.csv", (month_ago, month_ago))
    ingest.ingest_new_files(spark, f"{scratch}/north", f"{scratch}/history", f"{scratch}/from-north")
    assert ingest.read_history(spark, f"{scratch}/history").count() == 3


def test_daily_export_keeps_line_breaks(spark, scratch):
    # Made-up description with a line break.
    lines = cleaning.standardize(landing_rows(spark, [("INV-1", "A-1", "Two\nlines", 1, "3", "2024-01-01", "7")]))
    daily.write_daily(lines, f"{scratch}/daily")
    assert rows_of(daily.read_daily(spark, f"{scratch}/daily").drop("day")) == rows_of(lines)


def test_texts_like_the_null_mark_survive_the_daily_files(spark, scratch):
    names = ["\\N", "\\\\N", "N", "\\n", "", None]
    lines = cleaning.standardize(landing_rows(spark, [(f"i{k}", "P1", name, 1, "1", "2024-01-01", "1") for k, name in enumerate(names)]))
    daily.write_daily(lines, f"{scratch}/daily")
    assert {r.invoice: r.description for r in daily.read_daily(spark, f"{scratch}/daily").collect()} == {f"i{k}": name for k, name in enumerate(names)}


def test_only_changed_buckets_are_written(spark, scratch):
    path, files = f"{scratch}/keyed", lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/keyed/bucket=*/*.parquet")}
    assert not table_exists(spark, path)
    rows = spark.range(500).selectExpr("id as customer_id", "0 as value")
    replace_buckets(rows, path, "customer_id")
    before = files()
    replace_buckets(rows.selectExpr("customer_id", "if(customer_id = 7, 1, 0) as value", "customer_id = 7 as changed"), path, "customer_id", "changed")
    assert table_exists(spark, path) and len(before.items() - files().items()) == 1
    assert {tuple(r) for r in read_keyed(spark, path).collect()} == {(i, int(i == 7)) for i in range(500)}


def test_daily_files_are_compressed(spark, scratch):
    lines = cleaning.standardize(landing_rows(spark, [("INV-1", "A-1", "a", 1, "1", "2024-01-01", "1", "f.csv", None)]))
    daily.write_daily(lines, f"{scratch}/daily")
    files = glob.glob(f"{scratch}/daily/day=*/part-*")
    assert files and all(f.endswith(".csv.gz") for f in files)


def test_compressed_landing_files_are_read_by_their_header(spark, scratch):
    rows = spark.createDataFrame([("1", "INV-1", "A-1", "a", "2", "2024-01-01", "7")], "Price string, Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, `Customer ID` string")
    rows.write.option("header", True).option("compression", "gzip").csv(f"{scratch}/shop")
    row = read_landing(spark, f"{scratch}/shop").first()
    assert (row["invoice"], row["price"], row["quantity"], row["customer_id"]) == ("INV-1", "1", 2, "7")
