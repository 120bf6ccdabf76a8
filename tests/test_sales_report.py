"""The daily sales report over made-up landing files that come in several deliveries."""

import glob
import os

from tests.helpers import landing_rows
from tillroll.streaming.sales import read_sales_report, update_sales_report

FIRST = [
    ("A1", "P1", "pen", 2, "10", "2024-01-01", "7.0"),
    ("A1", "P1", "pen", 2, "10", "2024-01-01", "7.0"),
    ("A2", "P2", "ink", None, "5", "2024-01-02", None),
    ("A3", "P2", "ink", 1, "0", "2024-01-02", "8"),
]
LATE = [
    ("A1", "P3", "pad", -1, "4", "2024-01-01", "7"),
    ("A9", "P3", "pad", 3, "4", "2024-01-01", "9"),
    (None, "P1", "pen", 1, "10", "n/a", None),
]


def test_report_follows_deliveries_and_replays(spark, scratch):
    def deliver(name, rows):
        landing_rows(spark, rows).write.parquet(f"{scratch}/landing/{name}")

    def run():
        update_sales_report(spark, f"{scratch}/landing", f"{scratch}/sales", f"{scratch}/report", f"{scratch}/checkpoint", fmt="parquet")
        return {str(r.day): (r.invoices, r.customers, r.units, r.revenue and float(r.revenue)) for r in read_sales_report(spark, f"{scratch}/report").collect()}

    files = lambda day: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/report/day={day}/*")}
    deliver("first", FIRST)
    first = {"2024-01-01": (1, 1, 4, 40.0), "2024-01-02": (1, 0, None, None)}
    assert run() == first
    assert run() == first  # nothing new
    untouched, touched = files("2024-01-02"), files("2024-01-01")
    deliver("late", LATE)
    both = {**first, "2024-01-01": (2, 2, 6, 48.0), "None": (0, 0, 1, 10.0)}
    assert run() == both
    assert files("2024-01-02") == untouched and not files("2024-01-01").keys() & touched.keys()

    # The last micro-batch runs again, as after a failure before its end was recorded.
    last = max(glob.glob(f"{scratch}/checkpoint/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    for record in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):
        if os.path.exists(record):
            os.remove(record)
    assert run() == both
