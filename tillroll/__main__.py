"""Command line for scheduled runs, e.g. with spark-submit.

    spark-submit -m tillroll refresh --landing s3a://shop/landing/ --target jdbc:postgresql://db/marts \\
        --user-env MART_USER --password-env MART_PASSWORD
    spark-submit -m tillroll ingest --landing s3a://shop/landing/ --history s3a://shop/history/ \\
        --checkpoint s3a://shop/checkpoints/ingest

`refresh` rebuilds both report tables from all landing files; `ingest` appends
the clean lines of files that arrived since the last run. Credentials are read
from the environment variables named on the command line, never from flags.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild both report tables from all landing files")
    refresh.add_argument("--landing", required=True, help="folder or glob of landing files")
    refresh.add_argument("--format", default="csv", help="landing file format (csv or parquet)")
    refresh.add_argument("--target", required=True, help="folder for Parquet tables, or a JDBC URL")
    refresh.add_argument("--user-env", help="environment variable holding the database user")
    refresh.add_argument("--password-env", help="environment variable holding the database password")
    refresh.add_argument("--driver", help="class of the JDBC driver, if Spark can't tell it from the URL")
    refresh.add_argument("--for-reports", action="store_true", help="write ids, rounded values and the run time too")
    refresh.add_argument("--min-support", type=float, default=0.005)
    refresh.add_argument("--min-confidence", type=float, default=0.05)
    ingest = sub.add_parser("ingest", help="append clean lines of newly arrived landing files")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--history", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--format", default="csv")
    ingest.add_argument("--max-files-per-trigger", type=int)
    return parser


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    if args.command == "refresh":
        from tillroll.plans.refresh import refresh_marts
        from tillroll.sources.landing import read_landing

        properties = {}
        if args.user_env:
            properties["user"] = os.environ[args.user_env]
        if args.password_env:
            properties["password"] = os.environ[args.password_env]
        if args.driver:
            properties["driver"] = args.driver
        written = refresh_marts(
            spark,
            read_landing(spark, args.landing, args.format),
            args.target,
            properties or None,
            args.min_support,
            args.min_confidence,
            for_reports=args.for_reports,
        )
        for row in written.collect():
            print(f"{row.table_name}\t{row.row_count}")
    else:
        from tillroll.streaming.ingest import ingest_new_files

        ingest_new_files(
            spark, args.landing, args.history, args.checkpoint, args.format, args.max_files_per_trigger
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
