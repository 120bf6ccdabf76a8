"""Reading the daily landing files of invoice lines.

Files are bound to the declared landing schema by their header names, never
by column position, so a file whose columns come in another order gives the
same rows. Values keep their landed text; typing happens in `standardize`.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import LANDING_SCHEMA

# CSV options that keep text exactly as landed: no trimming, pandas-style
# doubled quotes, and a quoted empty field read back as an empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def bind_by_name(raw: DataFrame, schema=LANDING_SCHEMA) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    A missing column is an error rather than a silent shift of the others.
    """
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"landing data lacks columns {missing}; found {raw.columns}")
    return raw.select(
        [F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


# Landing files: a line break in a field stays in it, and only an unquoted empty field is null.
LANDING_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0001"}
HEADERS_AT_ONCE = 32


def _plain(name: str) -> str:
    """A column name without case, spaces and marks: StockCode and stock_code are the same."""
    return "".join(c for c in name.lower() if c.isalnum())


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file, which may be compressed (`.gz`, `.bz2`)."""
    path, conf = spark._jvm.org.apache.hadoop.fs.Path(file), spark._jsc.hadoopConfiguration()
    stream = path.getFileSystem(conf).open(path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = codec.createInputStream(stream) if codec else stream
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return tuple(next(csv.reader([(reader.readLine() or "").lstrip("\ufeff")]), ()))
    finally:
        reader.close()


def _bound(rows: DataFrame, header: tuple[str, ...], columns: dict[str, str] | None) -> DataFrame:
    """Rows of files with one header under the landing schema's names and types."""
    known = {_plain(f.name): f.name for f in LANDING_SCHEMA.fields}
    names = [(columns or {}).get(h) or known.get(_plain(h)) for h in header]
    held = {"source_file": F.col("_metadata.file_path"), "arrived_at": F.col("_metadata.file_modification_time")}
    held |= {name: F.col(f"_c{i}") for i, name in enumerate(names)}
    missing = [f.name for f in LANDING_SCHEMA.fields if f.name not in held]
    if missing or None in names or len(set(names)) < len(names):
        raise ValueError(f"landing file columns {list(header)} lack {missing} or are unknown or repeated")
    return rows.select([held[f.name].cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields])


def read_files(
    spark: SparkSession, files: list[str], fmt: str = "csv", columns: dict[str, str] | None = None, line_breaks: bool = True
) -> DataFrame:
    """The given landing files as one table; see `read_landing`.

    Each CSV file's header is read once, many at a time, and files with the same header are read together.
    """
    if not files:
        raise FileNotFoundError("no landing file")
    if fmt != "csv":
        return bind_by_name(spark.read.format(fmt).load(files))
    alike: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, header in zip(files, pool.map(lambda file: _header(spark, file), files), strict=True):
            alike.setdefault(header, []).append(file)
    options = LANDING_OPTIONS | {"multiLine": str(line_breaks).lower()}
    parts = []
    for header, same in alike.items():
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        parts.append(_bound(spark.read.options(**options).schema(schema).csv(same), header, columns))
    return reduce(DataFrame.unionByName, parts)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The paths of all files under `path`, a folder that is searched recursively or a glob."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")


def read_landing(
    spark: SparkSession, path: str, fmt: str = "csv", columns: dict[str, str] | None = None, line_breaks: bool = True
) -> DataFrame:
    """All landing files under `path` (a folder, searched recursively, or a glob) as one table.

    Columns are taken by each file's own header, in any order; case, spaces and underscores in
    names don't matter, and `columns` gives the landing name of headers that are called otherwise.
    Where files don't have them, source_file is the file's path and arrived_at its modification
    time. A header that is unknown or lacks a column raises, as does a path without files.

    With `line_breaks` CSV fields may hold some, which makes each file one task. Without, large
    files are split.
    """
    listed = list_files(spark, path)
    files = [r["path"] for r in listed.collect()] if fmt == "csv" else listed.take(1)
    if not files:
        raise FileNotFoundError(f"no landing file in {path}")
    if fmt == "csv":
        return read_files(spark, files, fmt, columns, line_breaks)
    return bind_by_name(spark.read.format(fmt).option("recursiveFileLookup", "true").load(path))


def infer_landing_types(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Column types Spark's CSV schema inference derives from the landing files.

    Inference costs an extra pass over the sampled data, which is why
    `read_landing` binds to the declared schema instead. One row per column:
    column_name, inferred_type.
    """
    inferred = (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )
    rows = [(f.name, f.dataType.simpleString()) for f in inferred.schema.fields]
    return spark.createDataFrame(rows, "column_name string, inferred_type string")
