"""Shaping computed results into the report tables.

Typed marts cast to the database column types and stamp the run time;
numbering assigns the serial id; the upsert merges fresh segments into the
published table by customer key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_row_number
from tillroll.schema import SEGMENT_LABEL_MAX_LENGTH, TYPED_RULE_COLUMNS, TYPED_SEGMENT_COLUMNS


def _stamp(created_at) -> F.Column:
    """The run time as a timestamp; text or naive datetimes are read as UTC."""
    if created_at is None:
        return F.current_timestamp()
    if isinstance(created_at, str):
        created_at = dt.datetime.fromisoformat(created_at)
    if created_at.tzinfo is None:
        created_at = created_at.replace(tzinfo=dt.timezone.utc)
    return F.lit(created_at).cast("timestamp")


def _fit(column: str, type_name: str) -> F.Column:
    """Cast that rounds half up, once, to the target scale; null when the value does not fit."""
    return F.col(column).try_cast(type_name)


def _ids(df: DataFrame) -> list[str]:
    return ["id"] if "id" in df.columns else []


def typed_segments(segments: DataFrame, created_at=None, customer_type: str = "int") -> DataFrame:
    """Segment rows cast to the report types, with created_at on every row; ids are kept."""
    types = TYPED_SEGMENT_COLUMNS | {"customer_id": customer_type}
    cols = [_fit(name, t).alias(name) for name, t in types.items() if name != "customer_segment"]
    label = F.col("customer_segment")
    fitted_label = F.when(F.length(label) <= SEGMENT_LABEL_MAX_LENGTH, label)
    return segments.select(*_ids(segments), *cols, fitted_label.alias("customer_segment"), _stamp(created_at).alias("created_at"))


def typed_rules(rules: DataFrame, created_at=None) -> DataFrame:
    """Rule rows with metrics rounded half up to decimal(10,6), names sorted, created_at stamped; ids are kept."""
    cols = []
    for name, t in TYPED_RULE_COLUMNS.items():
        cols.append(F.array_sort(name).alias(name) if t.startswith("array") else _fit(name, t).alias(name))
    return rules.select(*_ids(rules), *cols, _stamp(created_at).alias("created_at"))


def numbered(df: DataFrame, order_by=("customer_id",), name: str = "id") -> DataFrame:
    """Serial ids 1..n in `order_by` order, the same for any partitioning."""
    return with_row_number(df, [F.col(c).asc() for c in order_by], name)


UPSERT_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "customer_segment")


def upsert_segments(published: DataFrame, fresh: DataFrame, created_at=None) -> DataFrame:
    """Fresh segments merged into the published table by customer.

    Published rows without a customer are dropped, and a customer stored on
    several rows keeps the row with the largest id (chosen with a map-side
    combined `max_by`, not a sort). A customer in `fresh` takes the fresh
    values, with updated = true; any other keeps its published values.
    created_at is the run time where a value is new, and stays where all are
    as published. Customers keep their ids, new ones get the next.
    """
    values = UPSERT_COLUMNS[1:]
    types = {f.name: f.dataType for f in fresh.schema.fields}
    known = published.where(F.col("customer_id").isNotNull())
    known = known.groupBy("customer_id").agg(F.max_by(F.struct("id", *values, "created_at"), "id").alias("old"))
    known = known.select("customer_id", "old.id", F.col("old"))
    added = numbered(fresh.select("customer_id").join(known, "customer_id", "left_anti"), name="place")
    last = published.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last_id"))  # one row
    added = added.crossJoin(F.broadcast(last)).select("customer_id", (F.col("last_id") + F.col("place")).alias("new_id"))
    new = fresh.select("customer_id", F.struct(*values).alias("new"))
    merged = known.join(new, "customer_id", "full_outer").join(added, "customer_id", "left")
    updated = F.col("new").isNotNull()
    same = [F.col(f"old.{v}").cast(types[v]).eqNullSafe(F.col(f"new.{v}")) for v in values]
    changed = updated & ~(F.col("id").isNotNull() & reduce(Column.__and__, same))
    return merged.select(
        F.coalesce("id", "new_id").cast("long").alias("id"),
        "customer_id",
        *[F.when(updated, F.col(f"new.{v}")).otherwise(F.col(f"old.{v}").cast(types[v])).alias(v) for v in values],
        F.when(changed, _stamp(created_at)).otherwise(F.col("old.created_at")).alias("created_at"),
        updated.alias("updated"),
        changed.alias("changed"),
    )
