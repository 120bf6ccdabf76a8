"""Fingerprints of texts: the k smallest hashes of their word shingles, in SQL functions only.

The k smallest hashes of a set are a random sample of it that any two sets take alike. So the
fingerprint of parts put together comes from the parts' fingerprints, and two fingerprints tell
how much their sets have in common and how large they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes in a fingerprint. Resemblance is off by 0.04 on average at most.
SIZE = 128
#: Rows of neighbouring ids that one task handles together, and the most such ranges.
RANGE_ROWS, RANGES = 1000, 1 << 15

_SPACE = " \t\n\x0b\f\r"


def fingerprint(text: Column, n: int = 5, k: int = SIZE) -> Column:
    """The k smallest distinct hashes of the text's runs of n words, in ascending order.

    Words are split at ASCII white space. A text of fewer than n words counts as one run; a text
    without words, or null, gives an empty array.
    """
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    hashes = F.transform(F.split(bare, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - n, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(n)]))

    # Bound as a lambda's variable, the words are hashed once and not for each shingle.
    runs = F.flatten(F.transform(F.array(hashes), shingles))
    return F.when(bare == "", F.array().cast("array<bigint>")).otherwise(smallest(runs, k))


def smallest(hashes: Column, k: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(rows: DataFrame, by: list[str], column: str, k: int = SIZE) -> DataFrame:
    """One fingerprint for each group of fingerprints, as if made from all the group's texts.

    Each task cuts a group to its k smallest hashes before any are moved.
    """
    each = rows.select(*by, F.explode_outer(column).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last()))
    kept = each.withColumn("_place", place).where(F.col("_place") <= k)
    return kept.groupBy(*by).agg(F.sort_array(F.collect_list("hash")).alias(column))


def distinct_shingles(prints: Column, k: int = SIZE) -> Column:
    """How many distinct shingles the text has: exact below k, else from the k-th smallest hash."""
    share = (F.element_at(prints, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(prints) < k, F.size(prints).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Shared shingles as a share of those in either text: 1 for two empty texts, 0 for one."""
    both = F.transform(
        F.array(F.struct(smallest(F.concat(a, b), k).alias("all"), F.array_intersect(a, b).alias("shared"))),
        lambda x: F.size(F.array_intersect(x["all"], x["shared"])) / F.size(x["all"]),
    )
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(both[0])


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """The share of a's shingles that b also has; 1 if a is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(smallest(F.concat(a, b), k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def with_next(rows: DataFrame, columns: dict[str, Column], key: str = "doc_id", ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds `columns`, and as next_<name> their values in the row that follows by `key`.

    The last row is followed by the first. Null keys come first, rows of equal keys in the order
    of `ties`. Rows are dealt out by ranges of keys; the first row of a range also goes to the end
    of the range before, so that no task needs more than its own range.
    """
    ids = rows.agg(F.count("*").alias("rows"), F.count(key).alias("filled"), F.min(key).alias("first")).first()
    ranges = min(RANGES - 1, ids["rows"] // RANGE_ROWS)
    cuts = []
    if ranges:
        at = [i / (ranges + 1) for i in range(1, ranges + 1)]
        cuts = sorted(set(rows.agg(F.percentile_approx(key, at, 4 * RANGES)).first()[0]) - {ids["first"]})
    bounds = F.lit(cuts) if cuts else F.array()
    steps = F.lit([1 << i for i in reversed(range(max(1, len(cuts).bit_length())))])
    part = F.lit(0)
    if cuts:  # binary search for the number of cuts up to the key
        part = F.reduce(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col(key), at + step).otherwise(at))
    first = F.col(key).isNull() if ids["filled"] < ids["rows"] else F.col(key) == ids["first"]
    place = lambda part, guest: F.struct(part.alias("_part"), F.lit(guest).alias("_guest"))
    here, before = F.col("_part"), F.col("_part") - 1
    opens = (here > 0) & (F.get(bounds, before) == F.col(key))
    places = F.array(place(here, 0), F.when(opens, place(before, 1)), F.when(first, place(F.lit(len(cuts)), 2)))
    dealt = rows.withColumn("_part", part).withColumn("_to", F.explode(F.array_compact(places)))
    dealt = dealt.select(*rows.columns, "_to.*").repartition("_part").withColumns(columns)
    order = Window.partitionBy("_part").orderBy("_guest", key, *ties)
    found = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where("_guest = 0").drop("_part", "_guest")
