"""Frequent itemsets and single-consequent association rules.

Single codes and pairs are counted with DataFrames. Larger itemsets come from
MLlib's parallel FP-growth, over the few baskets and codes that can still hold
one. Rules, their metrics and their product names are then derived with
DataFrame joins:

* N is the number of baskets mined and n(X) the number holding all of X;
* X is frequent when n(X) >= ceil(min_support * N) in double arithmetic;
* for X -> y: support = n(X+y) / N, confidence = n(X+y) / n(X),
  lift = confidence * N / n(y).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import Scratch, checkpointed

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.05

RULE_COLUMNS = ("antecedent", "consequent", "confidence", "lift", "support")


def frequent_itemsets(
    basket_rows: DataFrame,
    min_support: float = MIN_SUPPORT,
    num_partitions: int | None = None,
) -> DataFrame:
    """Every non-empty itemset reaching `min_support`: items (sorted) and freq."""
    counted = _mine(basket_rows, min_support, num_partitions)[0]
    return counted


def _pairs(basket_rows: DataFrame) -> DataFrame:
    """a and b for every two codes a < b of a basket, made a code at a time."""
    firsts = basket_rows.select("items", F.posexplode("items").alias("place", "a"))
    return firsts.select("a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b"))


def _linked_codes(pairs: DataFrame) -> list[str]:
    """The codes that make three pairs with two others."""
    second, third = pairs.select(F.col("a").alias("b"), F.col("b").alias("c")), pairs.select("a", F.col("b").alias("c"))
    threes = pairs.select("a", "b").join(second, "b").join(third, ["a", "c"])
    return [r["code"] for r in threes.select(F.explode(F.array("a", "b", "c")).alias("code")).distinct().collect()]


def _mine(basket_rows: DataFrame, min_support: float, num_partitions: int | None):
    """Counts itemsets; returns (itemsets, basket count as a one-row DataFrame).

    Baskets are first cut to frequent codes. All pairs of a frequent itemset are
    frequent too, so each code of an itemset of three or more is one of three codes that
    are frequent two by two. FP-growth reads the baskets that hold three such codes or
    more, without their other codes.
    The baskets are persisted for the whole mining pass and the itemsets are
    checkpointed once, so later uses read them back.
    """
    spark = basket_rows.sparkSession
    items = basket_rows.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with Scratch(spark) as scratch:
            baskets_count = items.count()
            least = max(1, math.ceil(float(min_support) * baskets_count))
            codes = items.select(F.explode("items").alias("code")).groupBy("code").agg(F.count("*").alias("freq"))
            codes = scratch.table(codes.where(F.col("freq") >= least))
            frequent = [r["code"] for r in codes.collect()]
            kept = items.select(F.sort_array(F.filter("items", lambda code: code.isin(frequent))).alias("items"))
            kept = kept.where(F.size("items") >= 2)
            pairs = scratch.table(_pairs(kept).groupBy("a", "b").agg(F.count("*").alias("freq")).where(F.col("freq") >= least))
            inner = _linked_codes(pairs)
            linked = kept.select(F.filter("items", lambda code: code.isin(inner)).alias("items"))
            linked = scratch.table(linked.where(F.size("items") >= 3))
            itemsets = codes.select(F.array("code").alias("items"), "freq").union(pairs.select(F.array("a", "b"), "freq"))
            left = linked.count()
            if left >= least:
                # Half a basket less than `least` gives the same threshold, whatever the division rounds to.
                params = {"itemsCol": "items", "minSupport": (least - 0.5) / left, "minConfidence": 0.0}
                if num_partitions:
                    params["numPartitions"] = int(num_partitions)
                larger = FPGrowth(**params).fit(linked).freqItemsets.where(F.size("items") >= 3)
                itemsets = itemsets.union(larger.select(F.array_sort("items"), F.col("freq").cast("long")))
            itemsets = checkpointed(itemsets)
    finally:
        items.unpersist()
    total = spark.range(1).select(F.lit(baskets_count).cast("long").alias("baskets"))
    return itemsets, total


def rules_from_itemsets(
    itemsets: DataFrame, total: DataFrame, min_confidence: float = MIN_CONFIDENCE, positive: bool = False
) -> DataFrame:
    """Single-consequent rules X -> y from the frequent itemsets.

    Every itemset Z of two or more codes yields one candidate per member y
    with X = Z minus y; n(X) and n(y) are looked up by joining the itemsets
    on their sorted arrays. Antecedent and consequent are sorted arrays.
    `positive` keeps rules with lift above one, compared in whole numbers:
    n(X+y) * N > n(X) * n(y).
    """
    whole = itemsets.where(F.size("items") >= 2).select(
        F.col("items").alias("whole"), F.col("freq").alias("n_whole"), F.explode("items").alias("y")
    )
    whole = whole.withColumn("antecedent", F.array_remove("whole", F.col("y")))
    left = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_left"))
    single = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("y"), F.col("freq").alias("n_y")
    )
    joined = whole.join(left, "antecedent").join(single, "y").crossJoin(F.broadcast(total))
    if positive:
        exact = lambda name: F.col(name).cast("decimal(19,0)")
        joined = joined.where(exact("n_whole") * exact("baskets") > exact("n_left") * exact("n_y"))
    confidence = F.col("n_whole") / F.col("n_left")
    rules = joined.select(
        "antecedent",
        F.array("y").alias("consequent"),
        confidence.alias("confidence"),
        (confidence * F.col("baskets") / F.col("n_y")).alias("lift"),
        (F.col("n_whole") / F.col("baskets")).alias("support"),
    )
    return rules.where(F.col("confidence") >= float(min_confidence))


def association_rules(
    basket_rows: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_partitions: int | None = None,
    positive: bool = False,
) -> DataFrame:
    """Rules X -> y mined from `basket_rows` (columns invoice, items); `positive` ones only if asked for."""
    itemsets, total = _mine(basket_rows, min_support, num_partitions)
    return rules_from_itemsets(itemsets, total, min_confidence, positive)


def name_rules(rules: DataFrame, lookup: DataFrame, broadcast: bool = False) -> DataFrame:
    """Adds antecedent_names and consequent_names: sorted distinct descriptions of each side.

    Both sides are exploded into (rule, side, code) rows and joined to the
    lookup once; a code with two descriptions contributes both. The metrics
    ride along as grouping keys, so no second join back to the rules is needed.
    `broadcast` sends the lookup to every task, for a lookup known to be small;
    by default Spark chooses by its size.
    """
    keys = list(rules.columns)
    sides = rules.select(*keys, F.lit(True).alias("is_left"), F.explode("antecedent").alias("stock_code")).unionByName(
        rules.select(*keys, F.lit(False).alias("is_left"), F.explode("consequent").alias("stock_code"))
    )
    named = sides.join(F.broadcast(lookup) if broadcast else lookup, "stock_code")
    grouped = named.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.when(F.col("is_left"), F.col("description")))).alias("antecedent_names"),
        F.array_sort(F.collect_set(F.when(~F.col("is_left"), F.col("description")))).alias("consequent_names"),
    )
    return grouped.select(
        "antecedent", "consequent", "antecedent_names", "consequent_names", "confidence", "lift", "support"
    )


def rules_mart(named_rules: DataFrame) -> DataFrame:
    """The published rule table: names of both sides and three metrics, no codes."""
    return named_rules.select(
        F.array_sort("antecedent_names").alias("antecedent_names"),
        F.array_sort("consequent_names").alias("consequent_names"),
        "confidence",
        "lift",
        "support",
    )


def filter_rules(rules: DataFrame, lift_above: float | None = None, confidence_above: float | None = None) -> DataFrame:
    """Rules with lift and/or confidence strictly above the given thresholds."""
    if lift_above is not None:
        rules = rules.where(F.col("lift") > lift_above)
    if confidence_above is not None:
        rules = rules.where(F.col("confidence") > confidence_above)
    return rules


def basket_analysis(
    lines: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_items: int = 2,
) -> DataFrame:
    """Clean lines to named rules: baskets, size filter, mining and names.

    The lines are read twice, each time with two columns, which costs less
    than keeping a copy of them. The (small) named rules are checkpointed.
    """
    from tillroll.operators.baskets import baskets, product_lookup

    rules = association_rules(baskets(lines, min_items), min_support, min_confidence)
    return checkpointed(name_rules(rules, product_lookup(lines)))


def cross_sell(rules: DataFrame, basket_rows: DataFrame) -> DataFrame:
    """Per basket, the consequents of rules whose antecedent the basket holds but whose consequent it lacks.

    Rules with one antecedent are tested together. A basket only meets the
    antecedents whose rarest code it holds, so a code that most baskets have
    doesn't bring them every rule that mentions it.
    """
    offers = rules.groupBy("antecedent").agg(F.collect_set(F.col("consequent")[0]).alias("offered"))
    held = basket_rows.select(F.explode("items").alias("item")).groupBy("item").count()
    codes = offers.select("antecedent", "offered", F.explode("antecedent").alias("item")).join(held, "item")
    offers = codes.groupBy("antecedent", "offered").agg(F.min_by("item", F.struct("count", "item")).alias("item"))
    met = basket_rows.select("invoice", "items", F.explode("items").alias("item")).join(offers, "item")
    hits = (
        met.where(F.size(F.array_except("antecedent", "items")) == 0)
        .groupBy(F.col("invoice").alias("hit_invoice"))
        .agg(F.flatten(F.collect_set("offered")).alias("candidates"))
    )
    joined = basket_rows.join(hits, F.col("invoice").eqNullSafe(F.col("hit_invoice")), "left")
    candidates = F.coalesce(F.col("candidates"), F.array().cast("array<string>"))
    return joined.select(
        "invoice",
        "items",
        F.array_sort(F.array_except(candidates, F.col("items"))).alias("suggestions"),
    )


def frequent_codes(basket_rows: DataFrame, min_support: float = MIN_SUPPORT, max_codes: int = 1_000_000) -> DataFrame:
    """Codes held by about `min_support` of the baskets or more, with their approximate share.

    One pass with a frequent-items sketch, which keeps at most `max_codes` counters per task. Shares
    are exact up to about that many codes. Beyond, they are too high by at most 3.5 / max_codes of
    the mean basket size, so no code that reaches `min_support` is missed.
    """
    codes = basket_rows.select(F.posexplode("items").alias("place", "stock_code"))
    counted = codes.agg(F.count_if(F.col("place") == 0).alias("baskets"), F.expr(f"approx_top_k(stock_code, {max_codes}, {max_codes})").alias("codes"))
    share = F.col("code.count") / F.col("baskets")
    return counted.select("baskets", F.explode("codes").alias("code")).select(F.col("code.item").alias("stock_code"), share.alias("share")).where(share >= float(min_support))


def sampled_rules(
    basket_rows: DataFrame,
    fraction: float = 0.2,
    seed: int = 7,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Approximate rules mined from the baskets of a share of the invoices.

    An invoice is in the sample if its hash says so. Reruns choose the same
    invoices, and Spark drops the others' lines before it groups baskets.
    Thresholds and metrics are relative to the sampled baskets, so supports
    and confidences estimate those of the full history.
    """
    chosen = F.pmod(F.xxhash64("invoice", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)
    return association_rules(basket_rows.where(chosen), min_support, min_confidence)


def segment_baskets(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Baskets of invoices that name exactly one customer, labelled with that customer's segment.

    Lines with a null invoice are left out; anonymous lines still add their
    codes to the basket.
    """
    per_invoice = lines.where(F.col("invoice").isNotNull()).groupBy("invoice").agg(
        F.array_sort(F.collect_set("stock_code")).alias("items"),
        F.min("customer_id").alias("customer_id"),
        F.max("customer_id").alias("other_customer"),
    )
    single = per_invoice.where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") == F.col("other_customer"))
    )
    return single.join(segments.select("customer_id", "customer_segment"), "customer_id").select(
        "customer_segment", "invoice", "items"
    )


def rules_by_segment(
    labelled_baskets: DataFrame,
    labels,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_items: int = 2,
) -> DataFrame:
    """Rules mined separately within each segment's baskets of at least `min_items` codes.

    One FP-growth fit per segment label (a fixed, small set), each over that
    segment's baskets only, since support thresholds are relative to each
    segment's own basket count. The fits are independent, so they are
    submitted from one driver thread each and Spark runs their jobs side by
    side instead of leaving the cluster idle while a small segment's stages
    finish.
    """
    from tillroll.operators.baskets import multi_item_baskets

    labelled = multi_item_baskets(labelled_baskets, min_items)
    labels = list(labels)

    def mine(label) -> DataFrame:
        part = labelled.where(F.col("customer_segment") == label)
        return association_rules(part, min_support, min_confidence).select(
            F.lit(label).alias("customer_segment"), *RULE_COLUMNS
        )

    with ThreadPoolExecutor(max_workers=max(1, len(labels))) as pool:
        per_label = list(pool.map(mine, labels))
    return reduce(DataFrame.unionByName, per_label)


def rule_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rules of two periods side by side: gained, lost or kept, with both periods' metrics.

    Rules are matched on (antecedent, consequent); a rule found in only one
    period has null metrics for the other.
    """
    old = before.select(
        "antecedent", "consequent",
        F.col("confidence").alias("confidence_before"), F.col("lift").alias("lift_before"), F.col("support").alias("support_before"),
    )
    new = after.select(
        "antecedent", "consequent",
        F.col("confidence").alias("confidence_after"), F.col("lift").alias("lift_after"), F.col("support").alias("support_after"),
    )
    both = old.join(new, ["antecedent", "consequent"], "full_outer")
    status = (
        F.when(F.col("support_before").isNull(), "gained")
        .when(F.col("support_after").isNull(), "lost")
        .otherwise("kept")
    )
    return both.select(
        "antecedent", "consequent", status.alias("status"),
        "confidence_before", "confidence_after", "lift_before", "lift_after", "support_before", "support_after",
    )
