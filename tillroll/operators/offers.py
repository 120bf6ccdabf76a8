"""What rules say about customers and products: campaign offers and placement groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.graph import components
from tillroll.sources.storage import Scratch


def placement_groups(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Groups products that rules between two single codes link, directly or through others.

    lines: clean lines; rules: those that count as a link, see `positive` in `mining.association_rules`. Returns
    every code of the lines with the smallest code of its group and the group's size; a code
    without links is a group of its own.
    """
    with Scratch(lines.sparkSession) as scratch:
        pairs = rules.where(F.size("antecedent") == 1).select(F.col("antecedent")[0].alias("a"), F.col("consequent")[0].alias("b"))
        codes = lines.select("stock_code").where("stock_code is not null").distinct()
        grouped = codes.join(components(pairs, scratch), F.col("stock_code") == F.col("node"), "left")
        grouped = scratch.table(grouped.select("stock_code", F.coalesce("component", "stock_code").alias("group_code")))
        sizes = grouped.groupBy("group_code").agg(F.count("*").alias("group_size"))
        return scratch.result(grouped.join(sizes, "group_code").select("stock_code", "group_code", "group_size"))


def _tree(rules: DataFrame, bought: DataFrame, scratch: Scratch) -> DataFrame:
    """A prefix tree of the rules' antecedents: node, parent, depth, code and, at its end, antecedent.

    The codes of an antecedent are put in order from the one that fewest customers bought, so that
    few histories enter a branch.
    """
    buyers = bought.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    codes = rules.select("antecedent").distinct().select("antecedent", F.explode("antecedent").alias("stock_code"))
    paths = codes.join(buyers, "stock_code").groupBy("antecedent").agg(F.array_sort(F.collect_list(F.struct("buyers", "stock_code"))).alias("path"))
    # An antecedent with a code that nobody known bought applies to nobody.
    paths = paths.where(F.size("path") == F.size("antecedent")).select("antecedent", F.col("path.stock_code").alias("path"))
    steps = paths.select("antecedent", "path", F.explode(F.sequence(F.lit(1), F.size("path"))).alias("depth"))
    steps = steps.select("depth", F.slice("path", 1, F.col("depth")).alias("prefix"), F.when(F.col("depth") == F.size("path"), F.col("antecedent")).alias("antecedent"))
    nodes = steps.groupBy("depth", "prefix").agg(F.first("antecedent", ignorenulls=True).alias("antecedent"))
    nodes = scratch.table(nodes.withColumn("node", F.monotonically_increasing_id()))
    above = nodes.select(F.col("prefix").alias("above"), F.col("node").alias("parent"))
    branch = F.slice("prefix", 1, F.col("depth") - 1)
    return scratch.table(nodes.join(above, branch == F.col("above"), "left").select("node", "parent", "depth", F.element_at("prefix", -1).alias("stock_code"), "antecedent"))


def campaign_offers(lines: DataFrame, rules: DataFrame, segments: DataFrame) -> DataFrame:
    """For each known customer, the products that its history predicts but that it never bought.

    lines: clean lines; rules: those that may make an offer; segments: customer_id and
    customer_segment. A rule applies if the customer has bought its whole antecedent. Histories are
    much longer than baskets, so they don't meet every rule: they walk down a prefix tree of the
    antecedents, a level at a time, as far as they hold the next code.

    Returns customer_id, customer_segment, rank (from 1: by confidence, lift, then code),
    stock_code, names (all its descriptions, sorted), confidence and lift of the best rule.
    """
    with Scratch(lines.sparkSession) as scratch:
        bought = scratch.table(lines.where("customer_id is not null").select("customer_id", "stock_code").distinct())
        rules = scratch.table(rules)
        tree = _tree(rules, bought, scratch)
        deepest = tree.agg(F.max("depth")).first()[0] or 0
        at = bought.join(tree.where("depth = 1"), "stock_code").select("customer_id", "node")
        reached = at
        for depth in range(2, deepest + 1):
            branches = tree.where(F.col("depth") == depth).select("parent", "stock_code", F.col("node").alias("next"))
            steps = at.join(branches, at["node"] == branches["parent"]).select("customer_id", "stock_code", F.col("next").alias("node"))
            at = scratch.table(steps.join(bought, ["customer_id", "stock_code"], "left_semi").select("customer_id", "node"))
            reached = reached.union(at)
        ends = tree.where("antecedent is not null").select("node", "antecedent").join(rules, "antecedent")
        ends = ends.select("node", F.col("consequent")[0].alias("stock_code"), "confidence", "lift")
        best = reached.join(ends, "node").groupBy("customer_id", "stock_code").agg(F.max(F.struct("confidence", "lift")).alias("best"))
        offers = best.join(bought, ["customer_id", "stock_code"], "left_anti").select("customer_id", "stock_code", "best.*")
        place = Window.partitionBy("customer_id").orderBy(F.desc("confidence"), F.desc("lift"), "stock_code")
        names = lines.groupBy("stock_code").agg(F.array_sort(F.collect_set("description")).alias("names"))
        offers = offers.withColumn("rank", F.row_number().over(place)).join(names, "stock_code")
        offers = offers.join(segments.select("customer_id", "customer_segment"), "customer_id")
        return scratch.result(offers.select("customer_id", "customer_segment", "rank", "stock_code", "names", "confidence", "lift"))
