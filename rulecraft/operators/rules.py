"""Association rules from frequent itemsets, with the seven standard metrics.

Each frequent itemset S of size k >= 2 splits into 2^k - 2 rules A -> C, one
per proper non-empty bitmask.  Both sides keep S's sorted order, so a side is
a sorted distinct array and can be an equi-join key.  ``f(A)`` and ``f(C)``
come from two equi-joins back to the itemset table; subsets of a frequent
itemset are frequent, so no rule is lost.  Metrics are computed from counts
cast to double, so equal ratios compare exactly equal.

The rule order used everywhere is confidence desc, lift desc, consequent size
asc, consequents asc, antecedents asc (arrays compared element-wise, binary).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecraft.functions.items import complement_by_mask, mask_sequence, subset_by_mask
from rulecraft.operators.ranking import global_position, rank_within, top_k_within

METRICS = [
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
]


def rule_order(prefix_antecedents: bool = True) -> list[Column]:
    """The total rule order; ``prefix_antecedents=False`` omits the last key
    (for ranking inside one antecedent, where it is constant)."""
    order = [
        F.col("confidence").desc(),
        F.col("lift").desc(),
        F.size("consequents").asc(),
        F.col("consequents").asc(),
    ]
    if prefix_antecedents:
        order.append(F.col("antecedents").asc())
    return order


def rule_splits(itemsets: DataFrame, both_ways: bool = True) -> DataFrame:
    """(antecedents, consequents, freq) for every split of every itemset of size >= 2.

    Without ``both_ways``, only the splits whose antecedent holds the itemset's first item.
    """
    multi = itemsets.where(F.col("size") >= 2).select("items", "freq")
    masks = multi.select("items", "freq", F.explode(mask_sequence(F.size("items"), proper=True)).alias("mask"))
    if not both_ways:
        masks = masks.where(F.col("mask") % 2 == 1)
    return masks.select(
        subset_by_mask(F.col("items"), F.col("mask")).alias("antecedents"),
        complement_by_mask(F.col("items"), F.col("mask")).alias("consequents"),
        "freq",
    )


def counted_rules(itemsets: DataFrame) -> DataFrame:
    """All rules of ``itemsets`` (columns items, freq) with ``freq`` and the counts ``fa`` and ``fc`` of their sides.

    A -> C and C -> A need the same three counts, so each split is looked up once for both.
    """
    counts = itemsets.select("items", "freq")
    fa = counts.select(F.col("items").alias("antecedents"), F.col("freq").alias("fa"))
    fc = counts.select(F.col("items").alias("consequents"), F.col("freq").alias("fc"))
    splits = rule_splits(itemsets, both_ways=False).join(fa, "antecedents").join(fc, "consequents")
    sides = ["antecedents", "consequents", "fa", "fc"]
    turned = ["consequents", "antecedents", "fc", "fa"]
    ways = F.array(*(F.struct(*(F.col(c).alias(name) for c, name in zip(way, sides))) for way in (sides, turned)))
    return splits.select("freq", F.inline(ways))


def association_rules(itemsets: DataFrame, n: int) -> DataFrame:
    """All rules of ``itemsets`` (columns items, freq) over ``n`` baskets, with metrics."""
    return with_metrics(counted_rules(itemsets), n)


def metrics(n: int) -> dict[str, Column]:
    """The seven metrics over ``n`` baskets, from the columns freq, fa and fc."""
    N = F.lit(float(n))
    f = F.col("freq").cast("double")
    fa = F.col("fa").cast("double")
    fc = F.col("fc").cast("double")
    conviction = F.when(F.col("freq") == F.col("fa"), F.lit(float("inf"))).otherwise(
        (F.lit(1.0) - fc / N) / (F.lit(1.0) - f / fa)
    )
    return dict(zip(METRICS, [fa / N, fc / N, f / N, f / fa, (f * N) / (fa * fc), f / N - (fa / N) * (fc / N), conviction]))


def with_metrics(rules: DataFrame, n: int, *keep: str) -> DataFrame:
    """``rules`` with their metrics in place of ``fa`` and ``fc``, and the columns ``keep``."""
    return rules.select("antecedents", "consequents", F.col("freq").cast("bigint").alias("freq"),
                        *(value.alias(name) for name, value in metrics(n).items()), *keep)


def filter_by_lift(rules: DataFrame, min_lift: float) -> DataFrame:
    return rules.where(F.col("lift") >= F.lit(min_lift))


def filter_by_confidence(rules: DataFrame, min_confidence: float) -> DataFrame:
    return rules.where(F.col("confidence") >= F.lit(min_confidence))


def rank_rules(rules: DataFrame, name: str = "rank") -> DataFrame:
    """Rank within each antecedent by the rule order (skew-safe)."""
    return rank_within(rules, ["antecedents"], rule_order(prefix_antecedents=False), name)


def order_counted(rules: DataFrame, n: int, min_lift: float, name: str = "rank") -> DataFrame:
    """Rules of ``counted_rules`` that reach ``min_lift``, with metrics and their place in the rule order.

    Only counts are sorted and shuffled; the metrics, which are larger, follow from them afterwards.
    """
    of = metrics(n)
    order = [of["confidence"].desc(), of["lift"].desc(), *rule_order()[2:]]
    return with_metrics(global_position(rules.where(of["lift"] >= min_lift), order, name, large=True), n, name)


def order_rules(rules: DataFrame, name: str = "position") -> DataFrame:
    """One global 1-based position per rule in the rule order."""
    return global_position(rules, rule_order(), name)


def top_rules(rules: DataFrame, k: int, name: str = "rank") -> DataFrame:
    """The ``k`` best rules of each antecedent, ranked 1..k."""
    return top_k_within(rules, ["antecedents"], rule_order(prefix_antecedents=False), k, name)


def best_rule(rules: DataFrame, cols: list[str]) -> DataFrame:
    """The first rule of each antecedent, by a partially aggregated ``min``.

    The min of (-confidence, -lift, consequent size, consequents) is the rank-1
    rule; map-side partial aggregation keeps a hot antecedent cheap.
    """
    key = F.struct(
        (-F.col("confidence")).alias("k1"),
        (-F.col("lift")).alias("k2"),
        F.size("consequents").alias("k3"),
        F.col("consequents").alias("k4"),
        F.struct(*[F.col(c) for c in cols]).alias("v"),
    )
    return rules.groupBy("antecedents").agg(F.min(key).alias("best")).select(
        "antecedents", *[F.col("best.v")[c].alias(c) for c in cols]
    )
