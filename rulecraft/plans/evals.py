"""Offline evaluation of rule-based suggestions against logged teams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecraft.operators import logs as L
from rulecraft.operators import mining
from rulecraft.operators import recommend as Rec
from rulecraft.operators import rules as R
from rulecraft.plans import pastes as PP
from rulecraft.plans import variants as PV
from rulecraft.session import work_dir
from rulecraft.sources import tables
from rulecraft.sources.sinks import write_table

TIME_SPLIT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _full_teams(teams: DataFrame, width: int = 6) -> DataFrame:
    """Teams whose non-null species are ``width`` distinct names, in slot order."""
    return teams.where((F.size("items") == width) & (F.size(F.array_distinct("items")) == width))


def holdout_recommender_eval(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Paste rules scored on logged teams: from each team's first two species,
    do the top-``k`` suggestions name any of its other four?"""
    logs = tables.match_logs(spark, data_dir)
    base = L.distinct_logs(logs, "format", "p1", "p2", F.col("p1team.species").alias("p1team"),
                           F.col("p2team.species").alias("p2team"))
    teams = L.sides(base, keep=("format",)).select(
        "log_id", "side", "format", F.filter("team", lambda x: x.isNotNull()).alias("items"))
    tests = _full_teams(teams).select(
        "log_id", "side", "format", "items",
        F.array_sort(F.slice("items", 1, 2)).alias("antecedents"),
        F.slice("items", 3, 4).alias("hidden"))
    itemsets, n = PP.paste_itemsets(spark, data_dir, PP.SUPPORT)
    top = R.top_rules(Rec.rules_for_keys(itemsets, n, tests.select("antecedents")), k)
    predicted = top.groupBy("antecedents").agg(
        F.array_distinct(F.flatten(F.collect_list("consequents"))).alias("predicted"))
    scored = tests.join(predicted, "antecedents", "left").select(
        "format",
        F.col("predicted").isNotNull().alias("answered"),
        F.coalesce(F.size(F.array_intersect("predicted", "hidden")), F.lit(0)).alias("overlap"),
        F.coalesce(F.size("predicted"), F.lit(0)).alias("npred"),
    )
    agg = scored.groupBy("format").agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum(F.col("answered").cast("bigint")).alias("answered"),
        F.sum((F.col("overlap") > 0).cast("bigint")).alias("hits"),
        F.sum("overlap").alias("overlap"),
        F.sum("npred").alias("npred"),
    )
    return agg.select(
        "format", "teams", "answered", "hits", (F.col("hits") / F.col("teams")).alias("hit_rate"),
        F.when(F.col("npred") > 0, F.col("overlap") / F.col("npred")).alias("precision"))


def time_split_rule_eval(spark: SparkSession, data_dir: str, cut: dt.datetime = TIME_SPLIT,
                         min_support: float = 0.001, max_k: int = 5) -> DataFrame:
    """Rules learned from logs played before ``cut``, tested on later teams:
    for k = 1..max_k, does the top pick for the first k species appear later
    in the team?"""
    logs = tables.match_logs(spark, data_dir)
    base = L.distinct_logs(logs, "played_at", "p1", "p2", F.col("p1team.species").alias("p1team"),
                           F.col("p2team.species").alias("p2team"))
    teams = L.sides(base, keep=("played_at",)).select(
        "log_id", "side", "played_at", F.filter("team", lambda x: x.isNotNull()).alias("items"))
    teams = write_table(teams, f"{work_dir(spark, 'teams')}/teams")
    train = teams.where(F.col("played_at") < F.lit(cut))
    itemsets, n = mining.frequent_itemsets(train, min_support, ["log_id", "side"])
    tests = _full_teams(teams.where(F.col("played_at") >= F.lit(cut)))
    queries = tests.select(
        "log_id", "side", "items", F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k")).select(
        "log_id", "side", "k", F.array_sort(F.slice("items", 1, F.col("k"))).alias("antecedents"),
        F.slice("items", F.col("k") + 1, 6).alias("rest"))
    best = R.best_rule(Rec.rules_for_keys(itemsets, n, queries.select("antecedents")), ["consequents"])
    scored = queries.join(best, "antecedents", "left").select(
        "k", F.col("consequents").isNotNull().alias("answered"),
        F.coalesce(F.array_contains("rest", F.col("consequents")[0]), F.lit(False)).alias("hit"))
    agg = scored.groupBy("k").agg(
        F.count(F.lit(1)).alias("tested"),
        F.sum(F.col("answered").cast("bigint")).alias("answered"),
        F.sum(F.col("hit").cast("bigint")).alias("hits"))
    every = spark.range(1, max_k + 1).select(F.col("id").cast("int").alias("k"))
    agg = every.join(agg, "k", "left").fillna(0, ["tested", "answered", "hits"])
    return agg.select("k", "tested", "answered", "hits",
                      F.when(F.col("answered") > 0, F.col("hits") / F.col("answered")).alias("hit_rate"))


def variant_suggestion_eval(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Do variant-level rules name a set the player actually brought, more often
    than the pick's overall frequency would suggest?"""
    baskets = write_table(PV.team_encoding(spark, data_dir).baskets, f"{work_dir(spark, 'variant-baskets')}/baskets")
    itemsets, n = mining.frequent_itemsets(baskets, min_support, ["log_id", "side"])
    tests = _full_teams(baskets).select(
        "log_id", "side", F.array(F.col("items")[0]).alias("antecedents"), F.slice("items", 2, 5).alias("rest"))
    tested = tests.count()
    best = R.best_rule(Rec.rules_for_keys(itemsets, n, tests.select("antecedents")), ["consequents"])
    picks = tests.join(best, "antecedents").select(
        F.col("consequents")[0].alias("pick"), F.array_contains("rest", F.col("consequents")[0]).alias("hit"))
    holding = _full_teams(baskets).select(F.explode(F.array_distinct("items")).alias("pick")).groupBy("pick").agg(
        (F.count(F.lit(1)) / F.lit(float(max(tested, 1)))).alias("share"))
    scored = picks.join(holding, "pick", "left").agg(
        F.count(F.lit(1)).alias("answered"),
        F.sum(F.col("hit").cast("bigint")).alias("hits"),
        F.avg(F.coalesce("share", F.lit(0.0))).alias("baseline"))
    return scored.select(
        F.lit(tested).cast("bigint").alias("tested"), "answered", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.when(F.col("answered") > 0, F.col("hits") / F.col("answered")).alias("hit_rate"),
        F.when(F.col("answered") > 0, F.col("baseline")).alias("baseline"))


def subset_rule_predictions(spark: SparkSession, data_dir: str, min_confidence: float = 0.5) -> DataFrame:
    """For each logged team side, the species named by any confident rule whose
    antecedent is contained in the team, minus the team's own species."""
    rules = R.filter_by_confidence(PP.paste_rules(spark, data_dir), min_confidence).select(
        "antecedents", "consequents")
    # (antecedent, named item) pairs, distinct: bounded by the item vocabulary per antecedent.
    by_antecedent = write_table(rules.select("antecedents", F.explode("consequents").alias("item")).distinct(),
                                work_dir(spark, "rules-by-antecedent"))
    longest = by_antecedent.agg(F.max(F.size("antecedents"))).first()[0] or 1
    teams = L.team_sets(tables.match_logs(spark, data_dir)).select("log_id", "side", "species_set")
    # No antecedent is longer, so wide teams need no more subsets than that.
    subsets = mining.subset_rows(teams.withColumnRenamed("species_set", "items"), 1, longest, ["log_id", "side"]).withColumnRenamed(
        "itemset", "antecedents")
    hits = subsets.join(by_antecedent, "antecedents").groupBy("log_id", "side").agg(
        F.collect_set("item").alias("named"))
    joined = teams.join(hits, ["log_id", "side"], "left")
    return joined.select(
        "log_id", "side",
        F.array_sort(F.array_except(F.coalesce("named", F.array().cast("array<string>")), "species_set")).alias("prediction"))
