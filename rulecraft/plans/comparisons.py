"""Jobs that compare sources with each other: pastes, sheets and drafts with ladder logs.

Teams are compared as sets.  What two teams share but for one member is found through their
cores, the sets left when one member is taken out, so every comparison is an equi-join on a
pre-aggregated table and a very common team or species costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecraft.functions.items import item_set
from rulecraft.operators import logs as L
from rulecraft.operators import mining
from rulecraft.operators import recommend as Rec
from rulecraft.operators import rules as R
from rulecraft.plans import drafts as PD
from rulecraft.plans import pastes as PP
from rulecraft.plans import sheets as PS
from rulecraft.sources import tables


def _ladder_rules(spark: SparkSession, data_dir: str, min_support: float) -> DataFrame:
    teams = L.team_sets(tables.match_logs(spark, data_dir)).select("log_id", "side", F.col("species_set").alias("items"))
    itemsets, n = mining.frequent_itemsets(teams, min_support, ["log_id", "side"])
    return R.association_rules(itemsets, n)


def move_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which move joins up to three others on members of the same species, best first."""
    members = L.members(tables.match_logs(spark, data_dir)).where("species is not null and moves is not null")
    sets = members.select("species", item_set(F.col("moves")).alias("items"))
    totals = sets.groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    counts = mining.subset_rows(sets, 1, 4, keep=["species"]).groupBy("species", "itemset").agg(F.count(F.lit(1)).alias("freq"))
    counts = counts.withColumnRenamed("itemset", "items")
    rules = counts.where(F.size("items") >= 2).select("species", "items", "freq", F.explode("items").alias("move")).select(
        "species", F.array_except("items", F.array("move")).alias("antecedents"), "move", "freq")
    held = counts.select("species", F.col("items").alias("antecedents"), F.col("freq").alias("fa"))
    single = counts.where(F.size("items") == 1).select("species", F.col("items")[0].alias("move"), F.col("freq").alias("fm"))
    scored = rules.join(held, ["species", "antecedents"]).join(single, ["species", "move"]).join(totals, "species").select(
        "species", "antecedents", "move", "freq", (F.col("freq") / F.col("fa")).alias("confidence"),
        (F.col("freq") * F.col("n") / (F.col("fa") * F.col("fm"))).alias("lift"))
    # At most one row per move of the vocabulary in each group.
    best = Window.partitionBy("species", "antecedents").orderBy(F.desc("confidence"), F.desc("lift"), "move")
    return scored.withColumn("rank", F.row_number().over(best).cast("bigint"))


def species_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that no log uses, with the logged species that differs only by case or outer spaces."""
    known = L.members(tables.match_logs(spark, data_dir)).where("species is not null").groupBy("species").count()
    plain = lambda name: F.lower(F.trim(name))
    repairs = known.groupBy(plain(F.col("species")).alias("plain")).agg(
        F.min(F.struct(-F.col("count"), F.col("species"))).alias("best")).select("plain", F.col("best.species").alias("species"))
    pastes = PP.parse_team_pastes(spark, data_dir).select(F.lit("paste").alias("source"), F.explode("items").alias("name"))
    sheets = tables.sheet_entries(spark, data_dir).select(F.lit("sheet").alias("source"), F.col("species").alias("name"))
    drafts = PD.parse_draft_picks(spark, data_dir).select(F.lit("draft").alias("source"), F.explode("items").alias("name"))
    used = pastes.union(sheets).union(drafts).where("name is not null").groupBy("source", "name").agg(F.count(F.lit(1)).alias("uses"))
    unknown = used.join(known.select(F.col("species").alias("name")), "name", "left_anti")
    return unknown.withColumn("plain", plain(F.col("name"))).join(repairs, "plain", "left").select("source", "name", "uses", "species")


def sheet_vs_ladder_rules(spark: SparkSession, data_dir: str, min_support: float = 0.002) -> DataFrame:
    """Rules of tournament sheets beside those of ladder teams, and how much their confidence differs."""
    key = ["antecedents", "consequents"]
    side = lambda rules, name: rules.select(*key, *(F.col(c).alias(f"{name}_{c}") for c in ("support", "confidence")))
    both = side(PS.sheet_rules(spark, data_dir, min_support), "sheet").join(
        side(_ladder_rules(spark, data_dir, min_support), "ladder"), key, "full")
    return both.withColumn("shared", F.col("sheet_support").isNotNull() & F.col("ladder_support").isNotNull()).withColumn(
        "shift", F.col("sheet_confidence") - F.col("ladder_confidence"))


def _cores(teams: DataFrame) -> DataFrame:
    """Each team of distinct ``items`` without one of them, and which one."""
    rest = teams.withColumn("taken", F.explode("items"))
    return rest.withColumn("core", F.array_except("items", F.array("taken")))


def species_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of species that complete the same core, with the number of such cores."""
    teams = L.team_sets(tables.match_logs(spark, data_dir)).select(F.col("species_set").alias("items")).distinct()
    # A core is completed by each species once at most, so a group is as large as the vocabulary.
    completed = _cores(teams).where(F.size("core") > 0).groupBy("core").agg(F.array_sort(F.collect_set("taken")).alias("items"))
    pairs = mining.subset_rows(completed.where(F.size("items") > 1), 2, 2)
    return pairs.groupBy(F.col("itemset")[0].alias("a"), F.col("itemset")[1].alias("b")).agg(F.count(F.lit(1)).alias("cores"))


def pasted_teams_on_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pasted team was played, played after it was posted, and played with one member changed."""
    posted = tables.team_pastes(spark, data_dir).select("paste_id", F.col("posted_at").alias("at"))
    blocks = PP.parse_team_pastes(spark, data_dir).select("paste_id", "block", item_set(F.col("items")).alias("items")).join(posted, "paste_id")
    teams = L.team_sets(tables.match_logs(spark, data_dir), keep=("played_at",)).select(F.col("species_set").alias("items"), F.col("played_at").alias("at"))

    # Teams and pastes of one set in order of time: what was played up to a posting is a running sum.
    none = F.lit(None)
    line = teams.groupBy("items", "at").agg(F.count(F.lit(1)).alias("n")).select("items", "at", "n", none.cast("bigint").alias("paste_id"), none.cast("int").alias("block"))
    line = line.unionByName(blocks.select("items", "at", F.lit(0).cast("bigint").alias("n"), "paste_id", "block"))
    of_set = Window.partitionBy("items")
    counted = line.withColumn("played", F.sum("n").over(of_set)).withColumn(
        "before", F.sum("n").over(of_set.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))).where("paste_id is not null")

    held = _cores(teams.groupBy("items").agg(F.count(F.lit(1)).alias("n"))).groupBy("core").agg(F.sum("n").alias("n"))
    # Each core of a block is also held by the block's own set, once for every time that was played.
    near = _cores(blocks.select("paste_id", "block", "items")).join(held, "core").groupBy("paste_id", "block").agg(F.sum("n").alias("near"))
    return counted.join(near, ["paste_id", "block"], "left").select(
        "paste_id", "block", "played", (F.col("played") - F.col("before")).alias("played_after"),
        F.when(F.size("items") > 0, F.coalesce("near", F.lit(0)) - F.size("items") * F.col("played")).otherwise(0).cast("bigint").alias("one_changed"))


def event_core_rules(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """The ladder rules that say what joins the three most common species of each tournament event."""
    entries = tables.sheet_entries(spark, data_dir).where("species is not null")
    sheets = entries.groupBy("event_code", "species").agg(F.count_distinct("sheet_id").alias("sheets"))
    most = Window.partitionBy("event_code").orderBy(F.desc("sheets"), "species")
    cores = sheets.withColumn("place", F.row_number().over(most)).where("place <= 3").groupBy("event_code").agg(
        F.array_sort(F.collect_list("species")).alias("items"))
    found = Rec.rules_holding(_ladder_rules(spark, data_dir, min_support), cores)
    order = Window.partitionBy("event_code").orderBy(*R.rule_order(prefix_antecedents=False))
    return found.withColumn("rank", F.row_number().over(order).cast("bigint")).select(
        "event_code", "antecedents", "consequents", "freq", "confidence", "lift", "rank")
