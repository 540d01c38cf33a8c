"""Approximate usage statistics with stated error bounds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation well inside the allowed error;
* the top species list and pair supports come from one aggregation pass; the
  per-task state is one counter per key (partial aggregation), so the pass
  is already as cheap as a sketch;
* variants are told apart by a hash of what makes them up, so that no catalog
  is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecraft.operators import logs as L
from rulecraft.operators import variants as V
from rulecraft.operators.ranking import global_position
from rulecraft.plans.variants import read_move_vocabulary
from rulecraft.session import work_dir
from rulecraft.sources import tables
from rulecraft.sources.sinks import write_table

HLL_RSD = 0.005


def approx_top_species(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most used species with their team counts, from one pass."""
    teams = L.team_sets(tables.match_logs(spark, data_dir))
    counts = teams.select(F.explode("species_set").alias("species")).groupBy("species").agg(
        F.count(F.lit(1)).alias("est_teams"))
    top = global_position(counts, [F.col("est_teams").desc(), F.col("species").asc()], "pos")
    return top.where(F.col("pos") <= k).select("species", "est_teams")


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct species teams (the empty team counts once)."""
    teams = L.team_sets(tables.match_logs(spark, data_dir))
    return teams.agg(F.approx_count_distinct(F.xxhash64("species_set"), HLL_RSD).cast("bigint").alias("est_distinct_teams"))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct player handles per format."""
    # Copies of a log name the same players, so they need not be removed.
    players = tables.match_logs(spark, data_dir).select("format", F.explode(F.array("p1", "p2")).alias("player"))
    return players.groupBy("format").agg(F.approx_count_distinct("player", HLL_RSD).cast("bigint").alias("est_players"))


def approx_frequent_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Species pairs with support >= ``min_support``, counted over all teams in one pass."""
    teams = L.team_sets(tables.match_logs(spark, data_dir)).select("species_set")

    def entries(s):
        pairs = F.flatten(F.transform(s, lambda x, i: F.transform(
            F.slice(s, i + 2, F.size(s)), lambda y: F.struct(x.alias("a"), y.alias("b")))))
        # An entry without species counts the team itself.
        team = F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
        return F.concat(F.array(team), pairs)

    counted = teams.select(F.explode(entries(F.col("species_set"))).alias("p")).groupBy(
        F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    counted = write_table(counted, f"{work_dir(spark, 'pair-counts')}/counts")
    total = counted.where("a is null").select(F.col("n").alias("teams"))
    # One row, the number of teams.
    return counted.where("a is not null").join(F.broadcast(total)).select(
        "a", "b", (F.col("n") / F.col("teams")).alias("est_support")).where(F.col("est_support") >= min_support)


def approx_variants_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct variants per species, told apart by a 64-bit hash instead of being numbered."""
    members = L.members(tables.match_logs(spark, data_dir))
    canon = V.canonical_moves(members, read_move_vocabulary(spark, data_dir))
    kept = V.kept_members(canon, V.member_problems(canon))
    hashed = kept.select("species", F.xxhash64(
        "item", F.col("item").isNull(), "ability", F.col("ability").isNull(), "canonical").alias("h"))
    return hashed.groupBy("species").agg(F.count_distinct("h").alias("est_variants"))
