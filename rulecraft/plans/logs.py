"""Usage analytics over match logs: baskets, members, usage shares, pairs.

Teams are the non-null sides of distinct logs; a team's species set is its
distinct non-null species.  Counts are ``groupBy`` aggregates (partially
aggregated, so a hot species or player stays cheap), and per-group top-k
lists use ``row_number() <= k`` so Spark limits each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecraft.functions.time import is_late, utc_day, utc_monday
from rulecraft.operators import logs as L
from rulecraft.operators.ranking import global_position
from rulecraft.session import work_dir
from rulecraft.sources import tables
from rulecraft.sources.sinks import write_table


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.match_logs(spark, data_dir)


def species_baskets_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One species basket per logged team side."""
    return L.species_baskets(_logs(spark, data_dir))


def explode_log_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member with its side and slot."""
    m = L.members(_logs(spark, data_dir), keep=("played_at",))
    return m.select("log_id", "side", "slot", "species", "item", "ability", "moves", "played_at")


def dedupe_match_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logs ingested more than once, with their copy counts; writes the
    de-duplicated log table."""
    logs = _logs(spark, data_dir)
    out = out_dir or work_dir(spark, "distinct-logs")
    write_table(L.distinct_logs(logs), f"{out}/match_logs")
    return (
        logs.groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.min("ingested_at").alias("first_ingested_at"),
             F.max("ingested_at").alias("last_ingested_at"))
        .where(F.col("copies") > 1)
    )


def repeated_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species teams logged more than once, with distinct players and first play."""
    teams = L.team_sets(_logs(spark, data_dir), keep=("played_at",)).where(F.size("species_set") >= 1)
    return (
        teams.groupBy(F.col("species_set").alias("items"))
        .agg(F.count(F.lit(1)).alias("teams"),
             F.countDistinct("player").alias("players"),
             F.min("played_at").alias("first_played_at"))
        .where(F.col("teams") >= 2)
    )


def matchup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered (species, opponent), the logs where they met."""
    logs = L.distinct_logs(_logs(spark, data_dir),
                           F.col("p1team.species").alias("a"), F.col("p2team.species").alias("b"))
    logs = logs.where(F.col("a").isNotNull() & F.col("b").isNotNull())

    def clean(c):
        return F.array_distinct(F.filter(c, lambda x: x.isNotNull()))

    def pairs(x, y):
        return F.flatten(F.transform(x, lambda s: F.transform(y, lambda o: F.struct(s.alias("s"), o.alias("o")))))

    both = logs.select(clean(F.col("a")).alias("a"), clean(F.col("b")).alias("b"))
    # Pairs of one log are made distinct inside the row, so a plain count is a log count.
    met = both.select(F.explode(F.array_distinct(F.concat(pairs(F.col("a"), F.col("b")),
                                                         pairs(F.col("b"), F.col("a"))))).alias("p"))
    return met.groupBy(F.col("p.s").alias("species"), F.col("p.o").alias("opponent")).agg(
        F.count(F.lit(1)).alias("logs"))


def player_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player: teams brought, the species on most of them (ties by name)."""
    teams = L.team_sets(_logs(spark, data_dir))
    per_player = teams.groupBy("player").agg(F.count(F.lit(1)).alias("teams"))
    per_species = teams.select("player", F.explode("species_set").alias("species")).groupBy(
        "player", "species").agg(F.count(F.lit(1)).alias("n"))
    top = per_species.groupBy("player").agg(F.min(F.struct((-F.col("n")).alias("neg"), "species")).alias("t"))
    return per_player.join(top, "player", "left").select(
        "player", "teams", F.col("t.species").alias("top_species"),
        F.coalesce(-F.col("t.neg"), F.lit(0)).cast("bigint").alias("top_teams"))


def format_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per format and UTC play day, late arrivals and distinct players.

    One aggregation: each log contributes one row per player, and only the
    p1 row counts the log and its lateness.
    """
    logs = L.distinct_logs(_logs(spark, data_dir), "format", "p1", "p2", "played_at", "ingested_at")
    rows = logs.select(
        "format", utc_day(F.col("played_at")).alias("day"),
        is_late(F.col("ingested_at"), F.col("played_at")).alias("late"),
        F.explode(F.array(F.struct(F.col("p1").alias("player"), F.lit(True).alias("counts")),
                          F.struct(F.col("p2").alias("player"), F.lit(False).alias("counts")))).alias("e"))
    return rows.groupBy("format", "day").agg(
        F.sum(F.col("e.counts").cast("bigint")).alias("logs"),
        F.sum((F.col("e.counts") & F.col("late")).cast("bigint")).alias("late"),
        F.countDistinct("e.player").alias("players"),
    )


def _species_team_counts(teams: DataFrame, group: list[str]) -> DataFrame:
    return teams.select(*group, F.explode("species_set").alias("species")).groupBy(*group, "species").agg(
        F.count(F.lit(1)).alias("teams"))


def species_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of logged teams bringing each species, with a dense rank."""
    teams = L.team_sets(_logs(spark, data_dir))
    total = teams.count()
    counts = _species_team_counts(teams, [])
    # Dense rank: the position of a count among the distinct counts.
    levels = global_position(counts.select("teams").distinct(), [F.col("teams").desc()], "rank")
    return counts.join(levels, "teams").select(
        "species", "teams", (F.col("teams") / F.lit(float(total))).alias("usage"), "rank")


def species_usage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species share of teams per format and UTC week (Monday) of play."""
    teams = L.team_sets(_logs(spark, data_dir), keep=("format", "played_at")).withColumn(
        "week", utc_monday(F.col("played_at")))
    totals = teams.groupBy("format", "week").agg(F.count(F.lit(1)).alias("all_teams"))
    counts = _species_team_counts(teams, ["format", "week"])
    return counts.join(totals, ["format", "week"]).select(
        "format", "week", "species", "teams", (F.col("teams") / F.col("all_teams")).alias("usage"))


def _pair_counts(teams: DataFrame) -> DataFrame:
    """Unordered pairs a < b within each team set, counted over teams."""
    def pairs(s):
        return F.flatten(F.transform(s, lambda x, i: F.transform(
            F.slice(s, i + 2, F.size(s)), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    return teams.select(F.explode(pairs(F.col("species_set"))).alias("p")).groupBy(
        F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("together"))


def top_teammates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each species, its ``k`` most frequent teammates."""
    teams = L.team_sets(_logs(spark, data_dir)).cache()
    pairs = _pair_counts(teams)
    ordered = pairs.select(F.col("a").alias("species"), F.col("b").alias("mate"), "together").unionByName(
        pairs.select(F.col("b").alias("species"), F.col("a").alias("mate"), "together"))
    w = Window.partitionBy("species").orderBy(F.col("together").desc(), F.col("mate").asc())
    top = ordered.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    holding = _species_team_counts(teams, [])
    return top.join(holding, "species").select(
        "species", F.col("rank").cast("int").alias("rank"), "mate", "together",
        (F.col("together") / F.col("teams")).alias("share"))


def pair_lift(spark: SparkSession, data_dir: str, min_together: int = 50) -> DataFrame:
    """Lift of every species pair that shares at least ``min_together`` teams."""
    teams = L.team_sets(_logs(spark, data_dir)).cache()
    total = float(teams.count())
    pairs = _pair_counts(teams).where(F.col("together") >= min_together)
    singles = _species_team_counts(teams, [])
    ta = singles.select(F.col("species").alias("a"), F.col("teams").alias("ta"))
    tb = singles.select(F.col("species").alias("b"), F.col("teams").alias("tb"))
    return pairs.join(ta, "a").join(tb, "b").select(
        "a", "b", "together",
        ((F.col("together").cast("double") * F.lit(total)) / (F.col("ta").cast("double") * F.col("tb"))).alias("lift"))


def _species_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.members(_logs(spark, data_dir)).where(F.col("species").isNotNull())


def _usage_by(members: DataFrame, value: str) -> DataFrame:
    totals = members.groupBy("species").agg(F.count(F.lit(1)).alias("all_members"))
    counts = members.groupBy("species", value).agg(F.count(F.lit(1)).alias("members"))
    # Null values form their own group in groupBy; the join is on species only.
    return counts.join(totals, "species").select(
        "species", value, "members", (F.col("members") / F.col("all_members")).alias("share"))


def move_usage_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves each species runs: members running the move and their share."""
    m = _species_members(spark, data_dir).where(F.col("moves").isNotNull())
    totals = m.groupBy("species").agg(F.count(F.lit(1)).alias("all_members"))
    counts = m.select("species", F.explode(F.array_distinct("moves")).alias("move")).groupBy(
        "species", "move").agg(F.count(F.lit(1)).alias("members"))
    return counts.join(totals, "species").select(
        "species", "move", "members", (F.col("members") / F.col("all_members")).alias("share"))


def item_usage_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held items of each species (null and empty text kept apart) and shares."""
    return _usage_by(_species_members(spark, data_dir), "item")


def ability_usage_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abilities of each species, including null, and their shares."""
    return _usage_by(_species_members(spark, data_dir), "ability")


def stat_spread_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common effort spreads ('hp/atk/def/spa/spd/spe') of each species."""
    m = _species_members(spark, data_dir).where(F.col("evs").isNotNull())
    parts = [F.coalesce(F.col(f"evs.{k}").cast("string"), F.lit("")) for k in ("hp", "atk", "def", "spa", "spd", "spe")]
    spread = F.concat(*[p for pair in zip(parts, [F.lit("/")] * 5 + [None]) for p in pair if p is not None])
    return _usage_by(m.withColumn("spread", spread), "spread")


def distinct_team_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams, distinct species teams, and the count of the most repeated one."""
    teams = L.team_sets(_logs(spark, data_dir))
    per_set = teams.groupBy("species_set").agg(F.count(F.lit(1)).alias("n"))
    return per_set.agg(
        F.sum("n").cast("bigint").alias("teams"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_teams"),
        F.max("n").cast("bigint").alias("top_team_count"),
    )


def paste_vs_ladder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each species' share of pasted teams against its share of logged teams."""
    from rulecraft.plans.pastes import KEY, paste_baskets
    from rulecraft.operators.mining import basket_sets

    sets = basket_sets(paste_baskets(spark, data_dir), KEY)
    blocks = float(sets.count())
    paste = sets.select(F.explode("items").alias("species")).groupBy("species").agg(
        (F.count(F.lit(1)) / F.lit(blocks)).alias("paste_share"))
    ladder = species_usage(spark, data_dir).select("species", F.col("usage").alias("log_share"))
    both = paste.join(ladder, "species", "full")
    return both.select(
        "species",
        F.coalesce("paste_share", F.lit(0.0)).alias("paste_share"),
        F.coalesce("log_share", F.lit(0.0)).alias("log_share"),
    ).withColumn("difference", F.col("paste_share") - F.col("log_share"))
