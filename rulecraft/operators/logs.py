"""Match logs: one log per log_id, one basket per team side, one row per member.

A log ingested twice appears twice as identical rows, so every job first keeps
one row per ``log_id``.  Few logs have copies, so only their ids are grouped:
logs without a copy are passed on where they lie, and only those with copies are
shuffled with their teams.  Columns are projected before, and nested fields are
read as ``p1team.species``, so the Parquet scan prunes the rest of the member struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecraft.session import work_dir
from rulecraft.sources.sinks import write_table

SIDES = ("p1", "p2")
# Lists of up to this many log ids are broadcast.
BROADCAST_LOG_IDS = 2_000_000


def distinct_logs(logs: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per log_id with the given columns (all columns when none given)."""
    projected = logs.select("log_id", *cols) if cols else logs
    repeated = logs.groupBy("log_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("log_id")
    repeated = write_table(repeated, f"{work_dir(logs.sparkSession, 'repeated-logs')}/ids")
    number = repeated.count()
    if number == 0:
        return projected
    if number > BROADCAST_LOG_IDS:
        return projected.dropDuplicates(["log_id"])
    one_of_each = among(projected, repeated).dropDuplicates(["log_id"])
    return among(projected, repeated, "left_anti").unionByName(one_of_each)


def among(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``log_id``, null or not, is in the short list ``ids``; with ``left_anti``, all others."""
    return rows.join(F.broadcast(ids), rows["log_id"].eqNullSafe(ids["log_id"]), how)


def sides(logs: DataFrame, team_field: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null side: log_id, side, player, team (+ ``keep`` columns).

    ``team_field`` selects one member field (``"species"`` gives an array of
    species); ``None`` keeps the whole member structs.
    """
    def team(side: str) -> Column:
        col = F.col(f"{side}team")
        return col if team_field is None else F.col(f"{side}team.{team_field}")

    entries = F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(s).alias("player"), team(s).alias("team")) for s in SIDES
    ])
    return (
        logs.select("log_id", *keep, F.explode(entries).alias("e"))
        .select("log_id", *keep, "e.side", "e.player", "e.team")
        .where(F.col("team").isNotNull())
    )


def species_teams(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Species baskets of distinct logs: log_id, side, player, team (species array)."""
    base = distinct_logs(logs, "p1", "p2", *keep,
                         F.col("p1team.species").alias("p1team"), F.col("p2team.species").alias("p2team"))
    return sides(base, None, keep)


def species_baskets(logs: DataFrame) -> DataFrame:
    """log_id, side, items (species in slot order, nulls left out), size (members)."""
    teams = species_teams(logs)
    return teams.select(
        "log_id", "side",
        F.filter("team", lambda x: x.isNotNull()).alias("items"),
        F.size("team").cast("int").alias("size"),
    )


def team_sets(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """log_id, side, player, species_set (sorted distinct non-null) + keep."""
    teams = species_teams(logs, keep)
    return teams.select(
        "log_id", "side", "player", *keep,
        F.array_sort(F.array_distinct(F.filter("team", lambda x: x.isNotNull()))).alias("species_set"),
    )


def members(logs: DataFrame, keep: tuple[str, ...] = (), empty_sides: bool = False) -> DataFrame:
    """One row per member of each non-null side of each distinct log.

    Columns: log_id, side, slot (0-based), the member fields, plus ``keep``.  With
    ``empty_sides``, a side without members gives one row whose slot is null.
    """
    listed = F.posexplode_outer if empty_sides else F.posexplode
    base = distinct_logs(logs, "p1", "p2", "p1team", "p2team", *keep)
    s = sides(base, None, keep)
    return s.select("log_id", "side", *keep, listed("team").alias("slot", "m")).select(
        "log_id", "side", F.col("slot").cast("int").alias("slot"), *keep,
        "m.species", "m.item", "m.ability", "m.moves", "m.evs", "m.ivs",
    )
