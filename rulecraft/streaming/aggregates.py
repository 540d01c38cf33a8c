"""Streaming counters over the match-log stream.

Each job reads the logs as a stream, keeps the first copy of every log_id
with a streaming ``dropDuplicates`` (state keyed by log_id in the state
store, so a copy arriving days later is still recognised), and maintains a
stateful aggregate.  No watermark drops rows: late logs count in their play
day.  The complete aggregate of each micro-batch is written through
``foreachBatch`` as that batch of a ``CommitLog`` (a replayed batch is
skipped once committed) and the result is the latest committed batch; the
checkpoint folder makes the query resume where it stopped.
For very large key spaces use the RocksDB state store provider.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecraft.functions.time import MICROS_PER_HOUR, delay_micros, is_late, utc_day
from rulecraft.streaming.ingest import stream_logs
from rulecraft.streaming.publish import CommitLog


def _first_copies(logs: DataFrame) -> DataFrame:
    return logs.dropDuplicates(["log_id"])


def _team_sets(logs: DataFrame, *keep: str) -> DataFrame:
    entries = F.array(
        F.struct(F.col("p1team.species").alias("team")),
        F.struct(F.col("p2team.species").alias("team")),
    )
    sides = logs.select(*keep, F.explode(entries).alias("e")).select(*keep, "e.team").where(F.col("team").isNotNull())
    return sides.select(*keep, F.array_distinct(F.filter("team", lambda x: x.isNotNull())).alias("species_set"))


def species_usage_daily(logs: DataFrame) -> DataFrame:
    """(day, species, teams) from a log stream."""
    teams = _team_sets(_first_copies(logs), "played_at")
    return teams.select(utc_day(F.col("played_at")).alias("day"), F.explode("species_set").alias("species")).groupBy(
        "day", "species").agg(F.count(F.lit(1)).alias("teams"))


def pair_counts(logs: DataFrame) -> DataFrame:
    """Pairs a < b of species on one team and single species (b null), with team counts."""
    teams = _team_sets(_first_copies(logs))
    sorted_set = F.array_sort(F.col("species_set"))

    def entries(s):
        pairs = F.flatten(F.transform(s, lambda x, i: F.transform(
            F.slice(s, i + 2, F.size(s)), lambda y: F.struct(x.alias("a"), y.alias("b")))))
        singles = F.transform(s, lambda x: F.struct(x.alias("a"), F.lit(None).cast("string").alias("b")))
        return F.concat(singles, pairs)

    return teams.select(F.explode(entries(sorted_set)).alias("p")).groupBy(
        F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("together"))


def late_log_report(logs: DataFrame) -> DataFrame:
    """Per UTC ingestion day: logs, late logs and the largest delay in hours."""
    first = _first_copies(logs)
    return first.select(
        utc_day(F.col("ingested_at")).alias("ingest_day"),
        is_late(F.col("ingested_at"), F.col("played_at")).alias("late"),
        (delay_micros(F.col("ingested_at"), F.col("played_at")) / F.lit(float(MICROS_PER_HOUR))).alias("delay"),
    ).groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("logs"),
        F.sum(F.col("late").cast("bigint")).alias("late"),
        F.max("delay").alias("max_delay_hours"),
    )


def run_complete(spark: SparkSession, source: str, build: Callable[[DataFrame], DataFrame],
                 out: str, checkpoint: str) -> DataFrame:
    """Run ``build`` over the log stream in complete mode until the source is
    drained, keeping ``out`` equal to the current aggregate."""
    log = CommitLog(spark, out)

    def sink(batch: DataFrame, epoch: int) -> None:
        attempt = log.begin(epoch)
        if attempt is not None:
            log.write(batch, "aggregate", epoch, attempt)
            log.commit(epoch, attempt)

    query = (
        build(stream_logs(spark, source)).writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = log.latest()
    return log.read("aggregate", [latest]).drop("batch")
