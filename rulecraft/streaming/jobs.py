"""Streaming jobs over the log, request and reply tables.

Each job reads its source folder as a Structured Streaming file source,
runs until the source is drained (``trigger(availableNow=True)``; in
production the same query runs with a processing-time trigger), keeps its
progress in a checkpoint folder and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecraft.operators import logs as L
from rulecraft.operators import recommend as Rec
from rulecraft.operators import rules as R
from rulecraft.schemas import DRAFT_REPLIES, DRAFT_REQUESTS
from rulecraft.session import work_dir
from rulecraft.sources.tables import table_path
from rulecraft.streaming import aggregates as A
from rulecraft.streaming.counts import ItemsetCountStore
from rulecraft.streaming.ingest import run_stream_ingest, stream_logs, stream_table
from rulecraft.streaming.publish import CommitLog

LIVE_SUPPORT = 0.001


def stream_match_log_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The validated basket table kept current from the log stream."""
    root = root or work_dir(spark, "log-stream")
    return run_stream_ingest(spark, table_path(data_dir, "match_logs"), f"{root}/store", f"{root}/checkpoint")


def stream_species_usage_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily species team counts, maintained from the log stream."""
    root = root or work_dir(spark, "usage-stream")
    return A.run_complete(spark, table_path(data_dir, "match_logs"), A.species_usage_daily,
                          f"{root}/out", f"{root}/checkpoint")


def stream_pair_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Species pair (and single) team counts, maintained from the log stream."""
    root = root or work_dir(spark, "pair-stream")
    return A.run_complete(spark, table_path(data_dir, "match_logs"), A.pair_counts,
                          f"{root}/out", f"{root}/checkpoint")


def stream_late_log_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Late arrivals per ingestion day, maintained from the log stream."""
    root = root or work_dir(spark, "late-stream")
    return A.run_complete(spark, table_path(data_dir, "match_logs"), A.late_log_report,
                          f"{root}/out", f"{root}/checkpoint")


def run_draft_sessions(spark: SparkSession, drafts: DataFrame, replies_source: str, rules: Rec.BasketRules,
                       root: str, target: int = 6) -> DataFrame:
    """Advance draft sessions as replies arrive; returns the latest state per session.

    Each micro-batch is one batch of a ``CommitLog``: it stores its replies,
    replays only the sessions it touched over all their stored replies, and
    stores their new state; the batch's commit marker makes both visible.  A
    batch replayed after a restart is skipped once committed.  The initial
    state of every session (no replies yet) is batch -1.  The final state of
    a session is its state of the latest batch that touched it.
    """
    log = CommitLog(spark, root)
    attempt = log.begin(-1)
    if attempt is not None:
        empty = spark.createDataFrame([], DRAFT_REPLIES)
        initial, _ = Rec.replay(drafts, empty, target=target, ranked_rules=rules)
        log.write(initial, "states", -1, attempt)
        log.commit(-1, attempt)

    def step(batch: DataFrame, epoch: int) -> None:
        attempt = log.begin(epoch)
        if attempt is None:
            return
        current = log.write(batch.dropDuplicates(["session_id", "seq"]), "replies", epoch, attempt)
        stored = log.read("replies")
        every = current if stored is None else stored.drop("batch").unionByName(current)
        touched = current.select("session_id").distinct()
        replies = every.join(touched, "session_id", "left_semi")
        sessions = drafts.join(touched, "session_id", "left_semi")
        final, _ = Rec.replay(sessions, replies, target=target, ranked_rules=rules)
        log.write(final, "states", epoch, attempt)
        log.commit(epoch, attempt)

    query = (
        stream_table(spark, DRAFT_REPLIES, replies_source).writeStream
        .foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    all_states = log.read("states")
    latest = all_states.groupBy("session_id").agg(F.max("batch").alias("batch"))
    return all_states.join(latest, ["session_id", "batch"]).select("session_id", "items", "status", "accepted")


def stream_draft_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Final draft and status of every session, advanced as replies stream in."""
    from rulecraft.plans.drafts import TARGET, parse_draft_picks, tool_rules

    root = root or work_dir(spark, "draft-stream")
    drafts = parse_draft_picks(spark, data_dir).select("session_id", "items")
    rules = tool_rules(spark, data_dir, TARGET)
    return run_draft_sessions(spark, drafts, table_path(data_dir, "draft_replies"), rules, root, TARGET)


def run_live_suggestions(spark: SparkSession, logs_source: str, requests_source: str, root: str,
                         min_support: float = LIVE_SUPPORT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Refresh species rules from the log stream and serve each arriving draft
    request the best rule of the rules current at that moment.

    Both streams run side by side; requests wait only for the very first rules."""
    store = ItemsetCountStore(spark, f"{root}/rules", min_support)

    def refresh(batch: DataFrame, epoch: int) -> None:
        first = L.distinct_logs(batch, "p1", "p2", F.col("p1team.species").alias("p1team"),
                                F.col("p2team.species").alias("p2team"))
        teams = L.sides(first).select("log_id", "side", F.filter("team", lambda x: x.isNotNull()).alias("items"))
        store.add(teams, "log_id", ["log_id", "side"])

    logs_query = (
        stream_logs(spark, logs_source, max_files_per_trigger).writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{root}/logs-checkpoint").trigger(availableNow=True).start()
    )
    while store.version() is None and not logs_query.awaitTermination(1):
        pass

    served = CommitLog(spark, f"{root}/served")

    def serve(batch: DataFrame, epoch: int) -> None:
        attempt = served.begin(epoch)
        if attempt is None:
            return
        rules = store.rules()
        drafts = Rec.drafts_from_picks(batch).where(F.col("size") > 0).withColumn(
            "antecedents", Rec.draft_key(F.col("items")))
        if rules is None:
            out = drafts.select("session_id", F.lit(None).cast("array<string>").alias("consequents"),
                                F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("double").alias("lift"))
        else:
            wanted = rules.join(drafts.select("antecedents").distinct(), "antecedents", "left_semi")
            best = R.best_rule(wanted, ["consequents", "confidence", "lift"])
            out = drafts.join(best, "antecedents", "left").select("session_id", "consequents", "confidence", "lift")
        version = store.version()
        served.write(out.withColumn("rules_version", F.lit(-1 if version is None else version)),
                     "suggestions", epoch, attempt)
        served.commit(epoch, attempt)

    requests_query = (
        stream_table(spark, DRAFT_REQUESTS, requests_source, max_files_per_trigger).writeStream.foreachBatch(serve)
        .option("checkpointLocation", f"{root}/requests-checkpoint").trigger(availableNow=True).start()
    )
    requests_query.awaitTermination()
    logs_query.awaitTermination()
    return served.read("suggestions").drop("batch")


def stream_live_suggestions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Suggestions for arriving draft requests from rules refreshed off the log stream."""
    root = root or work_dir(spark, "live-suggestions")
    return run_live_suggestions(spark, table_path(data_dir, "match_logs"), table_path(data_dir, "draft_requests"), root)
