"""Durable, restartable ingestion of match logs into the basket table.

``LogStore`` keeps three tables under one folder, committed batch by batch
through a ``CommitLog`` (see ``publish``):

* ``baskets``: validated member baskets added by each batch;
* ``quarantine``: invalid logs (log_id, reason, member_count);
* ``vocabulary``: moves first seen in that batch, numbered after every id
  already handed out (existing ids never change).

A batch writes a fresh attempt folder for each table and commits last, so a
batch re-run after a stop leaves the partial attempt unread, and a committed
batch is skipped: no row is lost or repeated.  A log already present in a
committed batch (re-delivered, or re-read after a restart) is anti-joined
away.  The same store backs the batch-by-batch job and the streaming job
(``foreachBatch`` passes its epoch id as the batch id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecraft.schemas import MATCH_LOGS, MEMBER_BASKETS
from rulecraft.streaming.publish import CommitLog, is_folder


class LogStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def committed(self) -> list[int]:
        return self.log.committed()

    def baskets(self) -> DataFrame:
        df = self.log.read("baskets")
        if df is None:
            return self.spark.createDataFrame([], MEMBER_BASKETS)
        return df.select("log_id", "side", "members")

    def quarantine(self) -> DataFrame | None:
        return self.log.read("quarantine")

    def vocabulary(self) -> DataFrame | None:
        df = self.log.read("vocabulary")
        return None if df is None else df.select("tag_id", "tag")

    def ingest(self, logs: DataFrame, batch: int) -> bool:
        """Add one batch of raw logs; returns False when it was already committed."""
        from rulecraft.plans.variants import compact

        attempt = self.log.begin(batch)
        if attempt is None:
            return False
        baskets, quarantine = compact(logs)
        seen = [t.select("log_id") for t in (self.log.read("baskets"), self.log.read("quarantine")) if t is not None]
        if seen:
            known = seen[0]
            for t in seen[1:]:
                known = known.unionByName(t)
            baskets = baskets.join(known.distinct(), "log_id", "left_anti")
            quarantine = quarantine.join(known.distinct(), "log_id", "left_anti")
        added = self.log.write(baskets.select("log_id", "side", "members"), "baskets", batch, attempt)
        self.log.write(quarantine, "quarantine", batch, attempt)
        self._extend_vocabulary(added, batch, attempt)
        self.log.commit(batch, attempt)
        return True

    def _extend_vocabulary(self, baskets: DataFrame, batch: int, attempt: str) -> None:
        from rulecraft.operators.ranking import global_position

        moves = baskets.select(F.explode(F.flatten(F.col("members.moves"))).alias("tag")).where(
            F.col("tag").isNotNull()).distinct()
        existing = self.vocabulary()
        start = 0
        if existing is not None:
            moves = moves.join(existing.select("tag"), "tag", "left_anti")
            start = existing.agg(F.coalesce(F.max("tag_id") + 1, F.lit(0))).first()[0]
        numbered = global_position(moves, [F.col("tag").asc()], "pos").select(
            (F.col("pos") - 1 + F.lit(start)).cast("bigint").alias("tag_id"), "tag")
        self.log.write(numbered, "vocabulary", batch, attempt)


def stream_table(spark: SparkSession, schema, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream.  ``source`` is a folder of Parquet files, whatever
    its name, or one Parquet file; for a file, its folder is watched for files of that name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_folder(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def stream_logs(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Match logs as a stream (see ``stream_table``)."""
    return stream_table(spark, MATCH_LOGS, source, max_files_per_trigger)


def run_stream_ingest(spark: SparkSession, source: str, store_root: str, checkpoint: str) -> DataFrame:
    """Run the log stream into a ``LogStore`` until the source is drained."""
    store = LogStore(spark, store_root)
    query = (
        stream_logs(spark, source).writeStream
        .foreachBatch(lambda df, epoch: store.ingest(df, int(epoch)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.baskets()

