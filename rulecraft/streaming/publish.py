"""Append-only batch tables: every attempt writes its own folder, a commit
marker names the attempt that counts.

Nothing is overwritten or deleted.  A batch that is run again after a stop
writes a fresh attempt folder next to any partial one; the commit marker,
written last and never replaced, decides which attempt readers see, and a
batch that already has a marker is not run again.  Readers therefore see
either the state before a batch or the state after it, never a partial
batch, and a restart neither loses nor repeats rows.

Layout under ``root``::

    <table>/batch=<n>/attempt=<id>/part-*.parquet
    _commits/batch=<n>/part-*.parquet          (one row: the attempt id)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class CommitLog:
    """Batches of tables under ``root``, committed one batch at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def marks(self) -> DataFrame | None:
        """The commit markers: one small row (batch, attempt) per committed batch."""
        path = f"{self.root}/_commits"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def committed(self) -> list[int]:
        marks = self.marks()
        return [] if marks is None else sorted(int(r["batch"]) for r in marks.select("batch").collect())

    def latest(self) -> int | None:
        marks = self.marks()
        return None if marks is None else marks.agg(F.max("batch")).first()[0]

    def begin(self, batch: int) -> str | None:
        """A new attempt id for ``batch``, or None when the batch is committed."""
        if path_exists(self.spark, f"{self.root}/_commits/batch={batch}/_SUCCESS"):
            return None
        # A letter first keeps the partition value a string.
        return "a" + uuid.uuid4().hex

    def path(self, table: str, batch: int, attempt: str) -> str:
        return f"{self.root}/{table}/batch={batch}/attempt={attempt}"

    def write(self, df: DataFrame, table: str, batch: int, attempt: str) -> DataFrame:
        """Write one attempt's part of ``table``; the folder is always new."""
        path = self.path(table, batch, attempt)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, batch: int, attempt: str) -> None:
        """Make ``attempt`` the batch's result; written once, never replaced."""
        self.spark.createDataFrame([(attempt,)], "attempt string").write.mode("errorifexists").parquet(
            f"{self.root}/_commits/batch={batch}")

    def read(self, table: str, batches: list[int] | None = None) -> DataFrame | None:
        """The committed attempts of ``table`` (all batches, or ``batches``),
        with its ``batch`` column; None when nothing is committed."""
        marks = self.marks()
        base = f"{self.root}/{table}"
        if marks is None or not path_exists(self.spark, base):
            return None
        df = self.spark.read.parquet(base)
        if batches is not None:
            marks, df = (x.where(F.col("batch").isin(batches)) for x in (marks, df))
        return df.join(marks.select("batch", "attempt"), ["batch", "attempt"], "left_semi").drop("attempt")
