"""Writing tables: Parquet outputs at new paths (an existing path is an error, never replaced)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_sorted_table(df: DataFrame, path: str, order: list, parts: int | None = None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted by ``order`` so files hold key ranges."""
    spark = df.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
