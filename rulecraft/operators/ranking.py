"""Dense positions and per-group ranks that never put one large group in one task.

For positions, rows are range-partitioned on the full sort key.  The sorted result is
checkpointed, so its partitions are fixed; per-partition row counts (one row per partition)
give offsets, and offset plus row-in-partition is the position.

Ranks within groups come from a window, which sends each group to one task.  Groups too large
for that are counted first.  There can only be a few of them, and their rows are ranked by
position instead, so every row is shuffled once and a large group is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulecraft.session import checkpoint_dir, shuffle_partitions, work_dir
from rulecraft.sources.sinks import write_table

_PID = "__pid"
_ROW = "__row"


def _sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = shuffle_partitions(spark)
    # Range partitioning first samples its whole input, then shuffles it: the
    # input is persisted so it is computed once for both passes.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (
        source.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    out = ordered.checkpoint(eager=True)
    source.unpersist()
    return out


def _sorted_table(df: DataFrame, order: list[Column]) -> DataFrame:
    """As ``_sorted_checkpoint``, but both passes read and write compressed tables, which take a fraction of the disk."""
    path = work_dir(df.sparkSession, "positions")
    rows = write_table(df, f"{path}/rows").repartitionByRange(shuffle_partitions(df.sparkSession), *order)
    ordered = rows.sortWithinPartitions(*order).withColumns({_PID: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()})
    return write_table(ordered, f"{path}/sorted")


def global_position(df: DataFrame, order: list[Column], name: str = "position", large: bool = False) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (no ties) for the result to be deterministic.  The
    partitions of the result lie in that order, except with ``large``, which saves disk.
    """
    ordered = _sorted_table(df, order) if large else _sorted_checkpoint(df, order)
    # One row per partition: a table bounded by the partition count.
    per_part = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_ROW).alias("__first"))
    offsets = per_part.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(_PID, "__first", "__offset")
    out = ordered.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("__offset") + F.col(_ROW) - F.col("__first") + 1).cast("bigint")
    )
    return out.drop(_PID, _ROW, "__first", "__offset")


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank",
                large: int = 1_000_000) -> DataFrame:
    """Add ``name``: 1-based row number within each group under ``order``.

    Groups of more than ``large`` rows, and more than a thousandth of all rows, are ranked by
    position.  There are at most a thousand of them, so each join with them is a broadcast.
    """
    spark = df.sparkSession
    rows = write_table(df, work_dir(spark, "ranking"))
    in_window = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("bigint")
    total = rows.count()
    limit = max(large, total // 1000)
    if total <= limit:
        return rows.withColumn(name, in_window)
    heavy = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > limit).select(*group_cols)
    heavy = write_table(heavy, work_dir(spark, "large-groups"))
    if heavy.isEmpty():
        return rows.withColumn(name, in_window)
    among = _null_safe_keys(rows, heavy, group_cols)
    pos = "__gpos"
    spread = global_position(rows.join(F.broadcast(heavy), among, "left_semi"), [F.col(c).asc() for c in group_cols] + list(order), pos)
    same = [f"__group{k}" for k in range(len(group_cols))]
    firsts = spread.groupBy(*(F.col(c).alias(g) for c, g in zip(group_cols, same))).agg(F.min(pos).alias("__gfirst"))
    alike = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(group_cols, same)])
    ranked = spread.join(F.broadcast(firsts), alike).withColumn(name, (F.col(pos) - F.col("__gfirst") + 1).cast("bigint")).select(*df.columns, name)
    return rows.join(F.broadcast(heavy), among, "left_anti").withColumn(name, in_window).unionByName(ranked)


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in cols])


def top_k_within(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)
