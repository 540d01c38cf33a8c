"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecraft.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links(a, b)``.

    Each round takes the smallest label among a node's neighbours and then the label of
    that label's node, so that long chains shrink by half or more.  Labels are written
    down after each round.  A table without links gives an empty result.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    path = work_dir(spark, "links")
    both.write.parquet(path)
    both = spark.read.parquet(path)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        path = work_dir(spark, "components")
        least = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(least, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        nearer.join(jump, "near").select(
            "node", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("moved")
        ).write.parquet(path)
        labels = spark.read.parquet(path)
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
