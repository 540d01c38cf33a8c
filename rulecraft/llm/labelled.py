"""A bounded sample of labelled texts for fitting a classifier on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(docs: DataFrame, labels: DataFrame, column: str, classes: list, per_class: int) -> tuple[list[bytes], list]:
    """UTF-8 texts and labels of up to ``per_class`` rows for each of ``classes``.

    ``labels`` holds ``doc_id`` and ``column``.  Which rows are taken follows from the hash
    of their ids alone, so that each run fits the same model.  Null texts count as empty,
    null labels and ids are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(column).alias("label"))
    chosen = reduce(DataFrame.unionByName, [
        known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in classes
    ])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most len(classes) * per_class small rows.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["label"]))
    return [r["text"].encode() for r in rows], [r["label"] for r in rows]
