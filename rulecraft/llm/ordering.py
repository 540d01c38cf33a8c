"""Texts in ascending order of ``doc_id``, as partitions that tasks stream through."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecraft.session import shuffle_partitions

STRIP_BYTES = 4 << 20


def in_order(docs: DataFrame, partition_bytes: int = 8 << 20) -> DataFrame:
    """``doc_id`` and ``text`` (null texts as empty ones), range-partitioned and sorted.

    Partition k holds smaller ids than partition k + 1.  Null ids come first and rows
    with equal ids follow their texts.  There are as many partitions as the session
    shuffles with, or fewer if they would hold under ``partition_bytes``.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, min(shuffle_partitions(docs.sparkSession), total // partition_bytes))
    by_id = F.col("doc_id").asc_nulls_first()
    return rows.repartitionByRange(parts, by_id).sortWithinPartitions(by_id, "text")


def strips(batches: Iterator[pa.RecordBatch], strip_bytes: int = STRIP_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts of consecutive rows, about ``strip_bytes`` of text at a time.

    After the last, Arrow's free memory goes back to the system: workers live on between tasks.
    """
    ids: list = []
    texts: list[bytes] = []
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= strip_bytes:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts
    del ids, texts
    pa.default_memory_pool().release_unused()
