"""Tokenized texts as a table of packed shards, written in document order and read back.

Each row of the table is one shard of consecutive documents: their ids and token
counts, and a payload of packed token ids (see ``packed_ids``).  Parquet carries the
shards, so any store that Spark writes to will do and a lost task is simply run again.

Defined cases: a null text counts as empty and gives just the end id; rows with equal
ids each keep their own entry; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecraft.llm.ordering import in_order, strips
from rulecraft.llm.packed_ids import decode, encode
from rulecraft.llm.tokens import word_tokenizer

SHARDS = "part int, start_in_part bigint, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, payload binary"
SHARDS_ARROW = pa.schema([
    ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("payload", pa.binary()),
])


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` to each, and write the shards to ``path``."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        tokenizer = word_tokenizer(tokenizer_file, end_id)
        for doc_ids, texts in strips(batches):
            ids, text_ends, _ = tokenizer.encode(texts)
            row = [[part], [start], [len(ids)], [doc_ids], [np.diff(text_ends, prepend=0)], [encode(ids)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, SHARDS_ARROW)], schema=SHARDS_ARROW)
            start += len(ids)

    in_order(docs).mapInArrow(shards, SHARDS).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # One row per partition that wrote shards.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, sizes, payload = (batch.column(c)[row] for c in ("start", "doc_ids", "doc_tokens", "payload"))
                ids = decode(payload.as_py()).astype("<u4")
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                raw = pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), raw], ["doc_id", "start", "n_tokens", "ids"]
                )

    placed = shards.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("start_in_part")).alias("start"), "doc_ids", "doc_tokens", "payload"
    )
    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
