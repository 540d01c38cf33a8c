"""Reproducible shuffling and sharding by a permutation of row numbers.

A Feistel network permutes the numbers of a grid just above the row count, and
numbers that land outside the rows walk on along their cycle until they land
inside.  So the place of any row follows from its number, the row count and the
seed alone, and the row at any place follows from the inverse: no shuffle of the
texts and no stored order is needed.

Rows are numbered by ascending ``doc_id``; rows with equal ids follow their text's
checksum and size.  Null ids come first.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecraft.operators.ranking import global_position

ROUNDS = 4


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(seed: int) -> list[int]:
    return [int(k) for k in _mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64), (seed * 0x9E3779B97F4A7C15) % 2**64)]


def _walk(numbers: np.ndarray, n: int, step) -> np.ndarray:
    out = step(numbers)
    outside = np.flatnonzero(out >= n)
    while len(outside):
        out[outside] = step(out[outside])
        outside = outside[out[outside] >= n]
    return out


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The place of each number under the seed's permutation of 0..n-1."""
    side = np.uint64(math.isqrt(max(n - 1, 0)) + 1)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x // side, x % side
        for key in _keys(seed):
            left, right = right, (left + _mixed(right, key) % side) % side
        return left * side + right

    return _walk(numbers.astype(np.uint64), n, step).astype(np.int64)


def unpermute(places: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The inverse of ``permute``: which number stands at each place."""
    side = np.uint64(math.isqrt(max(n - 1, 0)) + 1)

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x // side, x % side
        for key in reversed(_keys(seed)):
            left, right = (right + side - _mixed(left, key) % side) % side, left
        return left * side + right

    return _walk(places.astype(np.uint64), n, step).astype(np.int64)


def row_at(shard: int, slot: int, shards: int, n: int, seed: int) -> int:
    """The number (by ascending ``doc_id``, from 0) of the row in this shard and slot."""
    return int(unpermute(np.array([slot * shards + shard]), n, seed)[0])


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards, in shuffled order.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and
    slot.  Shard sizes differ by one row at most and slots are gapless from 0.
    Only ids, sizes and checksums are moved, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    numbered = global_position(rows, [F.col(c).asc_nulls_first() for c in ("doc_id", "text_crc32", "size")])
    n = numbered.count()

    @F.arrow_udf("bigint")
    def place(positions: pa.Array) -> pa.Array:
        return pa.array(permute(positions.to_numpy(zero_copy_only=False) - 1, n, seed))

    placed = numbered.withColumn("place", place("position"))
    return placed.select(
        "doc_id", "size", "text_crc32",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {int(shards)}").alias("slot"),
    )
