"""Pack tokenized texts into training sequences of fixed length, keeping their order.

All texts of a stretch form one row of tokens, which is cut into windows.  Cuts may lie
between texts, between sentences or, in long stretches without a sentence end, at fixed
steps.  Dynamic programming finds the cuts with the least padding plus penalties: with
``f(j)`` the cost of the best cuts up to place ``p(j)``,

    f(j) = penalty(j) + length - p(j) + min over i of (f(i) + p(i)),  p(j) - p(i) <= length

The minimum slides along with j, so a monotone queue gives each in constant time.

Defined cases: a null text counts as empty and gives just the end id; each id lies in
exactly one piece; rows with equal ids are packed one by one.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rulecraft.llm.ordering import in_order, strips
from rulecraft.llm.tokens import word_tokenizer

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def cut_places(text_ends: np.ndarray, sentence_ends: np.ndarray, length: int, sentence_penalty: int, inner_penalty: int):
    """Places where windows may end, ascending from 0, and what a cut there costs."""
    places = np.union1d(np.append(0, text_ends), sentence_ends)
    gaps = np.diff(places)
    step = max(1, length // 32)
    wide = np.flatnonzero(gaps > min(4 * step, length))
    inner = [np.arange(places[g] + step, places[g + 1], step) for g in wide]
    if inner:
        places = np.union1d(places, np.concatenate(inner))
    cost = np.full(len(places), inner_penalty)
    cost[np.searchsorted(places, sentence_ends)] = sentence_penalty
    cost[np.searchsorted(places, text_ends)] = 0
    return places, cost


def best_cuts(places: list[int], cost: list[int], length: int) -> list[int]:
    """The ends of the windows with the least padding plus penalties."""
    back = [0] * len(places)
    queue = deque([(places[0], 0, 0)])  # f(i) + p(i), ascending; p(i); i
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][1] < place - length:
            queue.popleft()
        least, _, back[j] = queue[0]
        value = least + cost[j] + length  # f(j) + p(j)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1,
         sentence_penalty: int = 8, inner_penalty: int = 32) -> DataFrame:
    """One row per piece of a text: where it starts there and where it lies in its sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.
    Sequence ids are unique and ascend with the order of the texts, with gaps.
    Penalties are in tokens of padding.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        tokenizer = word_tokenizer(tokenizer_file, end_id)
        for doc_ids, texts in strips(batches):
            ids, text_ends, sentence_ends = tokenizer.encode(texts)
            places, cost = cut_places(text_ends, sentence_ends, length, sentence_penalty, inner_penalty)
            cuts = np.array(best_cuts(places.tolist(), cost.tolist(), length))
            ends = np.union1d(text_ends, cuts)
            starts = np.append(0, ends[:-1])
            text = np.searchsorted(text_ends, starts, side="right")
            window = np.searchsorted(cuts, starts, side="right")
            text_starts, window_starts = np.append(0, text_ends[:-1]), np.append(0, cuts[:-1])
            raw = pa.Array.from_buffers(pa.binary(), len(ends), [
                None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            columns = [
                pa.array(doc_ids, pa.int64()).take(pa.array(text)), starts - text_starts[text], ends - starts,
                (text_ends - text_starts)[text], sequence + window, starts - window_starts[window], raw,
            ]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            sequence += len(cuts)

    return in_order(docs).mapInArrow(pieces, PIECES)
