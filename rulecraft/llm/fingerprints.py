"""Document fingerprints that tell how two versions differ: invertible Bloom lookup tables.

A text is a multiset of passages: its paragraphs, cut further after words that their own
hash picks, so that an edit changes only the passages it touches.  A table adds each
passage's digest to three of its cells, together with a count and a checksum.  Subtracting
the tables of two versions leaves just what differs.  A cell that holds a single digest
gives it away; taking that digest out of its other cells frees the next, and so on until
all differing digests are known.  When a table is too small for the difference, a larger
one is built and tried.

Defined cases: a null text counts as empty and has an empty table; two empty texts are
alike; equal texts have equal fingerprints; rows with equal ids follow their texts in
order; null ids come first.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecraft.llm.shingles import word_hashes
from rulecraft.llm.words import WordCache
from rulecraft.session import shuffle_partitions

THIRD = 8  # cells in each third of the smallest table
NEW_PARAGRAPH = b"\x00"
MINUS = np.uint64(2**64 - 1)
SALTS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9]], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Passages:
    """Passage digests of several texts: ``owner`` says which text each belongs to, ascending."""

    digests: np.ndarray
    owner: np.ndarray
    texts: int

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.texts)

    def of(self, texts: np.ndarray) -> Passages:
        """The passages of chosen texts, in that order, which may repeat."""
        sizes = self.sizes
        starts, taken = np.cumsum(sizes) - sizes, sizes[texts]
        ends = np.cumsum(taken)
        place = np.repeat(starts[texts] - ends + taken, taken) + np.arange(taken.sum())
        return Passages(self.digests[place], np.repeat(np.arange(len(texts)), taken), len(texts))


def passages(texts: list[bytes], words: WordCache, mean_words: int = 3) -> Passages:
    """A digest for each passage of each text; the n-th copy within a text gets one of its own."""
    found, counts = [], []
    for text in texts:
        part = text.replace(b"\n", b" \x00 ").split()
        found += part
        counts.append(len(part))
    one = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    if not len(one):
        return Passages(one, np.empty(0, np.int64), len(texts))
    owner = np.repeat(np.arange(len(texts)), counts)
    ends = (one % np.uint64(mean_words) == 0) | (one == np.uint64(words[NEW_PARAGRAPH]))
    starts = np.flatnonzero(np.append(True, ends[:-1] | (owner[1:] != owner[:-1])))
    place = np.arange(len(one)) - np.repeat(starts, np.diff(np.append(starts, len(one))))
    digests, owner = _mix(np.add.reduceat(_mix(one + place.astype(np.uint64) * SALTS[0]), starts)), owner[starts]
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))
    copy = np.arange(len(digests)) - np.maximum.accumulate(np.where(new, np.arange(len(digests)), 0))
    return Passages(_mix(digests + copy.astype(np.uint64) * SALTS[1]), owner, len(texts))


class Tables:
    """One table per text, each with three parts of ``thirds`` cells: count, sum of digests, sum of checksums.

    All sums are modulo 2**64, so a digest is taken out by adding it -1 times.
    """

    def __init__(self, thirds: np.ndarray):
        self.thirds = thirds
        self.first = 3 * (np.cumsum(thirds) - thirds)
        self.owner = np.repeat(np.arange(len(thirds)), 3 * thirds)
        self.count, self.digest, self.check = (np.zeros(len(self.owner), np.uint64) for _ in range(3))

    def cells(self, digests: np.ndarray, owner: np.ndarray) -> np.ndarray:
        third = self.thirds[owner]
        place = (_mix(digests ^ SALTS) % third.astype(np.uint64)).astype(np.int64)
        return self.first[owner] + place + np.arange(3)[:, None] * third

    def add(self, digests: np.ndarray, owner: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Add each digest ``times`` over; returns the cells it lies in."""
        cells = self.cells(digests, owner)
        for column, value in ((self.count, times), (self.digest, digests * times), (self.check, _mix(digests) * times)):
            for part in cells:
                np.add.at(column, part, value)
        return cells

    def estimate(self, surplus: np.ndarray) -> np.ndarray:
        """About how many digests differ in each, from the spread of the counts."""
        squares = np.add.reduceat(self.count.view(np.int64) ** 2, self.first)
        return ((squares - 3 * surplus**2 / self.thirds) / 3).astype(np.int64) + 1

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be told: the digests, their tables and their signs."""
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        touched = np.arange(len(self.owner))
        single = np.zeros(len(self.owner), bool)
        for _ in range(len(self.owner)):
            sign = self.count[touched]
            touched = touched[(sign == 1) | (sign == MINUS)]
            sign = self.count[touched]
            pure = _mix(self.digest[touched] * sign) == self.check[touched] * sign
            touched, sign = touched[pure], sign[pure]
            if not len(touched):
                break
            digests, owner = self.digest[touched] * sign, self.owner[touched]
            # A digest may be alone in several of its cells: it is taken from the first.
            single[touched] = True
            cells = self.cells(digests, owner)
            once = np.where(single[cells], cells, len(single)).min(axis=0) == touched
            single[touched] = False
            digests, owner, sign = digests[once], owner[once], sign[once]
            found.append((digests, owner, sign))
            touched = np.unique(self.add(digests, owner, MINUS * sign))
        return tuple(np.concatenate(x) for x in zip(*found))


def differing(a: Passages, b: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one version of a text has: the digests, their texts, and 1 or -1 for the first or second.

    Every pair starts with the smallest table; those that cannot be told get larger ones.
    """
    digests = np.concatenate([a.digests, b.digests])
    owner = np.concatenate([a.owner, b.owner])
    sign = np.repeat(np.array([1, MINUS], np.uint64), [len(a.digests), len(b.digests)])
    surplus = a.sizes - b.sizes
    pending, thirds = np.arange(a.texts), np.full(a.texts, THIRD)
    done = []
    while len(pending):
        number = np.full(a.texts, -1)
        number[pending] = np.arange(len(pending))
        use = number[owner] >= 0
        tables = Tables(thirds)
        tables.add(digests[use], number[owner[use]], sign[use])
        about = tables.estimate(surplus[pending])
        found, of, signs = tables.peel()
        left = np.logical_or.reduceat((tables.count | tables.digest | tables.check) != 0, tables.first)
        whole = ~left[of]
        done.append((found[whole], pending[of[whole]], signs[whole].view(np.int64)))
        # With twice as many cells as digests, peeling nearly always succeeds.
        pending, thirds = pending[left], np.maximum(2 * thirds, 2 * about // 3 + 1)[left]
    return tuple(np.concatenate(x) for x in zip(*done)) if done else (digests, owner, sign.view(np.int64))


def likeness(a: Passages, b: Passages) -> np.ndarray:
    """For each pair of texts, the share of their passages that the other has too."""
    _, of, _ = differing(a, b)
    total = a.sizes + b.sizes
    return np.where(total > 0, 1 - np.bincount(of, minlength=a.texts) / np.maximum(total, 1), 1.0)


def fingerprints(of: Passages) -> list[str]:
    """The smallest table of each text, as a string."""
    tables = Tables(np.full(of.texts, THIRD))
    tables.add(of.digests, of.owner, np.ones(len(of.digests), np.uint64))
    cells = np.stack([tables.count, tables.digest, tables.check], axis=1).astype("<u8")
    return [base64.b64encode(part.tobytes()).decode() for part in cells.reshape(of.texts, 3 * THIRD, 3)]


def with_successor(docs: DataFrame) -> DataFrame:
    """Rows in ascending order of ``doc_id``, in blocks that end with a copy of the next block's first row.

    The last block ends with a copy of the very first row.  Each partition holds whole
    blocks, sorted by ``block``, ``copy``, ``doc_id`` and ``text``.
    """
    parts = shuffle_partitions(docs.sparkSession)
    ids = docs.select("doc_id").where("doc_id is not null").repartitionByRange(parts, "doc_id")
    # One id per partition: where the blocks begin.
    heads = sorted(r[1] for r in ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id")).collect())
    if docs.where("doc_id is null").limit(1).count():
        heads.insert(0, None)
    first = np.array([-(2**63) if h is None else h for h in heads], np.int64)

    @F.arrow_udf("array<struct<block:int,copy:boolean>>")
    def blocks(doc_ids: pa.Array) -> pa.Array:
        out = []
        values = doc_ids.fill_null(-(2**63)).to_numpy(zero_copy_only=False)
        for value, block in zip(values.tolist(), (np.searchsorted(first, values, side="right") - 1).tolist()):
            own = [{"block": block, "copy": False}]
            if value == first[block]:
                own.append({"block": (block - 1) % len(first), "copy": True})
            out.append(own)
        return pa.array(out, pa.list_(pa.struct([("block", pa.int32()), ("copy", pa.bool_())])))

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(blocks("doc_id")).alias("at"))
    return (
        rows.select("at.block", "at.copy", "doc_id", "text")
        .repartition(parts, "block")
        .sortWithinPartitions("block", "copy", F.col("doc_id").asc_nulls_first(), "text")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the next document's beginning."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _overlapping(batches: Iterator[pa.RecordBatch], chars: int = 1 << 20) -> Iterator[list[tuple]]:
    """Stretches of rows of about ``chars`` characters, each beginning with the last row of the one before."""
    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("block", "copy", "doc_id", "text"))):
            rows.append(row)
            held += len(row[3])
            if held >= chars and len(rows) > 1:
                yield rows
                rows, held = rows[-1:], 0
    if len(rows) > 1:
        yield rows


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited version, and compare it with that and with the next text."""

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_hashes()
        for rows in _overlapping(batches):
            words.trim()
            pairs = [k for k, (row, after) in enumerate(zip(rows, rows[1:])) if row[0] == after[0] and not row[1]]
            at = np.array(pairs, np.int64)
            changed = [edited(rows[k][3], rows[k + 1][3]).encode() for k in pairs]
            own = passages([row[3].encode() for row in rows], words)
            new = passages(changed, words)
            before, after = own.of(at), own.of(at + 1)
            columns = [
                [rows[k][2] for k in pairs], [len(rows[k][3]) for k in pairs],
                [hashlib.sha256(text).hexdigest() for text in changed],
                fingerprints(before), fingerprints(new), likeness(before, new), likeness(before, after),
            ]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=[c.split()[0] for c in RESULT.split(", ")]
            )

    return with_successor(docs).mapInArrow(results, RESULT)
