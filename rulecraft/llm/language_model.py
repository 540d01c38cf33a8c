"""Score whole texts by a byte-level language model and by word counts.

A text is the sequence of its words, with ASCII letters in lower case, then an end.  The
byte model (see ``context_tree``) reads the words joined by single spaces and closed by a
line feed.  The word counts give the plain yardstick: how likely the same sequence is if
words are drawn one by one.

Vocabulary and byte model grow with the corpus, so neither is ever sent to every task.  Texts
are handled in strips of some megabytes; each strip lists its distinct words and byte
sequences once, joins those with the corpus counts and predictions, and gets back just the
ones it needs.  Byte sequences travel as sorted lists, one for each strip and bucket.

Defined cases: null and empty texts consist of the end alone; each input row gives one
row; without training text every byte and word is equally likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecraft.llm.context_tree import DEPTH, predictions
from rulecraft.llm.ordering import strips
from rulecraft.llm.shingles import word_hashes
from rulecraft.session import work_dir

END = b"\n"
EMPTY = np.uint64(2**64 - 1)  # no sequence of so many bytes
SLOTS = 21


def byte_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text, itself and the bytes before it; and where texts begin."""
    start = END * DEPTH
    parts = [start + b" ".join(words) + END for words in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    grams = np.zeros(len(data) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        grams = grams << np.uint64(8) | data[k : k + len(grams)]
    ends = np.cumsum([len(part) for part in parts])
    inside = np.ones(len(data), bool)
    for k in range(DEPTH):
        inside[np.append(0, ends[:-1]) + k] = False
    sizes = np.diff(ends, prepend=0) - DEPTH
    return grams[inside[DEPTH:]], np.cumsum(sizes) - sizes


def slices(texts: list[list[bytes]], words: int = 1 << 17) -> Iterator[list[list[bytes]]]:
    """Consecutive texts, about ``words`` words at a time: their bytes take many times their size as numbers."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= words:
            yield part
            part, held = [], 0
    if part:
        yield part


class GramTable:
    """Values of byte sequences in a fixed table; what finds its slot taken is left to the caller."""

    def __init__(self):
        self.grams = np.full(1 << SLOTS, EMPTY, np.uint64)
        self.values = np.zeros(1 << SLOTS)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each sequence, and whether the sequence holds it."""
        slots = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS)).astype(np.int64)
        return slots, self.grams[slots] == grams

    def settle(self, grams: np.ndarray) -> None:
        """Give free slots to new distinct sequences."""
        slots, _ = self.find(grams)
        free = self.grams[slots] == EMPTY
        self.grams[slots[free]] = grams[free]


def count_grams(texts: list[list[bytes]], taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct byte sequences of ``texts``, ascending, and how often those marked ``taught`` hold each."""
    found, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
    for learn in (True, False):
        for part in slices([words for words, mark in zip(texts, taught) if mark == learn]):
            grams = np.sort(byte_grams(part)[0])
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            found.append(grams[first])
            counts.append(np.diff(first, append=len(grams)).astype(np.int32) * learn)
    grams, counts = np.concatenate(found), np.concatenate(counts)
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.append(len(grams) > 0, grams[1:] != grams[:-1]))
    return grams[first], np.add.reduceat(counts, first)


def flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids that carry along whether the text is learned from."""
    for b in batches:
        ids = pa.StructArray.from_arrays([b.column("doc_id"), b.column("learn")], ["id", "learn"])
        yield pa.RecordBatch.from_arrays([ids, b.column("text")], ["doc_id", "text"])


def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each byte sequence that a strip lists, with its count there."""
    for batch in batches:
        for grams, taught in zip(batch.column("grams"), batch.column("taught")):
            columns = np.frombuffer(grams.as_py(), "<i8"), np.frombuffer(taught.as_py(), "<i4").astype(np.int64)
            for at in range(0, len(columns[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 100_000]) for x in columns], ["gram", "n"])


def text_scores(texts: list[list[bytes]], table: GramTable, known_grams: np.ndarray, known_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability and number of bytes of each text.

    ``known_grams`` lists all byte sequences of the texts, ascending, and ``table`` holds most of their scores.
    """
    grams, starts = byte_grams(texts)
    slots, held = table.find(grams)
    value = table.values[slots]
    value[~held] = known_scores[np.searchsorted(known_grams, grams[~held])]
    return np.add.reduceat(value, starts), np.diff(starts, append=len(grams))


SPREAD = 1_000_003  # a prime: its remainders depend on all bytes of a sequence
BUCKET_BYTES = 32 << 20
STRIPS = "strip bigint, doc_ids array<bigint>, texts array<binary>, vocabulary array<bigint>, learned array<bigint>, grams array<binary>, taught array<binary>"
SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, n_bytes bigint"
)


def answer(asked: pa.Table, scored: pa.Table) -> pa.Table:
    """For each strip's list of byte sequences in a bucket, the list of their scores."""
    grams = scored.column("gram").to_numpy()
    order = np.argsort(grams)
    grams, scores = grams[order], scored.column("score").to_numpy()[order].astype("<f4")
    found = [scores[np.searchsorted(grams, np.frombuffer(x.as_py(), "<i8"))].tobytes() for x in asked.column("grams")]
    return pa.table({"strip": asked.column("strip"), "grams": asked.column("grams"), "scores": pa.array(found, pa.binary())})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every text of ``docs``, learned from the rows where ``learn`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (word
    counts with one added to each), score (byte model) and n_bytes, the bytes that score covers.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strip = TaskContext.get().partitionId() << 32
        hashes = word_hashes()
        for ids, texts in strips(flagged(batches), 8 << 20):
            words = [text.lower().split() for text in texts]
            sizes = np.array([len(w) + 1 for w in words])
            tokens = np.fromiter((hashes[w] for part in words for w in (*part, END)), np.uint64, int(sizes.sum()))
            hashes.trim()
            vocabulary, number = np.unique(tokens, return_inverse=True)
            learned = np.array([x["learn"] for x in ids])
            taught = np.repeat(learned, sizes)
            own, counts = count_grams(words, learned)
            bucket = own.astype(np.int64) % SPREAD % buckets
            order = np.argsort(bucket, kind="stable")
            borders = np.searchsorted(bucket[order], np.arange(1, buckets))
            parts, part_counts = (np.split(x[order], borders) for x in (own.astype("<i8"), counts.astype("<i4")))
            row = [
                strip, [x["id"] for x in ids], [b" ".join(w) for w in words], vocabulary.view(np.int64),
                np.bincount(number[taught], minlength=len(vocabulary)), [part.tobytes() for part in parts],
                [part.tobytes() for part in part_counts],
            ]
            numbers, texts_kind = pa.list_(pa.int64()), pa.list_(pa.binary())
            kinds = [pa.int64(), numbers, texts_kind, numbers, numbers, texts_kind, texts_kind]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], kind) for x, kind in zip(row, kinds)], [c.split()[0] for c in STRIPS.split(", ")]
            )
            strip += 1

    path_of_strips = work_dir(spark, "strips")
    rows.mapInArrow(cut, STRIPS).write.option("compression", "zstd").parquet(path_of_strips)

    lists = spark.read.parquet(path_of_strips).select(F.explode(F.arrays_zip("grams", "taught")).alias("x")).select("x.grams", "x.taught")
    path_of_grams = work_dir(spark, "byte-counts")
    lists.mapInArrow(list_grams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(path_of_grams)
    asked = spark.read.parquet(path_of_strips).select("strip", F.posexplode("grams").alias("bucket", "grams")).where(F.length("grams") > 0)
    scored = predictions(spark.read.parquet(path_of_grams)).withColumn("bucket", (F.col("gram") % SPREAD % buckets).cast("int"))
    answers = asked.groupBy("bucket").cogroup(scored.groupBy("bucket")).applyInArrow(answer, "strip bigint, grams binary, scores binary")

    listed = spark.read.parquet(path_of_strips).select("strip", F.explode(F.arrays_zip("vocabulary", "learned")).alias("w")).select(
        "strip", F.col("w.vocabulary").alias("word"), F.col("w.learned").alias("n")
    )
    path = work_dir(spark, "word-counts")
    listed.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    total, distinct = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    def score(strip: pa.Table, own: pa.Table) -> pa.Table:
        texts = [text.as_py().split() for text in strip.column("texts").combine_chunks().values]
        of_words = own.filter(own.column("word").is_valid())
        of_bytes = own.filter(own.column("grams").is_valid())
        word = of_words.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        tokens = np.array([len(words) + 1 for words in texts])
        starts = np.cumsum(tokens) - tokens
        hashes = word_hashes()
        hashed = np.fromiter((hashes[w] for words in texts for w in (*words, END)), np.uint64, int(tokens.sum()))
        count = of_words.column("n").to_numpy()[order][np.searchsorted(word[order], hashed)]
        base = np.add.reduceat(np.log10(count + 1.0), starts) - tokens * math.log10(total + distinct + 1)
        known = np.add.reduceat((count > 0).astype(np.int64), starts)

        grams, scores = (np.frombuffer(b"".join(of_bytes.column(c).to_pylist()), kind) for c, kind in (("grams", "<u8"), ("scores", "<f4")))
        order = np.argsort(grams)
        grams, scores = grams[order], scores[order].astype(float)
        table = GramTable()
        table.settle(grams)
        slots, held = table.find(grams)
        table.values[slots[held]] = scores[held]
        score, n_bytes = (np.concatenate(x) for x in zip(*(text_scores(part, table, grams, scores) for part in slices(texts))))
        ids = strip.column("doc_ids").combine_chunks().values
        columns = [ids, *map(pa.array, (tokens, known, np.full(len(tokens), total), base, score, n_bytes))]
        return pa.Table.from_arrays(columns, [c.split()[0] for c in SCORES.split(", ")])

    own = listed.select("strip", "word").join(counts, "word").select("strip", "word", "n")
    own = own.unionByName(answers, allowMissingColumns=True)
    texts = spark.read.parquet(path_of_strips).select("strip", "doc_ids", "texts")
    return texts.groupBy("strip").cogroup(own.groupBy("strip")).applyInArrow(score, SCORES)
