"""Group the spelling variants of words: words one edit apart, led by the most common form.

Finding all pairs of words one edit apart needs no comparison of all with all.  Each word's
letter pairs are ordered from rare to common.  Its prefix is the rarest three of them, and its
pivots are two of those that do not overlap, chosen for the least total frequency.  One edit
leaves one of the two pivots whole, so of two such words, the one whose prefix ends earlier in
that order has a pivot in the other's prefix.  It stands at the same place, counted from the
start if the edit comes later and from the end if it comes earlier, and all letters on that side
of it are equal.  The index therefore keys each letter pair by the whole side that must agree and
by the two letters at the far end of the word.  Edits in those two letters have keys of their own:
all the word but its end.  An edit distance confirms what meets.

Defined cases: null and empty texts have no words; repeated rows count each time; words without
a variant are returned with none; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecraft.session import shuffle_partitions, work_dir

LATIN_RUN = re.compile("[A-Za-z\u00C0-\u00FF]+")
PREFIX = 3  # one edit touches two letter pairs at most
INDEX = "last int, pivots array<bigint>, prefix array<bigint>"


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3, held: int = 400_000) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A-Z in lower case, and how often they occur in all texts.

    Tasks pass their counts on whenever they hold ``held`` words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(seen.keys(), pa.string())
            out = pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out.filter(pc.greater_equal(pc.utf8_length(words), min_length))

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                seen.update(LATIN_RUN.findall((text.as_py() or b"").lower().decode()))
                if len(seen) > held:
                    yield counted()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """Two places at least two apart with the least total cost; ``places`` ascend.

    The best pair that ends at a place extends the cheapest place that lies far enough before it.
    """
    best, chosen, cheapest, before = None, (0, 0), 0, 0
    for k, place in enumerate(places):
        while places[before] <= place - 2:
            if cost[before] < cost[cheapest]:
                cheapest = before
            before += 1
        if before and (best is None or cost[cheapest] + cost[k] < best):
            best, chosen = cost[cheapest] + cost[k], (places[cheapest], place)
    return chosen


def _key(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(parts)) - 2**63


def index_word(word: str, rank: dict[str, int], frequency: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """Where a word's prefix ends, the keys it looks for and the keys it is found by."""
    pairs = [word[k : k + 2] for k in range(len(word) - 1)]
    last = sorted(rank[pair] for pair in pairs)[PREFIX - 1]
    places = [k for k, pair in enumerate(pairs) if rank[pair] <= last]
    head = lambda k: _key("head", word[: k + 2], word[-2:])
    tail = lambda k: _key("tail", word[k:], word[:2])
    first, second = pivots(places, [frequency[pairs[k]] for k in places])
    wanted = [head(first), tail(second), _key("start", word[:-2]), _key("end", word[2:])]
    ends = [_key(*part) for k in (1, 2, 3) for part in (("start", word[:-k]), ("end", word[k:]))]
    return last, wanted, [key(k) for k in places for key in (head, tail)] + ends


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of ``words(word, n)`` that one inserted, deleted or replaced letter tells apart, once: a, n_a, b, n_b.

    Words must be distinct and have five letters or more.
    """
    # At most the square of the number of Latin letters: some thousand rows.
    pairs = words.select(F.explode(F.array_distinct(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))).alias("pair"))
    frequency = {r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()}
    rank = {pair: k for k, pair in enumerate(sorted(frequency, key=lambda pair: (frequency[pair], pair)))}

    @F.arrow_udf(INDEX)
    def index(column: pa.Array) -> pa.Array:
        rows = [index_word(word, rank, frequency) for word in column.to_pylist()]
        kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], [c.split()[0] for c in INDEX.split(", ")])

    spread = words.select("word", "n").repartition(shuffle_partitions(words.sparkSession), "word")  # few bytes, much work
    indexed = _written(spread.withColumn("x", index("word")).select("word", "n", "x.*"), "word-index")
    side = lambda word, keys: indexed.select(F.struct("last", "word", "n").alias(word), F.length("word").alias(f"length_{word}"), F.explode(keys).alias("key"))
    # Of each pair, the word whose prefix ends earlier looks for the other.
    met = side("a", "pivots").join(side("b", "prefix"), "key").where("abs(length_a - length_b) <= 1 and a < b")
    return met.where(F.levenshtein("a.word", "b.word", 1) == 1).select(
        F.col("a.word").alias("a"), F.col("a.n").alias("n_a"), F.col("b.word").alias("b"), F.col("b.n").alias("n_b")
    ).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead to; every step at least doubles the count, so chains are short."""
    spark, step = forms.sparkSession, _written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        far = step.select(F.col("word").alias("root"), F.col("root").alias("far"))
        path = work_dir(spark, "word-roots")
        step.join(far, "root", "left").select("word", F.coalesce("far", "root").alias("root"), F.col("far").isNotNull().alias("moved")).write.parquet(path)
        step = spark.read.parquet(path)
        if step.where("moved").isEmpty():
            return step.select("word", "root")


def variant_groups(words: DataFrame, factor: int = 2) -> DataFrame:
    """For every row of ``words(word, n)``: its common form and root, and how many words are one edit away.

    A word's ``form`` is the most frequent of its near words (of equals, the first in order), if it
    occurs at least ``factor`` times as often as the word.  Its ``root`` is where forms lead in the
    end, the word itself if it has none.
    """
    words = _written(words.select("word", "n"), "words")
    both = F.explode(F.expr("array(struct(a as word, n_a as n, b as near, n_b as near_n), struct(b as word, n_b as n, a as near, n_a as near_n))")).alias("p")
    first = F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("first")
    near = near_words(words).select(both).select("p.*").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first)
    leads = -F.col("first.col1") >= factor * F.col("n")
    found = _written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("first.near")).alias("form"), F.when(leads, -F.col("first.col1")).alias("form_n"),
    ), "word-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
