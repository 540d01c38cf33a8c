"""Context-tree weighting over bytes: a mixture of predictions from contexts of every length.

Each byte is coded as eight binary choices.  For every choice, each context of up to five
preceding bytes keeps a Krichevsky-Trofimov estimate, and the tree's weights say, from all
training text, how much to trust a context rather than the longer ones that extend it:

    weighted(context) = 1/2 estimate(context) + 1/2 product of weighted(longer contexts)

Contexts that end in the same three bytes form a branch, and each branch lies in one part of
the tree, which one task works out.  Only sums for contexts of two bytes leave the parts; the
short contexts above them are joined for each of the eight choices, and every part gets back
what they say about its own branches.  The predictions stay a table, which grows with the corpus.

Sequences that training never saw take part with a count of 0: they change no weight, and a
context without counts leaves its longest counted ending to predict alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 5
SHORT = 2  # contexts up to this length are shared between parts
LOG_HALF = math.log(0.5)
PART_GRAMS = 1 << 19
SPREAD = 1_000_003

SUMS = "part bigint, bit int, node bigint, zeros double, ones double, longer double"
SAID = "part bigint, bit int, node bigint, sure double, rest double, chance double"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, six above ``x``, where it is exact to nine digits."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def choices(grams: np.ndarray, n: np.ndarray, bit: int) -> tuple[np.ndarray, ...]:
    """What is chosen at ``bit`` of the last byte of ascending ``grams``.

    Returns the nodes (a context and the bits before), their zeros and ones, and for each
    sequence its node and its own choice.
    """
    keys, one = grams >> (8 - bit), grams >> (7 - bit) & 1
    first = np.append(True, keys[1:] != keys[:-1])
    index = np.cumsum(first) - 1
    return keys[first], np.bincount(index, n * (1 - one)), np.bincount(index, n * one), index, one == 1


def join_up(nodes, zeros, ones, longer, bit: int, depths: range):
    """Weigh the nodes of each depth, from long contexts to short, and sum them up for the next.

    Returns each depth's (zeros, ones, trust, index of the shorter node), then the nodes and sums that remain.
    """
    levels = []
    for depth in depths:
        own = estimate(zeros, ones)
        weighted = own if depth == DEPTH else np.logaddexp(own, longer) + LOG_HALF
        trust = np.ones(len(own)) if depth == DEPTH else np.exp(own + LOG_HALF - weighted)
        shorter = (256 ** (depth - 1) << bit) - 1 if depth else 0
        nodes, index = np.unique(nodes & shorter, return_inverse=True)
        levels.append((zeros, ones, trust, index))
        zeros, ones, longer = (np.bincount(index, x) for x in (zeros, ones, weighted))
    return levels, nodes, zeros, ones, longer


def pass_down(levels, sure: np.ndarray, rest: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, ...]:
    """From short to long: ``sure`` is what shorter contexts have said, ``rest`` the weight left, ``chance`` that of a 1."""
    for zeros, ones, trust, index in reversed(levels):
        sure, rest, chance = sure[index], rest[index], chance[index]
        own = (ones + 0.5) / (zeros + ones + 1)
        chance = np.where(zeros + ones > 0, sure + rest * own, chance)
        sure, rest = sure + rest * trust * own, rest * (1 - trust)
    return sure, rest, chance


def ascending(grams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    gram, n = (grams.column(c).to_numpy() for c in ("gram", "n"))
    order = np.argsort(gram)
    return gram[order], n[order]


def _table(schema: str, *columns) -> pa.Table:
    return pa.table(dict(zip((c.split()[0] for c in schema.split(", ")), columns)))


def sum_part(grams: pa.Table) -> pa.Table:
    """What the long contexts of a part add to the contexts of two bytes."""
    part = grams.column("part")[0].as_py()
    gram, n = ascending(grams)
    found = []
    for bit in range(8):
        nodes, zeros, ones, _, _ = choices(gram, n, bit)
        _, *sums = join_up(nodes, zeros, ones, None, bit, range(DEPTH, SHORT, -1))
        size = len(sums[0])
        found.append(_table(SUMS, np.full(size, part), np.full(size, bit, np.int32), *sums))
    return pa.concat_tables(found)


def join_short(sums: pa.Table) -> pa.Table:
    """For one of the eight choices, what contexts of up to two bytes say, for each part that asks."""
    bit = sums.column("bit")[0].as_py()
    asked = sums.column("node").to_numpy()
    nodes, index = np.unique(asked, return_inverse=True)
    levels, *_ = join_up(nodes, *(np.bincount(index, sums.column(c).to_numpy()) for c in ("zeros", "ones", "longer")), bit, range(SHORT, -1, -1))
    said = pass_down(levels, np.array([0.0]), np.array([1.0]), np.array([0.5]))
    return _table(SAID, sums.column("part"), sums.column("bit"), asked, *(x[index] for x in said))


def score_part(grams: pa.Table, said: pa.Table) -> pa.Table:
    """Log10 probability of the last byte of each sequence of a part."""
    gram, n = ascending(grams)
    score = np.zeros(len(gram))
    bits = said.column("bit").to_numpy()
    columns = [said.column(c).to_numpy() for c in ("node", "sure", "rest", "chance")]
    for bit in range(8):
        nodes, zeros, ones, index, one = choices(gram, n, bit)
        levels, *_ = join_up(nodes, zeros, ones, None, bit, range(DEPTH, SHORT, -1))
        short, *above = (x[bits == bit] for x in columns)
        order = np.argsort(short)  # the part asked for each of its short nodes once
        chance = pass_down(levels, *(x[order] for x in above))[2][index]
        score += np.log10(np.where(one, chance, 1 - chance))
    return pa.table({"gram": gram, "score": score})


def predictions(grams: DataFrame) -> DataFrame:
    """``gram`` and ``score``, the log10 probability of its last byte after the others, for every row of ``grams``.

    ``grams(gram, n)`` holds distinct sequences of six bytes, each as one number, and how
    often training saw them, which may be 0.  It is read more than once, so it should be a table.
    """
    parts = 1 + grams.count() // PART_GRAMS
    branch = F.shiftright("gram", 8).bitwiseAND(256 ** (SHORT + 1) - 1)
    placed = grams.select((branch % SPREAD % parts).alias("part"), "gram", F.col("n").cast("double").alias("n")).groupBy("part")
    said = placed.applyInArrow(sum_part, SUMS).groupBy("bit").applyInArrow(join_short, SAID)
    return placed.cogroup(said.groupBy("part")).applyInArrow(score_part, "gram bigint, score double")
