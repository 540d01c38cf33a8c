"""The context tree against a plain recursive one."""

import math
from collections import Counter

import pytest

from rulecraft.llm import context_tree


def estimate(zeros: int, ones: int) -> float:
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def plain_score(counts: Counter, gram: bytes) -> float:
    """Log10 probability of the last byte of ``gram``, bit by bit, from all counted sequences."""
    score = 0.0
    for bit in range(8):
        same = [(g[:-1], g[-1] >> (7 - bit) & 1, n) for g, n in counts.items() if g[-1] >> (8 - bit) == gram[-1] >> (8 - bit)]

        def tally(context: bytes) -> list[int]:
            return [sum(n for before, one, n in same if before.endswith(context) and one == side) for side in (0, 1)]

        def weighted(context: bytes) -> float:
            own = estimate(*tally(context))
            if len(context) == context_tree.DEPTH:
                return own
            longer = {before[len(before) - len(context) - 1 :] for before, _, _ in same if before.endswith(context)}
            return math.log(0.5 * math.exp(own) + 0.5 * math.exp(sum(map(weighted, longer))))

        def chance(context: bytes, otherwise: float) -> float:
            zeros, ones = tally(context)
            if not zeros + ones:
                return otherwise
            own = (ones + 0.5) / (zeros + ones + 1)
            if len(context) == context_tree.DEPTH:
                return own
            trust = 0.5 * math.exp(estimate(zeros, ones) - weighted(context))
            return trust * own + (1 - trust) * chance(gram[4 - len(context) : 5], own)

        one = chance(b"", 0.5)
        score += math.log10(one if gram[-1] >> (7 - bit) & 1 else 1 - one)
    return score


@pytest.mark.parametrize("part_grams", [4, 1 << 19])
def test_predictions_equal_a_recursive_tree(spark, monkeypatch, part_grams):
    monkeypatch.setattr(context_tree, "PART_GRAMS", part_grams)
    text = b"\n\n\n\n\nthe cat sat on the mat, the hat\n"
    counts = Counter(text[k : k + 6] for k in range(len(text) - 5))
    unseen = [b"on the", b"at the", b"zzzzzz", b"\xc3\xa9t\xc3\xa9 "[:6], b"e cats"]
    rows = [(int.from_bytes(gram), n) for gram, n in counts.items()]
    rows += [(int.from_bytes(gram), 0) for gram in {gram for gram in unseen if len(gram) == 6} - set(counts)]
    found = context_tree.predictions(spark.createDataFrame(rows, "gram bigint, n bigint")).collect()
    assert len(found) == len(rows)
    for gram, score in found:
        assert score == pytest.approx(plain_score(counts, gram.to_bytes(6)), abs=1e-6)


def test_no_sequences_give_no_predictions(spark):
    assert context_tree.predictions(spark.createDataFrame([], "gram bigint, n bigint")).count() == 0
