"""Toxicity learned from document labels and located in sentences.

Only whole documents are labelled, yet a few sentences make a document toxic.  So each
sentence gets a probability of its own, from its words and their beginnings, and a
document is toxic if at least one of its sentences is (noisy-or):

    p(document) = 1 - product over sentences of (1 - p(sentence))

Gradient steps on the labels' likelihood fit the sentence model through this formula.

Defined cases: null and empty texts have no sentences and score 0; equal texts get equal
scores; a model fitted without toxic examples scores everything 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecraft.llm.words import WordCache

SENTENCE = re.compile(rb"[^.!?\n]+")
MARKS = b",;:()[]{}\"'*#%&$|<>-_/\\"
VERDICT = "score double, sentences array<struct<start:bigint,stop:bigint,score:double>>"


def features(word: bytes) -> list[str]:
    """A lower-case word itself and its beginnings of three letters and more."""
    text = word.strip(MARKS).decode("utf-8", "replace")
    return [text + "$", *(text[:n] for n in range(3, min(len(text), 9) + 1))] if text else []


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its words' features."""

    bias: float = -math.inf
    weights: dict[str, float] = field(default_factory=dict)

    def word_weights(self) -> WordCache:
        known = self.weights
        return WordCache(lambda word: sum(known.get(f, 0.0) for f in features(word)))

    def judge(self, text: bytes, words: WordCache) -> tuple[float, list[dict]]:
        """The document's score and its offending sentences, as byte ranges of the text."""
        clean = 0.0  # log probability that no sentence is toxic
        found = []
        quiet = -math.log1p(math.exp(self.bias))
        for sentence in SENTENCE.finditer(text.lower()):
            weight = sum(map(words.__getitem__, sentence[0].split()))
            if not weight:
                clean += quiet
                continue
            odds = math.exp(min(self.bias + weight, 30.0))
            clean -= math.log1p(odds)
            if odds >= 1:
                found.append({"start": sentence.start(), "stop": sentence.end(), "score": odds / (1 + odds)})
        return -math.expm1(clean), found


def fit(texts: list[bytes], toxic: list[int], min_docs: int = 4, max_features: int = 4000,
        steps: int = 400, decay: float = 2e-4) -> ToxicityModel:
    """Fit the sentence model to document labels (1 toxic, 0 not).

    Only features of at least ``min_docs`` toxic documents that set these apart are used,
    ``max_features`` at most, those with the strongest evidence first.
    """
    y = np.array(toxic, bool)
    if not y.any() or y.all():
        return ToxicityModel()
    of_word = WordCache(features, max_words=10**9)
    sentences, owner = [], []
    in_toxic, in_clean = Counter(), Counter()
    for k, text in enumerate(texts):
        parts = [s.split() for s in SENTENCE.findall(text.lower())]
        sentences += parts
        owner += [k] * len(parts)
        (in_toxic if y[k] else in_clean).update({f for part in parts for w in part for f in of_word[w]})
    n_toxic, n_clean = int(y.sum()), int((~y).sum())
    evidence = {}
    for f, a in in_toxic.items():
        p, q = (a + 0.5) / (n_toxic + 1), (in_clean[f] + 0.5) / (n_clean + 1)
        if a >= min_docs and p > 2 * q:
            evidence[f] = a * math.log(p / q)
    names = sorted(evidence, key=lambda f: (-evidence[f], f))[:max_features]
    number = {f: i for i, f in enumerate(names)}
    known = WordCache(lambda w: [number[f] for f in of_word[w] if f in number], max_words=10**9)
    pairs = [(s, f) for s, part in enumerate(sentences) for w in part for f in known[w]]
    row, col = np.array(pairs, np.int64).reshape(-1, 2).T
    owner = np.array(owner, np.int64)

    # Adam on the mean log loss; the last parameter is the bias.
    theta = np.zeros(len(names) + 1)
    theta[-1] = -6.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(row, theta[col], len(owner)) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y))
        none = np.exp(clean)
        pull = np.where(y, -none / np.maximum(1 - none, 1e-12), 1.0)
        slope = pull[owner] * p / len(y)
        grad = np.append(np.bincount(col, slope[row], len(names)), slope.sum())
        grad[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        theta -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(float(theta[-1]), {f: float(w) for f, w in zip(names, theta) if abs(w) > 1e-3})


def verdict(text: Column, model: ToxicityModel) -> Column:
    """A struct column (see ``VERDICT``): each text's score and its offending sentences."""

    @F.arrow_udf(VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        words = model.word_weights()
        scores, found = [], []
        for text in texts.cast(pa.binary()):
            score, sentences = model.judge(text.as_py() or b"", words)
            scores.append(score)
            found.append(sentences)
            words.trim()
        place = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, place)], ["score", "sentences"])

    return judge(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the offending ``sentences`` of every row of ``docs``."""
    return docs.select("doc_id", verdict(F.col("text"), model).alias("verdict")).select("doc_id", "verdict.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns as they were."""
    return docs.where(verdict(F.col("text"), model)["score"] < limit)
