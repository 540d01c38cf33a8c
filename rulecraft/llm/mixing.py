"""Mix documents of uncertain domain so that token totals per domain meet targets.

A classifier fitted to a labelled table gives each text a probability for every domain, so
a text belongs to several domains in part.  Each document gets a rate, how often it is used
on average, and the expected tokens of a domain are the sum over documents of

    rate * tokens * probability of the domain

Projected gradient steps on the squared distance to the targets move all rates at once.
A step needs only one number per domain from the whole table, and any document's rate
follows from its own probabilities and the list of steps, so no rate is ever stored.

Defined cases: a null or empty text has no tokens and its rate changes nothing; equal texts
get equal rates; targets that rates within their limits cannot reach are met as nearly as
possible, which is logged as a warning.
"""

from __future__ import annotations

import logging
import math
import re
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecraft.llm.words import WordCache
from rulecraft.session import work_dir

logger = logging.getLogger(__name__)

BUCKETS = 4096
EXTRA = 3  # constant, share of distinct words, length
RATES = "tokens bigint, domains array<double>, rate double"


LETTERS = bytes(
    ord("a") if 97 <= c <= 122 or c > 127 else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else c for c in range(256)
)
REPEATED = re.compile(rb"(.)\1+", re.DOTALL)


def word_features(word: bytes) -> int:
    """Buckets for a word's beginning and for its shape, in which runs of letters count as one, as one number."""
    start = word.strip(b".,;:!?*#%&$|\"'()").lower()[:6]
    shape = REPEATED.sub(rb"\1", word.translate(LETTERS))
    return xxhash.xxh32_intdigest(start) % BUCKETS * BUCKETS + xxhash.xxh32_intdigest(shape, 1) % BUCKETS


def vector(text: bytes, words: WordCache) -> tuple[int, np.ndarray]:
    """The number of words of a text and its features, of length one but for the extra ones."""
    found = text.split()
    out = np.zeros(BUCKETS + EXTRA, np.float32)
    out[BUCKETS] = 1
    if found:
        pairs = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
        counts = np.bincount(pairs // BUCKETS, minlength=BUCKETS) + np.bincount(pairs % BUCKETS, minlength=BUCKETS)
        # The squares of the roots add up to two features a word.
        out[:BUCKETS] = np.sqrt(counts / (2 * len(found)))
        out[BUCKETS + 1 :] = len(set(found)) / len(found), math.log1p(len(found)) / 10
    return len(found), out


@dataclass
class Mixture:
    """A domain classifier and the steps that lead from a rate of 1 to each document's own."""

    domains: list[str]
    weights: np.ndarray
    low: float = 0.0
    high: float = 4.0
    steps: list[np.ndarray] = field(default_factory=list)
    reached: dict[str, float] = field(default_factory=dict)  # each domain's share of the tokens that the rates give

    def with_shares(self, sampled: list[int], known: list[int]) -> Mixture:
        """Correct a classifier fitted to ``sampled`` rows per domain for how common domains are among ``known`` rows."""
        shift = np.log((np.array(known) + 1) / max(sum(known), 1)) - np.log((np.array(sampled) + 1) / max(sum(sampled), 1))
        self.weights[BUCKETS] += shift.astype(np.float32)
        return self

    def posteriors(self, vectors: np.ndarray) -> np.ndarray:
        z = vectors @ self.weights
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rate = np.clip(np.ones(len(posteriors)), self.low, self.high)
        for step in self.steps:
            rate = np.clip(rate - posteriors @ step, self.low, self.high)
        return rate


def fit_classifier(texts: list[bytes], domains: list[str], names: list[str], steps: int = 300, decay: float = 3e-6) -> np.ndarray:
    """Softmax regression by accelerated gradient steps; returns a weight for each feature and domain."""
    words = WordCache(word_features)
    x = np.array([vector(text, words)[1] for text in texts], np.float32).reshape(-1, BUCKETS + EXTRA)
    y = np.array([[d == name for name in names] for d in domains], np.float32).reshape(-1, len(names))
    weights = ahead = np.zeros((BUCKETS + EXTRA, len(names)), np.float32)
    for k in range(steps if len(x) else 0):
        z = x @ ahead
        z = np.exp(z - z.max(axis=1, keepdims=True))
        slope = x.T @ (z / z.sum(axis=1, keepdims=True) - y) / len(x) + decay * ahead
        new = ahead - np.float32(1.0) * slope
        weights, ahead = new, new + np.float32(k / (k + 3)) * (new - weights)
    return weights


def rates(text: Column, mixture: Mixture) -> Column:
    """A struct column (see ``RATES``): each text's tokens, domain probabilities and rate."""

    @F.arrow_udf(RATES)
    def rate(texts: pa.Array) -> pa.Array:
        words = WordCache(word_features)
        tokens, posteriors = [], [np.empty((0, len(mixture.domains)))]
        texts = texts.cast(pa.binary())
        for at in range(0, len(texts), 512):
            found = [vector(t.as_py() or b"", words) for t in texts[at : at + 512]]
            words.trim()
            tokens += [n for n, _ in found]
            posteriors.append(mixture.posteriors(np.array([v for _, v in found])))
        all_ = np.concatenate(posteriors)
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.int64()), pa.array(list(all_), pa.list_(pa.float64())), pa.array(mixture.rates(all_))],
            ["tokens", "domains", "rate"],
        )

    return rate(text)


def domain_table(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``doc_id``, ``tokens`` and ``domains`` of every row of ``docs``, written down for the steps to come."""
    path = work_dir(docs.sparkSession, "domains")
    docs.select("doc_id", rates(F.col("text"), mixture).alias("r")).select("doc_id", "r.tokens", "r.domains").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def rates_of(domains: Column, mixture: Mixture) -> Column:
    """The rate of documents whose domain probabilities are known."""

    @F.arrow_udf("double")
    def rate(known: pa.Array) -> pa.Array:
        return pa.array(mixture.rates(known.flatten().to_numpy().reshape(-1, len(mixture.domains))), pa.float64())

    return rate(domains)


def fit_rates(table: DataFrame, mixture: Mixture, shares: dict[str, float], growth: float | None = 1.0,
              tolerance: float = 1e-3, most_steps: int = 15) -> Mixture:
    """Find the steps after which expected tokens per domain are ``shares`` of ``growth`` times the corpus.

    ``table`` holds ``tokens`` and ``domains`` (see ``domain_table``).  Without ``growth``, the corpus
    grows as far as it must for every rate to be ``mixture.low`` or more, and ``high`` follows.
    """
    n = len(mixture.domains)
    at = lambda k: F.col("domains")[k]
    moments = table.agg(F.sum("tokens"), *(F.sum(F.col("tokens") * at(i) * at(j)) for i in range(n) for j in range(n))).first()
    total = moments[0] or 0
    if not total:
        return mixture
    curve = np.array(moments[1:]).reshape(n, n) / total
    curve += 1e-6 * np.eye(n)
    share = np.array([shares.get(d, 0.0) for d in mixture.domains])
    if growth is None:
        # Rates of growth * (use @ probabilities) meet the targets, and lie between the least and the largest use.
        use = np.linalg.solve(curve, share)
        if use.min() > 0:
            growth = max(1.0, mixture.low / use.min())
        else:
            growth = max(1.0, mixture.low * max(t / s for t, s in zip(curve.sum(axis=1), share) if s > 0))
        mixture = replace(mixture, high=max(mixture.high, growth * use.max()))
    wanted = growth * share

    def reached(trial: Mixture) -> np.ndarray:
        """Expected tokens per domain, as shares of the corpus."""
        used = F.col("tokens") * rates_of(F.col("domains"), trial)
        return np.array(table.select("domains", used.alias("used")).agg(*(F.sum(F.col("used") * at(k)) for k in range(n))).first()) / total

    miss = reached(mixture) - wanted
    size = 1.0
    for _ in range(most_steps):
        if np.abs(miss).max() < tolerance or size < 0.1:
            break
        # Scaled by the table's second moments, a full step is exact where no rate hits a limit.
        trial = Mixture(mixture.domains, mixture.weights, mixture.low, mixture.high,
                        [*mixture.steps, size * np.linalg.solve(curve, miss)])
        after = reached(trial) - wanted
        if (after**2).sum() < (miss**2).sum() * (1 - 1e-4):
            mixture, miss = trial, after
        else:
            size /= 2
    got = miss + wanted
    mixture = replace(mixture, reached=dict(zip(mixture.domains, (got / max(got.sum(), 1e-12)).tolist())))
    report = logger.info if np.abs(miss).max() < tolerance else logger.warning
    report("tokens by domain, as shares of the corpus: reached %s, wanted %s", *(dict(zip(mixture.domains, x.round(4).tolist())) for x in (got, wanted)))
    return mixture


def copies(rate: Column, doc_id: Column, seed: int = 11) -> Column:
    """A whole number of uses whose mean over documents is the rate; the id alone decides how it is rounded."""
    return F.floor(rate + F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)).cast("int")


def repeat_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each row of ``docs`` as often as its rate says, with all its columns as they were."""
    times = copies(rates(F.col("text"), mixture)["rate"], F.col("doc_id"))
    name = "uses of a document"
    return docs.withColumn(name, F.explode(F.array_repeat(F.lit(0), times))).drop(name)
