"""Text quality learned from document labels by attention over passages.

A document's label says nothing about where its text is good or poor, so a document is a bag
of passages.  Each passage is encoded by which kinds of characters follow each other in it and
by how often its words repeat.  A small network turns that into a vector ``h`` and gives the
passage a gated attention weight; the document's score comes from the weighted mean vector:

    weight(k) = softmax over passages of  w . (tanh(V h_k) * sigmoid(U h_k))
    p(good)   = sigmoid(c . sum of weight(k) h_k + c0)

All parts are fitted together, by gradient steps on the labels' likelihood.

Defined cases: null and empty texts count as one passage without characters; equal texts get
equal scores; a model fitted without examples of one class gives every text the share of good
labels it was told (one half if there were none at all).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS, MOST_PASSAGES = 64, 32
# Kinds of bytes; those of other scripts and all that is not listed have a kind of their own.
KINDS = [b" \t\r\x0b\x0c", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(48, 58)), b".", b",", b"!?", b";:-",
         b"'\"", b"()[]{}<>", b"|", b"#*$%&@~^=+\\/_`", bytes(range(128, 256))]
KIND = np.full(256, len(KINDS), np.int64)
for _number, _bytes in enumerate(KINDS):
    KIND[list(_bytes)] = _number
PAIRS = (len(KINDS) + 1) ** 2
WIDTH = PAIRS + 4
VERDICT = "score double, start bigint, stop bigint, weight double"


def encode(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage, and the byte at which each begins.

    Passages have ``PASSAGE_WORDS`` words, or more in texts that would have over ``MOST_PASSAGES``.
    """
    words = text.split()
    if not words:
        return np.zeros((1, WIDTH), np.float32), np.zeros(1, np.int64)
    kind = KIND[np.frombuffer(text, np.uint8)]
    solid = kind > 1
    begins = np.flatnonzero(solid & np.append(True, ~solid[:-1]))
    size = max(PASSAGE_WORDS, -(-len(words) // MOST_PASSAGES))
    starts = begins[::size].copy()
    starts[0] = 0
    n = len(starts)
    length = np.diff(starts, append=len(text))
    cell = kind * (len(KINDS) + 1)
    cell[:-1] += kind[1:]
    cell += np.repeat(np.arange(n) * PAIRS, length)
    out = np.empty((n, WIDTH), np.float32)
    out[:, :PAIRS] = np.sqrt(np.bincount(cell, minlength=n * PAIRS).reshape(n, PAIRS) / length[:, None])
    for k in range(n):
        part = words[k * size : (k + 1) * size]
        again = sum(map(bytes.__eq__, part[1:], part))
        out[k, PAIRS:] = again / len(part), len(set(part)) / min(len(part), PASSAGE_WORDS), np.log(length[k] / len(part)), np.log(len(part)) / 4
    return out, starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """The network's parts by name, and the mean and spread of the features it was fitted to."""

    parts: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags of passages; ``starts`` says at which row of ``x``, scaled, each bag begins."""
        p = self.parts
        owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(x)))
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        pull = (t * g) @ p["w"]
        raw = np.exp(pull - np.maximum.reduceat(pull, starts)[owner])
        weight = raw / np.add.reduceat(raw, starts)[owner]
        mean = np.add.reduceat(weight[:, None] * h, starts)
        return {"owner": owner, "h": h, "t": t, "g": g, "weight": weight, "mean": mean, "score": _sigmoid(mean @ p["c"] + p["c0"])}

    def slopes(self, x: np.ndarray, starts: np.ndarray, error: np.ndarray, f: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Gradient of the loss, given each bag's ``error`` (score less label, weighted)."""
        p, h, t, g, weight, owner = self.parts, f["h"], f["t"], f["g"], f["weight"], f["owner"]
        of_mean = (error[:, None] * p["c"])[owner]
        of_weight = (h * of_mean).sum(1)
        of_pull = weight * (of_weight - np.add.reduceat(weight * of_weight, starts)[owner])
        of_both = of_pull[:, None] * p["w"]
        of_t, of_g = of_both * g * (1 - t * t), of_both * t * g * (1 - g)
        of_h = (weight[:, None] * of_mean + of_t @ p["V"].T + of_g @ p["U"].T) * (1 - h * h)
        return {"W": x.T @ of_h, "b": of_h.sum(0), "V": h.T @ of_t, "U": h.T @ of_g, "w": (t * g).T @ of_pull,
                "c": f["mean"].T @ error, "c0": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], good: list[int], share: float, size: int = 12, steps: int = 240, blocks: int = 8,
        decay: float = 1e-3) -> PassageModel:
    """Fit the network to encoded documents and their labels (1 good, 0 poor).

    ``share`` is the share of good documents among all labelled ones; examples are weighted to match it.
    Each step learns from one of ``blocks`` mixed parts of the examples.
    """
    draw = np.random.default_rng(7)
    y = np.array(good, float)
    part = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    parts = {"W": part(WIDTH, size), "b": np.zeros(size, np.float32), "V": part(size, size), "U": part(size, size), "w": part(size), "c": part(size), "c0": np.zeros(1, np.float32)}
    if not len(y) or y.min() == y.max():
        share = min(max(share, 1e-6), 1 - 1e-6)
        parts["c"][:], parts["c0"][:] = 0, np.log(share / (1 - share))
        return PassageModel(parts, np.zeros(WIDTH), np.ones(WIDTH))
    x = np.concatenate(bags)
    model = PassageModel(parts, x.mean(0), x.std(0) + np.float32(0.02))
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    mixed = []
    for some in np.array_split(draw.permutation(len(y)), min(blocks, len(y))):
        own = [bags[k] for k in some]
        starts = np.cumsum([0, *map(len, own[:-1])])
        mixed.append(((np.concatenate(own) - model.mean) / model.spread, starts, y[some], weight[some] / len(some)))
    first, second = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(2))
    for step in range(1, steps + 1):  # Adam
        x, starts, label, weight = mixed[step % len(mixed)]
        found = model.forward(x, starts)
        for k, slope in model.slopes(x, starts, weight * (found["score"] - label), found).items():
            slope = slope + decay * parts[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            parts[k] -= 0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_bags(docs: DataFrame, labels: DataFrame, column: str, per_class: int) -> tuple[list[np.ndarray], list[int], float]:
    """Encoded texts and labels of up to ``per_class`` rows each of labels 1 and 0, and the share of 1 among all.

    ``labels`` holds ``doc_id`` and ``column``.  Texts are encoded where they lie, so that what
    reaches the driver is bounded by ``per_class`` and ``MOST_PASSAGES``, however long they are.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([encode(t.as_py() or b"")[0].astype(np.float16).tobytes() for t in texts.cast(pa.binary())], pa.binary())

    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1)).select("doc_id", F.col(column).cast("int").alias("label"))
    count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    pick = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    # At most 2 * per_class small rows.
    chosen = docs.select("doc_id", "text").join(F.broadcast(pick(0).unionByName(pick(1))), "doc_id")
    rows = chosen.select("doc_id", "label", encoded("text").alias("bag")).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["bag"]))
    bags = [np.frombuffer(r["bag"], np.float16).reshape(-1, WIDTH).astype(np.float32) for r in rows]
    return bags, [r["label"] for r in rows], count.get(1, 0) / sum(count.values()) if count else 0.5


def score_documents(docs: DataFrame, model: PassageModel) -> DataFrame:
    """``doc_id``, ``score`` and the passage that weighed most, as a byte range and its weight, of every row."""

    def judged(texts: list[bytes]) -> Iterator[tuple[float, int, int, float]]:
        bags, begins = zip(*map(encode, texts))
        starts = np.cumsum([0, *map(len, bags[:-1])])
        found = model.forward((np.concatenate(bags) - model.mean) / model.spread, starts)
        for k, (text, begin) in enumerate(zip(texts, begins)):
            weight = found["weight"][starts[k] : starts[k] + len(begin)]
            top = int(weight.argmax())
            stop = begin[top + 1] if top + 1 < len(begin) else len(text)
            yield float(found["score"][k]), int(begin[top]), int(stop), float(weight[top])

    @F.arrow_udf(VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        texts = texts.cast(pa.binary())
        for at in range(0, len(texts), 256):
            rows += judged([t.as_py() or b"" for t in texts[at : at + 256]])
        names = [c.split()[0] for c in VERDICT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return docs.select("doc_id", judge("text").alias("verdict")).select("doc_id", "verdict.*")
