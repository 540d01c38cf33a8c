"""Quality, sharding, fingerprints, near-duplicates, toxicity, language model and mixing."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from rulecraft.llm import fingerprints, language_model, mixing, near_duplicates, quality, sharding, toxicity
from rulecraft.llm.context_tree import predictions
from rulecraft.llm.shingles import MinHasher, shingle_set, word_hashes
from tests.llm.conftest import COLUMNS, odd_texts, prose


def test_quality_counts_equal_a_plain_count(table):
    rows = odd_texts() + [(20, "a b c d a b c x\na b\na b\n##"), (21, prose(1, 200)), (22, "tick tock " * 200)]
    found = quality.judge_documents(table(rows)).collect()
    by_id = {r["doc_id"]: r for r in found}
    for i, text in rows:
        words = [w for w in (text or "").encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        r = by_id[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), len(b"".join(words).decode()), len(covered), len(lines) - len(set(lines)))
    assert by_id[21]["kept"] and not by_id[22]["kept"] and not by_id[1]["kept"]
    kept = quality.keep_good(table(rows))
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert quality.judge_documents(table([])).count() == 0


def test_random_letters_are_incompressible(table):
    draw = random.Random(0)
    noise = " ".join("".join(chr(draw.randint(33, 126)) for _ in range(30)) for _ in range(100))
    assert quality.judge_documents(table([(1, noise)])).first()["reason"] == "incompressible"


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1000, 1025])
def test_permutation_has_an_inverse(n):
    places = sharding.permute(np.arange(n), n, 9)
    assert sorted(places.tolist()) == list(range(n))
    assert (sharding.unpermute(places, n, 9) == np.arange(n)).all()


def test_shards_are_even_and_computable(table):
    rows = odd_texts() + [(100 + k, prose(k, 5)) for k in range(50)]
    placed = sharding.shuffled_shards(table(rows), 4, seed=3).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert len(placed) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in placed if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    last = next(r for r in placed if r["doc_id"] == 149)
    assert sharding.row_at(last["shard"], last["slot"], 4, len(rows), 3) == len(rows) - 1
    assert sharding.shuffled_shards(table([]), 4).count() == 0


def test_peeling_recovers_what_differs():
    draw = np.random.default_rng(1)
    words = word_hashes()
    new = lambda n: draw.integers(0, 2**63, n, dtype=np.uint64)
    sizes = [(0, 0), (1, 0), (5, 9), (200, 3), (0, 400)]
    common = [new(50) for _ in sizes]
    only = [(new(a), new(b)) for a, b in sizes]
    side = lambda k: fingerprints.Passages(
        np.concatenate([np.concatenate([c, o[k]]) for c, o in zip(common, only)]),
        np.repeat(np.arange(len(sizes)), [50 + s[k] for s in sizes]), len(sizes))
    digests, owner, sign = fingerprints.differing(side(0), side(1))
    for text, (a, b) in enumerate(only):
        assert set(digests[(owner == text) & (sign == 1)]) == set(a)
        assert set(digests[(owner == text) & (sign == -1)]) == set(b)
    same = fingerprints.passages([b"one two\nthree", b"one two\nthree", b""], words)
    assert fingerprints.fingerprints(same)[0] == fingerprints.fingerprints(same)[1]


def test_edits_follow_the_next_document(table):
    rows = [r for r in odd_texts() if r[0] != 6] + [(30 + k, prose(k, 200)) for k in range(20)]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(table(rows)).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0))

    for k, (i, text) in enumerate(ordered):
        changed = fingerprints.edited(text, ordered[(k + 1) % len(ordered)][1])
        assert found[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
    assert found[35]["near_edited"] > 0.6 > 0.2 > found[35]["near_next"]
    assert fingerprints.fingerprint_edits(table([])).count() == 0


def components(sets, percent):
    """Smallest reachable id by comparing all pairs."""
    root = {i: i for i in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        common, together = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if common and 100 * common >= percent * together:
            x, y = top(a), top(b)
            root[max(x, y)] = min(x, y)
    return {i: top(i) for i in sets}


def test_near_duplicates_equal_all_pairs(table):
    draw = random.Random(4)
    rows = [r for r in odd_texts() if r[0] != 9]
    for family in range(4):
        base = prose(family, 80).split()
        for k in range(40):
            words = base[:]
            for _ in range(draw.randint(0, 5)):
                words[draw.randrange(len(words))] = draw.choice(["new", "other", f"w{k}"])
            rows.append((1000 * (family + 1) + k, " ".join(words)))
    got = near_duplicates.group_documents(table(rows), width=3, percent=85).collect()
    sets = {}
    for i, text in rows:
        words = (text or "").lower().encode().split()
        if i is not None:
            sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    want = components(sets, 85)
    assert {r["doc_id"]: r["component_id"] for r in got} == want | {None: None}
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got if r["doc_id"] is not None)
    kept = near_duplicates.keep_first(table(rows), width=3, percent=85)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, c in want.items() if i == c} | {None}
    assert near_duplicates.group_documents(table([])).count() == 0


def test_repeated_rows_stay_once(table):
    rows = [(1, "one two"), (1, "one two"), (2, "one two"), (3, None), (3, None), (None, "four"), (None, "four")]
    kept = [r["doc_id"] for r in near_duplicates.keep_first(table(rows)).collect()]
    assert Counter(kept) == {1: 1, 3: 1, None: 2}


def test_near_duplicates_meet_behind_unlike_smaller_ids(table):
    words = [f"w{k}" for k in range(200)]
    near = [" ".join(words), " ".join(words[:-1])]
    # For each chunk of the signature, a text of just the words that decide it takes the chunk's keys.
    hasher, hashes = MinHasher(near_duplicates.CHUNKS * near_duplicates.CHUNK), word_hashes()
    one = [hasher.signature(shingle_set(w.encode(), 1, hashes)) for w in words]
    deciding = np.argmin(one, axis=0).reshape(near_duplicates.CHUNKS, -1)
    rows = [(k, " ".join(words[w] for w in chunk)) for k, chunk in enumerate(deciding)] + [(100, near[0]), (101, near[1])]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_documents(table(rows), width=1).collect()}
    assert found == {k: k for k in range(10)} | {100: 100, 101: 100}


def test_toxicity_is_learned_and_located(table):
    # Made up for the test: the insult "blurgh" marks toxic documents.
    texts = [prose(k, 100) + (" You blurgh kato. " + prose(k + 500, 30) if k % 4 == 0 else "") for k in range(400)]
    toxic = [int(k % 4 == 0) for k in range(400)]
    model = toxicity.fit([t.encode() for t in texts[:300]], toxic[:300])
    rows = list(enumerate(texts[300:])) + [(None, None), (900, ""), (901, "blurgh " * 3)]
    found = toxicity.score_documents(table(rows), model).collect()
    for r, (i, text), y in zip(found, rows, toxic[300:] + [0, 0, 1]):
        assert r["doc_id"] == i and (r["score"] >= 0.5) == bool(y)
        if y:
            assert any(b"blurgh" in text.encode()[s["start"] : s["stop"]] for s in r["sentences"])
    assert toxicity.drop_toxic(table(rows), model).count() == 77
    assert toxicity.score_documents(table([(1, "a")]), toxicity.fit([b"a"], [0])).first()["score"] == 0


def test_language_model_counts_and_prefers_its_language(table):
    rows = odd_texts() + [(100 + k, prose(k, 150)) for k in range(60)]
    rows += [(200, prose(999, 150)), (201, prose(999, 150)[::-1])]
    learn = F.col("doc_id") < 200
    found = language_model.score_texts(table(rows), learn).collect()
    assert len(found) == len(rows)
    known = Counter()
    for i, text in rows:
        if i is not None and i < 200:
            known.update([*(text or "").encode().lower().split(), b"\n"])
    total, distinct = sum(known.values()), len(known)
    texts = dict(rows)
    for r in found:
        tokens = [*(texts[r["doc_id"]] or "").encode().lower().split(), b"\n"]
        want = sum(math.log10((known[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(known[t] > 0 for t in tokens), total)
        assert r["base_score"] == pytest.approx(want)
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[200] > 1.3 * score[201]
    untaught = language_model.score_texts(table([(1, "ab")]), F.lit(False)).first()
    assert untaught["score"] == pytest.approx(3 * math.log10(1 / 256))
    assert language_model.score_texts(table([]), F.lit(True)).count() == 0


def test_byte_model_is_a_distribution(spark):
    text = prose(5, 400).encode()
    grams, _ = language_model.byte_grams([text.split()])
    counts = Counter(grams.tolist())
    contexts = [int(gram) >> 8 << 8 for gram in (grams[100], grams[7], 123456789)]
    for context in contexts:
        counts.update({context | byte: 0 for byte in range(256)})
    found = predictions(spark.createDataFrame(list(counts.items()), "gram bigint, n bigint")).collect()
    assert len(found) == len(counts)
    score = {r["gram"]: r["score"] for r in found}
    for context in contexts:
        assert sum(10 ** score[context | byte] for byte in range(256)) == pytest.approx(1, abs=1e-5)


def test_no_task_gets_the_whole_byte_model(table, monkeypatch):
    def broadcast(*_):
        raise AssertionError("the model grows with the corpus")

    monkeypatch.setattr(SparkContext, "broadcast", broadcast)
    found = language_model.score_texts(table([(1, "once seen"), (2, "once seen"), (3, "qzjx vwkp")]), F.col("doc_id") == 1).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[1] == score[2] > score[3]


def test_mixture_meets_its_targets(table):
    texts = [prose(k, 80) if k % 4 else " ".join(f"{w}#{k % 7}" for w in prose(k, 80).split()) for k in range(400)]
    names = ["plain", "marked"]
    domains = [names[k % 4 == 0] for k in range(400)]
    weights = mixing.fit_classifier([t.encode() for t in texts[:200]], domains[:200], names)
    docs = table(list(enumerate(texts)) + [(None, None), (900, "")])
    mixture = mixing.Mixture(names, weights)
    mixture = mixing.fit_rates(mixing.domain_table(docs, mixture), mixture, {"plain": 0.5, "marked": 0.5})
    rated = docs.select("doc_id", mixing.rates(F.col("text"), mixture).alias("r")).select("doc_id", "r.*").collect()
    right = [np.argmax(r["domains"]) == names.index(domains[r["doc_id"]]) for r in rated if (r["doc_id"] or 900) < 400]
    assert np.mean(right) > 0.95
    total = sum(r["tokens"] for r in rated)
    for k in range(2):
        assert sum(r["tokens"] * r["rate"] * r["domains"][k] for r in rated) / total == pytest.approx(0.5, abs=0.01)
    table_of_domains = mixing.domain_table(docs, mixture)
    grown = mixing.fit_rates(table_of_domains, mixing.Mixture(names, weights, low=1.0), {"plain": 0.95, "marked": 0.05}, growth=None)
    assert grown.reached == pytest.approx({"plain": 0.95, "marked": 0.05}, abs=0.002)
    assert table_of_domains.agg(F.min(mixing.rates_of(F.col("domains"), grown))).first()[0] >= 1
    mixture.low = 1.0
    repeated = mixing.repeat_documents(docs, mixture)
    assert repeated.columns == docs.columns and repeated.select("doc_id").distinct().count() == 402
    empty = mixing.fit_rates(mixing.domain_table(table([]), mixture), mixing.Mixture(names, weights), {"plain": 1.0})
    assert mixing.repeat_documents(table([]), empty).count() == 0
