"""Token counts, packed token files and packed sequences against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rulecraft.llm import packed_ids, packing, token_counts, token_files
from rulecraft.llm.tokens import WordTokenizer, word_tokenizer
from tests.llm.conftest import odd_texts, prose


def by_library(tokenizer_dir, text):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    return library.encode(text or "", add_special_tokens=False).ids + [1]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aBc'sé́İß.,! \n\t\x1c\x85\xa01日😀<|>")), max_size=40), max_size=4))
def test_word_by_word_encoding_is_that_of_whole_texts(texts):
    tokenizer = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    ids, ends, _ = tokenizer.encode([t.encode() for t in texts])
    parts = np.split(ids, ends[:-1]) if texts else []
    assert [p.tolist() for p in parts] == [tokenizer.library.encode(t, add_special_tokens=False).ids + [1] for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=50), st.integers(1, 60), st.integers(0, 3000), st.integers(0, 3000))
def test_packed_ids_round_trip(ids, times, start, stop):
    x = np.array(ids * times, np.uint32)
    payload = packed_ids.encode(x)
    assert (packed_ids.decode(payload) == x).all()
    assert (packed_ids.decode(payload, start, stop) == x[start:stop]).all()


def test_spliced_counts_equal_whole_texts(table, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    processor, _ = token_counts.load(model)
    draw = random.Random(3)
    mixed = "".join(draw.choice(["the ", "a", "😀", "  ", "\n", "日本", "é", "\x00", "▁"]) for _ in range(3000))
    # A run of letters without any stable place needs wider overlaps.
    rows = odd_texts() + [(20, mixed), (21, "thein" * 300)]
    got = token_counts.count_tokens(table(rows), model, chunk_chars=200, overlap=16).collect()
    want = [(i, len((t or "").encode()), len(processor.encode(t or ""))) for i, t in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert token_counts.count_tokens(table([]), model).count() == 0


def test_token_files_read_back_in_order(spark, table, tokenizer_dir, scratch_dir):
    rows = odd_texts()
    random.Random(1).shuffle(rows)
    path = f"{scratch_dir}/shards"
    token_files.write_token_shards(table(rows), os.path.join(tokenizer_dir, "word_bpe_49k.json"), path)
    got = sorted(token_files.read_token_shards(spark, path).collect(), key=lambda r: r["start"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want, start = [], 0
    for i, text in ordered:
        ids = by_library(tokenizer_dir, text)
        want.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) for r in got] == want


def test_empty_table_gives_empty_token_files(spark, table, tokenizer_dir, scratch_dir):
    token_files.write_token_shards(table([]), os.path.join(tokenizer_dir, "word_bpe_49k.json"), f"{scratch_dir}/none")
    assert token_files.read_token_shards(spark, f"{scratch_dir}/none").count() == 0


def cost_of(cuts, cost, places, length):
    starts = [0, *cuts[:-1]]
    return sum(length - (b - a) + cost[places.index(b)] for a, b in zip(starts, cuts))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9))
def test_cuts_are_the_cheapest(steps):
    length = 8
    places = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    cost = [0, *(c for _, c in steps)]
    best = None
    for mask in range(1 << (len(steps) - 1)):
        cuts = [p for k, p in enumerate(places[1:-1]) if mask >> k & 1] + [places[-1]]
        if max(b - a for a, b in zip([0, *cuts[:-1]], cuts)) <= length:
            found = cost_of(cuts, cost, places, length)
            best = found if best is None else min(best, found)
    assert cost_of(packing.best_cuts(places, cost, length), cost, places, length) == best


@pytest.mark.parametrize("length", [64, 2048])
def test_packing_keeps_every_id_once(table, tokenizer_dir, length):
    rows = odd_texts() + [(100 + k, prose(k, 300)) for k in range(30)]
    pieces = packing.pack(table(rows), os.path.join(tokenizer_dir, "word_bpe_49k.json"), length).collect()
    pieces.sort(key=lambda r: (r["sequence_id"], r["offset"]))
    filled = {}
    for r in pieces:
        assert r["offset"] == filled.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= length
    assert sum(filled.values()) > 0.9 * length * (len(filled) - 1)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    whole = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4")
    assert whole.tolist() == [i for _, text in ordered for i in by_library(tokenizer_dir, text)]


def test_forgotten_words_are_encoded_again(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    small, library = WordTokenizer(path, 1, max_words=60), Tokenizer.from_file(path)
    for seed in range(12):
        texts = [prose(seed, 50) + " straße, naïve!! " + prose(seed % 3, 20), "", "x\u0301 y"]
        ids, ends, _ = small.encode([t.encode() for t in texts])
        want = [i for t in texts for i in (*library.encode(t, add_special_tokens=False).ids, 1)]
        assert ids.tolist() == want and len(ends) == 3
        assert len(small.numbers) < 60 + 120
