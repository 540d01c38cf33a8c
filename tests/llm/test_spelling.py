from __future__ import annotations

import random

from hypothesis import given, strategies as st

from rulecraft.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """All words one inserted, deleted or replaced letter away."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def plain_groups(count: dict[str, int]) -> set[tuple]:
    letters = "".join({c for word in count for c in word})
    near = {word: edits(word, letters) & count.keys() for word in count}
    form = {}
    for word in count:
        best = min(near[word], key=lambda w: (-count[w], w), default=None)
        if best and count[best] >= 2 * count[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def test_groups_equal_a_comparison_with_all_edits(spark):
    draw = random.Random(3)
    count = {"".join(draw.choices("abé", k=draw.randint(5, 8))): draw.choice([1, 2, 3, 5, 9, 40]) for _ in range(900)}
    found = spelling.variant_groups(spark.createDataFrame(list(count.items()), "word string, n bigint"))
    assert {tuple(row) for row in found.collect()} == plain_groups(count)


@given(st.text("abcd", min_size=5, max_size=9), st.data())
def test_one_edit_always_meets_in_the_index(word, data):
    other = data.draw(st.sampled_from(sorted(w for w in edits(word, "abcd") if len(w) >= 5)))
    pairs = sorted({w[k : k + 2] for w in (word, other) for k in range(len(w) - 1)}, key=hash)
    rank, frequency = {pair: k for k, pair in enumerate(pairs)}, {pair: 1 + k for k, pair in enumerate(pairs)}
    a, b = (spelling.index_word(w, rank, frequency) for w in (word, other))
    first, second = (a, b) if a[0] <= b[0] else (b, a)
    assert set(first[1]) & set(second[2])


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), min_size=3, unique_by=lambda x: x[0]))
def test_pivots_are_the_cheapest_pair_that_does_not_overlap(grams):
    places, cost = zip(*sorted(grams))
    price = dict(zip(places, cost))
    first, second = spelling.pivots(list(places), list(cost))
    assert second >= first + 2
    assert price[first] + price[second] == min(price[i] + price[j] for i in places for j in places if j >= i + 2)


def test_words_of_odd_texts(spark, table):
    docs = table([(1, "Straße STRASSE straße"), (1, "Straße STRASSE straße"), (2, None), (3, ""), (4, "naïve-naïve 12 Ω"), (None, "naïve café")])
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("straße", 4), ("naïve", 3)}
    assert {tuple(r) for r in spelling.word_counts(docs, min_length=4, min_count=1).collect()} == {
        ("straße", 4), ("strasse", 2), ("naïve", 3), ("café", 1)}
    assert spelling.variant_groups(spelling.word_counts(docs.limit(0))).isEmpty()
