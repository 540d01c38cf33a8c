"""Itemsets and rules against a brute-force count on small baskets built here,
including odd rows: repeated items, null items, empty and null baskets."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rulecraft.operators import mining, ranking
from rulecraft.operators import rules as R

BASKETS = [
    (1, ["a", "b", "c"]),
    (2, ["a", "b"]),
    (3, ["b", "a", "a"]),          # a repeat counts once
    (4, ["c", None, "d"]),         # a null item is ignored
    (5, []),                       # empty basket still counts towards N
    (6, None),                     # null basket too
    (7, ["a", "b", "c", "d"]),
    (8, ["A", "a "]),              # case and trailing spaces make other items
    (9, ["b", "c"]),
    (10, ["a", "c", "d"]),
]


def brute_itemsets(baskets, min_support, max_length=None):
    sets = [frozenset(x for x in (items or []) if x is not None) for _, items in baskets]
    n = len(sets)
    c = max(1, math.ceil(Fraction(str(min_support)) * n))
    counts = Counter()
    for s in sets:
        top = len(s) if max_length is None else min(len(s), max_length)
        for k in range(1, top + 1):
            for sub in itertools.combinations(sorted(s), k):
                counts[sub] += 1
    return {k: v for k, v in counts.items() if v >= c}, n


def brute_rules(itemsets, n):
    out = {}
    for items, f in itemsets.items():
        if len(items) < 2:
            continue
        for k in range(1, len(items)):
            for a in itertools.combinations(items, k):
                cset = tuple(x for x in items if x not in a)
                fa, fc = itemsets[a], itemsets[cset]
                conv = math.inf if f == fa else (1 - fc / n) / (1 - f / fa)
                out[(a, cset)] = (f, fa / n, fc / n, f / n, f / fa, f * n / (fa * fc),
                                  f / n - (fa / n) * (fc / n), conv)
    return out


@pytest.fixture
def baskets(spark):
    return spark.createDataFrame(BASKETS, "id int, items array<string>")


@pytest.mark.parametrize("min_support,max_length", [(0.1, None), (0.2, None), (0.1, 2), (0.3, 1), (0.0001, None)])
def test_frequent_itemsets_match_brute_force(baskets, min_support, max_length):
    got, n = mining.frequent_itemsets(baskets, min_support, ["id"], max_length=max_length)
    want, want_n = brute_itemsets(BASKETS, min_support, max_length)
    assert n == want_n == len(BASKETS)
    rows = {tuple(r["items"]): (r["size"], r["freq"], r["support"]) for r in got.collect()}
    assert rows == {k: (len(k), v, v / n) for k, v in want.items()}


def test_rules_match_brute_force(baskets):
    itemsets, n = mining.frequent_itemsets(baskets, 0.1, ["id"])
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["freq"], *[r[m] for m in R.METRICS])
           for r in R.association_rules(itemsets, n).collect()}
    want = brute_rules(brute_itemsets(BASKETS, 0.1)[0], n)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][0] == v[0]
        for a, b in zip(got[k][1:], v[1:]):
            assert a == pytest.approx(b) or (math.isinf(a) and math.isinf(b))


def test_rank_and_order_break_ties_fully(baskets):
    itemsets, n = mining.frequent_itemsets(baskets, 0.1, ["id"])
    rules = R.association_rules(itemsets, n)
    ranked = R.rank_rules(rules).collect()
    by_antecedent = {}
    for r in ranked:
        by_antecedent.setdefault(tuple(r["antecedents"]), []).append(r)
    for rows in by_antecedent.values():
        expected = sorted(rows, key=lambda r: (-r["confidence"], -r["lift"], len(r["consequents"]),
                                               list(r["consequents"])))
        assert [r["rank"] for r in expected] == list(range(1, len(rows) + 1))
    ordered = R.order_rules(rules).orderBy("position").collect()
    keys = [(-r["confidence"], -r["lift"], len(r["consequents"]), list(r["consequents"]), list(r["antecedents"]))
            for r in ordered]
    assert keys == sorted(keys)
    assert [r["position"] for r in ordered] == list(range(1, len(ordered) + 1))


def test_best_rule_is_rank_one(baskets):
    itemsets, n = mining.frequent_itemsets(baskets, 0.1, ["id"])
    rules = R.association_rules(itemsets, n)
    best = {tuple(r["antecedents"]): tuple(r["consequents"]) for r in R.best_rule(rules, ["consequents"]).collect()}
    first = {tuple(r["antecedents"]): tuple(r["consequents"])
             for r in R.rank_rules(rules).where(F.col("rank") == 1).collect()}
    assert best == first


def test_maximal_and_closed_itemsets(baskets):
    itemsets, _ = mining.frequent_itemsets(baskets, 0.1, ["id"])
    rows = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    maximal = {tuple(r["items"]) for r in mining.maximal_itemsets(itemsets).collect()}
    closed = {tuple(r["items"]) for r in mining.closed_itemsets(itemsets).collect()}
    want_max = {s for s in rows if len(s) >= 2 and not any(set(s) < set(t) for t in rows)}
    want_closed = {s for s, f in rows.items() if not any(set(s) < set(t) and rows[t] == f for t in rows)}
    assert maximal == want_max
    assert closed == want_closed


def test_itemset_baskets_lists_every_holder(baskets):
    itemsets, _ = mining.frequent_itemsets(baskets, 0.1, ["id"])
    got = Counter((tuple(r["items"]), r["id"]) for r in mining.itemset_baskets(baskets, itemsets, ["id"], 2).collect())
    pairs = {tuple(r["items"]) for r in itemsets.where("size = 2").collect()}
    want = Counter()
    for bid, items in BASKETS:
        s = set(x for x in (items or []) if x is not None)
        for p in pairs:
            if set(p) <= s:
                want[(p, bid)] += 1
    assert got == want


def test_to_baskets_from_a_long_table(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (1, "x"), (2, None), (2, "z")], "k int, item string")
    got = {r["k"]: r["items"] for r in mining.to_baskets(rows, ["k"], "item").collect()}
    assert got == {1: ["x", "y"], 2: ["z"]}


def test_min_count_reads_support_as_exact_decimal():
    assert mining.min_count(1000, 0.001) == 1
    assert mining.min_count(1001, 0.001) == 2
    assert mining.min_count(3, 0.1) == 1
    assert mining.min_count(10, 0.3) == 3


@pytest.mark.parametrize("support", [0.2, 0.5])
def test_wide_baskets_equal_an_enumeration(spark, support):
    draw = random.Random(11)
    rows = [(k, sorted(draw.sample([f"i{n:02}" for n in range(14)], draw.randint(0, 14)))) for k in range(40)]
    rows += [(100 + k, [f"i{n:02}" for n in range(14)]) for k in range(5)]
    found, n = mining.frequent_itemsets(spark.createDataFrame(rows, "id int, items array<string>"), support, ["id"])
    count = Counter(c for _, items in rows for k in range(1, len(items) + 1) for c in combinations(items, k))
    assert {(tuple(r["items"]), r["size"], r["freq"]) for r in found.collect()} == {
        (items, len(items), freq) for items, freq in count.items() if freq >= support * n}


def test_equal_wide_baskets_cost_one_basket(spark):
    """Twenty-four items that few baskets share: only what is frequent is ever listed."""
    wide = [f"w{n:02}" for n in range(24)]
    rows = [(k, wide[k % 20 : k % 20 + 4] + [f"r{k}-{n}" for n in range(20)]) for k in range(400)]
    found, _ = mining.frequent_itemsets(spark.createDataFrame(rows, "id int, items array<string>"), 0.04, ["id"])
    assert found.agg(F.max("size")).first()[0] == 4


def test_subsets_of_a_wide_basket(spark):
    items = [f"i{n:02}" for n in range(26)]
    found = mining.subset_rows(spark.createDataFrame([(1, items)], "id int, items array<string>"), 4, 4, ["id"])
    assert {tuple(r["itemset"]) for r in found.collect()} == set(combinations(items, 4))


@pytest.mark.parametrize("large", [1, 10, 10**6])
def test_ranks_do_not_depend_on_what_counts_as_large(spark, large):
    draw = random.Random(5)
    rows = [(draw.choice(["a", "a", "a", "b", None]), k, f"x{k}") for k in draw.sample(range(5000), 3000)]
    table = spark.createDataFrame(rows, "team string, value int, name string")
    ranked = ranking.rank_within(table, ["team"], [F.col("value").desc()], large=large)
    want = {}
    for team in ("a", "b", None):
        want |= {name: k for k, (_, _, name) in enumerate(sorted((r for r in rows if r[0] == team), key=lambda r: -r[1]), 1)}
    assert ranked.columns == ["team", "value", "name", "rank"]
    assert {r["name"]: r["rank"] for r in ranked.collect()} == want


def test_rare_subsets_of_frequent_items_are_not_counted(spark):
    """Every item is frequent, but only one pair and no larger set is: nothing longer than a pair is listed."""
    rows = [(k, ["a", "b", f"c{k % 10}", f"d{k // 10}"]) for k in range(100)]
    sets = spark.createDataFrame(rows, "id int, items array<string>")
    linked = mining._linked_subsets(sets, lambda x, y: (x == "a") & (y == "b"), None)
    assert linked.isEmpty()
    found, _ = mining.frequent_itemsets(sets, 0.11, ["id"])
    assert {(tuple(r["items"]), r["freq"]) for r in found.collect()} == {(("a",), 100), (("b",), 100), (("a", "b"), 100)}
    found, _ = mining.frequent_itemsets(sets, 0.1, ["id"])
    assert found.where("size = 3").count() == 20 and found.agg(F.max("size")).first()[0] == 3


def test_ordered_rules_sort_counts_only(spark, monkeypatch):
    """Each split of an itemset is looked up once, and metrics are worked out after the sort."""
    sorted_columns, position = [], ranking.global_position

    def noted(df, *args, **kwargs):
        sorted_columns.extend(df.columns)
        return position(df, *args, **kwargs)

    monkeypatch.setattr(R, "global_position", noted)
    baskets = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, ["c", "d"]), (4, [])], "id int, items array<string>")
    itemsets, n = mining.frequent_itemsets(baskets, 1e-7, ["id"])
    assert R.rule_splits(itemsets, both_ways=False).count() * 2 == R.rule_splits(itemsets).count() == 14
    got = R.order_counted(R.counted_rules(itemsets), n, 1.0)
    assert sorted(sorted_columns) == ["antecedents", "consequents", "fa", "fc", "freq"]
    want = R.order_rules(R.filter_by_lift(R.association_rules(itemsets, n), 1.0), "rank")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))
