"""Greedy completion and accept/reject replay against a plain-Python walk over
the same rules, on baskets, drafts and replies built here (with odd replies:
re-deliveries, other spellings, nulls and out-of-order arrival)."""

from __future__ import annotations

import random

import pytest

from rulecraft.operators import mining
from rulecraft.operators import recommend as Rec
from rulecraft.operators import rules as R
from rulecraft.sources.sinks import write_table

ITEMS = list("abcdefgh")


def make_baskets(seed=3, count=80):
    rnd = random.Random(seed)
    out = []
    for i in range(count):
        k = rnd.randint(1, 6)
        weights = [8, 6, 5, 4, 3, 2, 2, 1]
        out.append((i, rnd.choices(ITEMS, weights=weights, k=k)))
    return out


DRAFTS = [
    (1, ["a"]), (2, ["b", "a"]), (3, []), (4, ["h"]), (5, ["a", "b", "c", "d", "e", "f"]),
    (6, ["c"]), (7, ["d", "e"]), (8, ["a", "c"]), (9, ["zz"]), (10, ["b"]),
]

REPLIES = [
    (1, 1, "reject"), (1, 2, "accept"), (1, 3, "accept"), (1, 3, "accept"),   # re-delivered copy
    (2, 2, "accept"), (2, 1, "Accept"),                                         # out of order, other case
    (4, 1, None),
    (6, 1, "reject"), (6, 2, "reject"), (6, 3, "reject"), (6, 4, "reject"), (6, 5, "reject"),
    (6, 6, "reject"), (6, 7, "reject"), (6, 8, "reject"), (6, 9, "reject"), (6, 10, "reject"),
    (6, 11, "reject"), (6, 12, "reject"), (6, 13, "reject"), (6, 14, "reject"), (6, 15, "reject"),
    (7, 1, "accept"), (7, 2, "skip"), (7, 3, "accept"), (7, 4, "accept"), (7, 5, "accept"),
    (8, 1, " accept"), (8, 2, "accept"),
    (10, 1, "accept"), (10, 2, "accept"), (10, 3, "accept"), (10, 4, "accept"), (10, 5, "accept"),
]

TARGET = 6


def python_rules(spark_rules):
    by = {}
    for r in spark_rules:
        by.setdefault(tuple(r["antecedents"]), []).append(r)
    for k in by:
        by[k].sort(key=lambda r: (-r["confidence"], -r["lift"], len(r["consequents"]), list(r["consequents"])))
    return by


def walk_greedy(items, rules):
    items = list(items)
    added = 0
    while len(items) < TARGET:
        cands = rules.get(tuple(sorted(set(items))), [])
        if not cands:
            return items, "no_rule", added
        items.append(min(cands[0]["consequents"]))
        added += 1
    return items, "complete", added


def walk_replay(items, replies, rules):
    items = list(items)
    seen = {}
    for seq, d in replies:
        seen.setdefault(seq, d)
    decisions = [seen[s] for s in sorted(seen)]
    ptr, accepted, offers = 0, 0, []
    while True:
        if len(items) >= TARGET:
            return items, "complete", accepted, offers
        cands = [r for r in rules.get(tuple(sorted(set(items))), [])
                 if len(r["antecedents"]) + len(r["consequents"]) <= TARGET]
        if not cands:
            return items, "no_rule", accepted, offers
        rank = 0
        while True:
            if ptr >= len(decisions):
                return items, "pending", accepted, offers
            d = decisions[ptr]
            ptr += 1
            offers.append((rank + 1, d == "accept"))
            if d == "accept":
                items += sorted(cands[rank]["consequents"])
                accepted += 1
                break
            rank += 1
            if rank >= len(cands):
                return items, "exhausted", accepted, offers


@pytest.fixture(scope="module")
def mined(spark):
    baskets = spark.createDataFrame(make_baskets(), "id int, items array<string>")
    itemsets, n = mining.frequent_itemsets(baskets, 0.02, ["id"])
    itemsets = itemsets.persist()
    rules = python_rules(R.association_rules(itemsets, n).collect())
    return itemsets, n, rules


def test_greedy_complete_matches_walk(spark, mined):
    itemsets, n, rules = mined
    drafts = spark.createDataFrame(DRAFTS, "session_id long, items array<string>")
    got = {r["session_id"]: (r["items"], r["status"], r["added"])
           for r in Rec.greedy_complete(drafts, ["session_id"], itemsets, n, TARGET).collect()}
    for sid, items in DRAFTS:
        assert got[sid] == walk_greedy(items, rules), sid


def test_replay_matches_walk(spark, mined):
    itemsets, n, rules = mined
    drafts = spark.createDataFrame(DRAFTS, "session_id long, items array<string>")
    replies = spark.createDataFrame(
        [(s, q, d, None) for s, q, d in REPLIES], "session_id long, seq int, decision string, replied_at timestamp")
    final, offers = Rec.replay(drafts, replies, itemsets, n, TARGET)
    got = {r["session_id"]: (r["items"], r["status"], r["accepted"]) for r in final.collect()}
    got_offers = {}
    for r in offers.orderBy("session_id", "ordinal").collect():
        got_offers.setdefault(r["session_id"], []).append((r["rank"], r["is_accept"]))
    statuses = set()
    for sid, items in DRAFTS:
        mine = [(q, d) for s, q, d in REPLIES if s == sid]
        w_items, w_status, w_acc, w_offers = walk_replay(items, mine, rules)
        assert got[sid] == (w_items, w_status, w_acc), sid
        assert got_offers.get(sid, []) == w_offers, sid
        statuses.add(w_status)
    # The made-up replies reach every ending.
    assert statuses == {"complete", "no_rule", "exhausted", "pending"}


def test_picks_are_cleaned(spark):
    rows = [(1, " a, b ,a,,c,"), (2, None), (3, ""), (4, "A,a")]
    df = spark.createDataFrame(rows, "session_id long, picks string")
    got = {r["session_id"]: (r["items"], r["size"]) for r in Rec.drafts_from_picks(df).collect()}
    assert got == {1: (["a", "b", "c"], 3), 2: ([], 0), 3: ([], 0), 4: (["A", "a"], 2)}
    kept = {r["session_id"]: r["items"] for r in Rec.drafts_from_picks(df, distinct=False).collect()}
    assert kept[1] == ["a", "b", "a", "c"]


@pytest.mark.parametrize("min_lift", [None, 0.9])
def test_rules_counted_in_baskets_serve_the_same_walks(spark, min_lift):
    baskets = spark.createDataFrame(make_baskets(), "id int, items array<string>")
    itemsets, n = mining.frequent_itemsets(baskets, 0.02, ["id"])
    every = R.association_rules(itemsets, n)
    rules = python_rules((every if min_lift is None else R.filter_by_lift(every, min_lift)).collect())
    drafts = spark.createDataFrame(DRAFTS, "session_id long, items array<string>")
    counted = Rec.BasketRules(baskets, ["id"], 0.02, min_lift)
    done = Rec.greedy_complete(drafts, ["session_id"], target=TARGET, best=counted)
    assert {r["session_id"]: (r["items"], r["status"], r["added"]) for r in done.collect()} == {
        sid: walk_greedy(items, rules) for sid, items in DRAFTS}

    replies = spark.createDataFrame([(s, q, d, None) for s, q, d in REPLIES], "session_id long, seq int, decision string, replied_at timestamp")
    final, offers = Rec.replay(drafts, replies, target=TARGET, ranked_rules=Rec.BasketRules(baskets, ["id"], 0.02, min_lift, TARGET))
    walks = {sid: walk_replay(items, [(q, d) for s, q, d in REPLIES if s == sid], rules) for sid, items in DRAFTS}
    assert {r["session_id"]: (r["items"], r["status"], r["accepted"]) for r in final.collect()} == {s: w[:3] for s, w in walks.items()}
    assert offers.count() == sum(len(w[3]) for w in walks.values())


def test_only_rules_that_are_asked_for_are_counted(spark):
    baskets = spark.createDataFrame(make_baskets(), "id int, items array<string>")
    itemsets, n = mining.frequent_itemsets(baskets, 0.02, ["id"])
    keys = spark.createDataFrame([(["a", "b"],), (["h"],)], "antecedents array<string>")
    got = Rec.BasketRules(baskets, ["id"], 0.02).rules(keys)
    assert sorted(map(str, got.collect())) == sorted(map(str, R.association_rules(itemsets, n).join(keys, "antecedents").select(got.columns).collect()))


def test_baskets_that_hold_a_draft_are_not_shuffled(spark, monkeypatch):
    plans = {}

    def noted(df, path):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return write_table(df, path)

    monkeypatch.setattr(Rec, "write_table", noted)
    baskets = spark.createDataFrame(make_baskets(), "id int, items array<string>")
    keys = spark.createDataFrame([(["a", "b"],)], "antecedents array<string>")
    Rec.BasketRules(baskets, ["id"], 0.02).rules(keys, 1)
    assert "hashpartitioning" in plans["sets"]
    assert "hashpartitioning" not in plans["holders"]


@pytest.mark.parametrize("lookup_bytes", [Rec.LOOKUP_BYTES, 0])
def test_rules_are_counted_by_numbers_where_names_can_be_looked_up(spark, monkeypatch, lookup_bytes):
    types = {}

    def noted(df, path):
        types[path.rsplit("/", 1)[1]] = dict(df.dtypes)
        return write_table(df, path)

    monkeypatch.setattr(Rec, "write_table", noted)
    monkeypatch.setattr(Rec, "LOOKUP_BYTES", lookup_bytes)
    baskets = spark.createDataFrame([(1, ["b", "a", "é"]), (2, ["a", "b"]), (3, ["é", None])], "id int, items array<string>")
    keys = spark.createDataFrame([(["a"],), (["a", "zz"],)], "antecedents array<string>")
    got = {(*r["antecedents"], "->", *r["consequents"]): r["freq"] for r in Rec.BasketRules(baskets, ["id"], 0.01).rules(keys).collect()}
    assert got == {("a", "->", "b"): 2, ("a", "->", "é"): 1, ("a", "->", "b", "é"): 1}
    assert types["found"]["antecedents"] == "bigint"
    assert types["found"]["consequents"] == ("array<int>" if lookup_bytes else "array<string>")
