"""Comparison jobs against plain Python over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rulecraft.operators.recommend import rules_holding
from rulecraft.plans import comparisons, drafts, logs, sheets, variants


@pytest.fixture(scope="module")
def teams(spark, small_dir):
    """Every logged team as (time, set of species)."""
    when = {r["log_id"]: r["played_at"] for r in spark.read.parquet(f"{small_dir}/match_logs.parquet").select("log_id", "played_at").collect()}
    return [(when[r["log_id"]], frozenset(r["items"])) for r in logs.species_baskets_from_logs(spark, small_dir).collect()]


def test_move_rules(spark, small_dir):
    members = logs.explode_log_members(spark, small_dir).where("species is not null and moves is not null").collect()
    held, total = Counter(), Counter()
    for r in members:
        moves = sorted({m for m in r["moves"] if m is not None})
        total[r["species"]] += 1
        held.update((r["species"], s) for k in range(1, 5) for s in combinations(moves, k))
    want = {(s, tuple(x for x in moves if x != m), m): n for (s, moves), n in held.items() if len(moves) > 1 for m in moves}
    got = comparisons.move_pair_rules(spark, small_dir).collect()
    assert {(r["species"], tuple(r["antecedents"]), r["move"]): r["freq"] for r in got} == want
    groups = defaultdict(list)
    for r in got:
        f = held[r["species"], tuple(r["antecedents"])]
        assert r["confidence"] == r["freq"] / f
        assert r["lift"] == r["freq"] * total[r["species"]] / (f * held[r["species"], (r["move"],)])
        groups[r["species"], tuple(r["antecedents"])].append((-r["confidence"], -r["lift"], r["move"].encode(), r["rank"]))
    assert all([x[3] for x in sorted(g)] == list(range(1, len(g) + 1)) for g in groups.values())


def test_substitutes(spark, small_dir, teams):
    completes = defaultdict(set)
    for team in {t for _, t in teams if len(t) > 1}:
        for s in team:
            completes[team - {s}].add(s)
    want = Counter(pair for found in completes.values() for pair in combinations(sorted(found, key=str.encode), 2))
    assert {(r["a"], r["b"]): r["cores"] for r in comparisons.species_substitutes(spark, small_dir).collect()} == want


def test_name_repairs(spark, small_dir):
    logged = Counter(r["species"] for r in logs.explode_log_members(spark, small_dir).collect() if r["species"] is not None)
    found = comparisons.species_name_repairs(spark, small_dir).collect()
    assert {r["source"] for r in found} == {"paste", "sheet", "draft"}
    for r in found:
        alike = [s for s in logged if s.strip(" ").lower() == r["name"].strip(" ").lower()]
        assert r["name"] not in logged
        assert r["species"] == min(alike, key=lambda s: (-logged[s], s.encode()), default=None)


def test_sheet_and_ladder_rules(spark, small_dir):
    found = comparisons.sheet_vs_ladder_rules(spark, small_dir).collect()
    of_sheets = {(tuple(r["antecedents"]), tuple(r["consequents"])): r["confidence"] for r in sheets.sheet_rules(spark, small_dir).collect()}
    assert {(tuple(r["antecedents"]), tuple(r["consequents"])): r["sheet_confidence"] for r in found if r["sheet_support"]} == of_sheets
    assert any(r["shared"] for r in found) and all((r["shift"] is None) != r["shared"] for r in found)


def test_event_rules_hold_the_core(spark, small_dir):
    for r in comparisons.event_core_rules(spark, small_dir).collect():
        assert len(r["antecedents"]) <= 3 and not set(r["antecedents"]) & set(r["consequents"])


def test_lookup_takes_any_rules_and_lists(spark):
    rules = spark.createDataFrame([(["a", "b"], "x"), (["a", "c"], "y"), (["b"], "z")], "antecedents array<string>, says string")
    lists = spark.createDataFrame([(1, ["b", "a"]), (2, ["a", "a"]), (3, ["d"]), (4, [])], "id int, items array<string>")
    assert {(r["id"], r["says"]) for r in rules_holding(rules, lists).collect()} == {(1, "x"), (2, "x"), (2, "y")}


def test_variant_rules_fit_their_drafts(spark, small_dir):
    name = lambda token: token.rsplit("_", 1)[0]
    fitting = defaultdict(list)
    for r in variants.variant_level_rules(spark, small_dir).collect():
        have = frozenset(map(name, r["antecedents"]))
        if not have & set(map(name, r["consequents"])):
            tie = [[t.encode() for t in r[c]] for c in ("consequents", "antecedents")]
            fitting[have].append((-r["confidence"], -r["lift"], len(r["consequents"]), *tie))
    want = {(d["session_id"], k + 1, tuple(rule[4])) for d in drafts.parse_draft_picks(spark, small_dir).collect()
            for k, rule in enumerate(sorted(fitting.get(frozenset(d["items"]), [])))}
    got = drafts.variant_rules_for_drafts(spark, small_dir).collect()
    assert {(r["session_id"], r["rank"], tuple(t.encode() for t in r["antecedents"])) for r in got} == want != set()
