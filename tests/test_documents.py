"""Large JSON documents written and read in parts."""

from __future__ import annotations

import glob
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rulecraft.plans import drafts, variants
from rulecraft.sources import pastes


def whole(path: str) -> dict:
    return json.loads("".join(open(part, encoding="utf-8").read() for part in sorted(glob.glob(f"{path}/part-*"))))


def test_log_files_become_encoded_teams(spark, scratch_dir):
    # Invented logs: names without ids, one with an unknown move, one with an empty and a missing side.
    member = lambda species, *moves: {"species": species, "item": "x", "ability": None, "moves": list(moves)}
    logs = {
        "2": {"p1team": [member("A", "hit", "bite")], "p2team": [member("A", "bite"), member("B", "hit")]},
        "10": {"p2team": [member("A", "bite", "hit")], "p1team": []},
        "3": {"p1team": [member("A", "unheard")], "p2team": []},
        "4": {"p2team": [member("B", "hit")]},
    }
    for name, log in logs.items():
        Path(scratch_dir, f"{name}.json").write_text(json.dumps(log), encoding="utf-8")
    vocab = spark.createDataFrame([(7, "bite"), (3, "hit")], "tag_id bigint, tag string")
    found = variants.encode_log_files(spark, scratch_dir, vocab, f"{scratch_dir}-out")
    teams = [[], ["A_0"], ["A_0"], ["A_1", "B_0"], ["B_0"]]
    assert [r["items"] for r in sorted(found.collect())] == teams
    assert whole(f"{scratch_dir}-out/teams.json") == {"teams": teams}
    bad = spark.read.parquet(f"{scratch_dir}-out/quarantine").collect()
    assert [(r["reason"], r["detail"], r["file_name"].endswith("/3.json")) for r in bad] == [("unknown_move", "unheard", True)]


def test_log_files_of_several_folders_become_one_document(spark, scratch_dir):
    # Invented logs of one member each.
    folders = [f"{scratch_dir}/{k}" for k in range(3)]
    for folder, move in zip(folders, ("hit", "bite", "hit")):
        Path(folder).mkdir()
        Path(folder, "1.json").write_text(json.dumps({"p1team": [{"species": "A", "moves": [move]}]}), encoding="utf-8")
    vocab = spark.createDataFrame([(7, "bite"), (3, "hit")], "tag_id bigint, tag string")
    found = variants.encode_log_files(spark, folders, vocab, f"{scratch_dir}-out")
    assert [r["items"] for r in sorted(found.collect())] == [["A_0"], ["A_1"], ["A_0"]]


def test_moves_are_ordered_without_regrouping(spark, small_dir):
    plan = variants.canonicalize_member_moves(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Only copies of logs are shuffled; the two joins tell them from the other logs by a broadcast list of ids.
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("BroadcastExchange") == 2 and plan.count("Exchange") == 3
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("Join") == 2


def test_exported_teams_can_be_imported(spark, scratch_dir):
    teams = spark.createDataFrame([(1, ["A", "B b", "C", "D", "E", "F"]), (2, ["F", "E", "D", "C", "B b", "A", "G"])], "session_id bigint, items array<string>")
    sets = spark.createDataFrame([("A", "leaf", None, ["hit", "bite"]), ("B b", None, "calm", [])], "species string, item string, ability string, moves array<string>")
    lines = drafts.team_lines(teams, sets)
    found = {(r["session_id"], r["slot"]): r["line"] for r in lines.collect()}
    assert len(found) == 13
    assert (found[1, 0], found[1, 1], found[1, 2]) == ("A: @ leaf |  | hit / bite", "B b: @  | calm | ", "C:")
    drafts.write_team_texts(lines, f"{scratch_dir}/texts")
    files = pastes.read_paste_files(spark, f"{scratch_dir}/texts").withColumnRenamed("file_name", "paste_id")
    back = pastes.parse_team_pastes(files).select("items").collect()
    assert sorted(r["items"] for r in back) == [["A", "B b", "C", "D", "E", "F"], ["F", "E", "D", "C", "B b", "A"]]
