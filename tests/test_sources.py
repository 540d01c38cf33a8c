"""Readers and writers: JSON log documents, paste files, vocabulary text and
basket shards, each checked by an exact round trip or a hand count."""

from __future__ import annotations

import gzip
import json
import os
from pyspark.sql import types as T

from rulecraft.plans import variants
from rulecraft.schemas import MEMBER_BASKETS
from rulecraft.sources import pastes as P
from rulecraft.sources import vocabulary as V


def member(species, moves, item="Band"):
    return {"species": species, "nickname": None, "item": item, "ability": "Calm",
            "moves": moves, "evs": None, "ivs": None, "level": 50}


def test_paste_files_parse_into_blocks(spark, scratch_dir):
    # Made-up paste text: CRLF lines, a doubled blank line, no blank line at the end.
    body = "Team 1\r\nAa: @ X\r\nBb @ Y\r\n\r\n\r\nTeam 2\r\nCc : @ Z\r\n"
    with open(os.path.join(scratch_dir, "p.txt"), "w", newline="") as fh:
        fh.write(body)
    files = P.read_paste_files(spark, scratch_dir)
    parsed = P.parse_team_pastes(files.withColumnRenamed("file_name", "paste_id"))
    got = [(r["block"], r["items"], r["members"]) for r in parsed.orderBy("block").collect()]
    assert got == [(1, ["Aa", "Bb @ Y"], 2), (2, ["Cc "], 1)]


def test_vocabulary_text_round_trip(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(1, "2 Fire Blast\r"), (2, "0 U-turn\r"), (3, "1 King's Shield 2\r"), (4, "5 U-turn")],
        "line_no long, line string")
    vocab = V.parse_vocabulary(lines)
    got = {r["tag"]: r["tag_id"] for r in vocab.collect()}
    assert got == {"Fire Blast": 2, "U-turn": 5, "King's Shield 2": 1}
    V.write_vocabulary(vocab, f"{scratch_dir}/vocab")
    back = {r["tag"]: r["tag_id"] for r in V.read_vocabulary_text(spark, f"{scratch_dir}/vocab").collect()}
    assert back == got
    text = [r["value"] for r in spark.read.text(f"{scratch_dir}/vocab").collect()]
    assert sorted(text, key=lambda s: int(s.split(" ", 1)[0])) == ["1 King's Shield 2", "2 Fire Blast", "5 U-turn"]


def test_vocabulary_line_without_space_fails(spark):
    lines = spark.createDataFrame([(1, "7")], "line_no long, line string")
    try:
        V.parse_vocabulary(lines).collect()
    except Exception as e:
        assert "without a space" in str(e)
    else:
        raise AssertionError("a line without a space must fail")


def test_number_tags_is_dense_in_binary_order(spark):
    tags = spark.createDataFrame([("b",), ("B",), ("a",), ("b",), (None,), ("é",)], "tag string")
    got = [(r["tag_id"], r["tag"]) for r in V.number_tags(tags).orderBy("tag_id").collect()]
    assert got == [(0, "B"), (1, "a"), (2, "b"), (3, "é")]


def baskets_frame(spark, count):
    rows = [(i, "p1" if i % 2 else "p2", [{"species": f"s{i}", "item": None, "ability": None, "moves": ["m"],
                                            "evs": None, "ivs": None}]) for i in range(count)]
    return spark.createDataFrame(rows, MEMBER_BASKETS)


def test_compacted_logs_are_even_compressed_shards(spark, small_dir, scratch_dir):
    baskets = variants.compact_match_logs(spark, small_dir, scratch_dir, baskets_per_shard=100).count()
    files = [f for f in os.listdir(f"{scratch_dir}/shards") if f.startswith("part-")]
    sizes = []
    for name in files:
        with gzip.open(os.path.join(scratch_dir, "shards", name), "rt", encoding="utf-8") as shard:
            sizes.append(sum(1 for _ in shard))
    assert len(sizes) == -(-baskets // 100) and sum(sizes) == baskets and max(sizes) - min(sizes) <= 1
