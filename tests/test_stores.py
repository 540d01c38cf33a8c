"""Stores, streams and readers on small inputs that the tests make up."""

from __future__ import annotations

import datetime as dt
import json
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rulecraft.operators import mining
from rulecraft.plans import sheets
from rulecraft.schemas import MATCH_LOGS
from rulecraft.streaming import jobs
from rulecraft.streaming.ingest import LogStore
from rulecraft.streaming.publish import CommitLog


def one_log(log_id, move):
    when = dt.datetime(2026, 8, 1)
    member = {"species": "A", "item": "i", "ability": "a", "moves": [move], "level": 1}
    return {"log_id": log_id, "file_name": f"{log_id}", "format": "f", "p1": "x", "p2": "y", "played_at": when,
            "ingested_at": when, "p1team": [member] * 6, "p2team": [member] * 6}


def test_vocabulary_ids_of_two_batches_differ(spark, scratch_dir):
    store = LogStore(spark, f"{scratch_dir}/store")
    for batch, move in enumerate(["first", "second"]):
        store.ingest(spark.createDataFrame([one_log(batch, move)], MATCH_LOGS), batch)
    assert sorted(map(tuple, store.vocabulary().select("tag_id", "tag").collect())) == [(0, "first"), (1, "second")]


def test_store_reads_only_committed_attempts(spark, scratch_dir):
    log = CommitLog(spark, scratch_dir)
    for batch in range(3):
        attempt = log.begin(batch)
        log.write(spark.range(batch + 1), "numbers", batch, attempt)
        if batch < 2:
            log.commit(batch, attempt)
    assert log.committed() == [0, 1] and log.latest() == 1
    assert log.read("numbers").count() == 3
    assert log.read("numbers", [1]).count() == 2
    assert log.begin(1) is None and log.begin(2) is not None


@pytest.mark.parametrize("job", [jobs.stream_late_log_report, jobs.stream_pair_counts])
def test_stream_of_a_folder_equals_stream_of_a_file(spark, small_dir, scratch_dir, job):
    spark.read.parquet(f"{small_dir}/match_logs.parquet").repartition(3).write.parquet(f"{scratch_dir}/match_logs.parquet")
    rows = lambda folder: sorted(map(str, job(spark, folder).collect()))
    assert rows(scratch_dir) == rows(small_dir) != []


def test_wide_basket_yields_all_its_pairs(spark):
    items = [f"s{k:02}" for k in range(26)]
    baskets = spark.createDataFrame([(1, items)], "id int, items array<string>")
    found, n = mining.frequent_itemsets(baskets, 1.0, ["id"], max_length=2)
    assert n == 1 and {tuple(r["items"]) for r in found.where("size = 2").collect()} == set(combinations(items, 2))


def test_itemsets_of_very_wide_baskets(spark):
    wide = [f"s{k:02}" for k in range(30)]
    rows = [(1, wide[:15] + ["x"]), (2, wide[15:] + ["x"]), (3, ["s00", "s01", "s02", "s03", "x"]), (4, wide)]
    baskets = spark.createDataFrame(rows, "id int, items array<string>")
    found, _ = mining.frequent_itemsets(baskets, 0.75, ["id"])
    want = {c for k in range(1, 6) for c in combinations(["s00", "s01", "s02", "s03", "x"], k)
            if sum(set(c) <= set(items) for _, items in rows) >= 3}
    assert {tuple(r["items"]) for r in found.collect()} == want


def test_sheet_deliveries_are_merged(spark, small_dir, scratch_dir):
    entries = spark.read.parquet(f"{small_dir}/sheet_entries.parquet")
    cut = entries.agg(F.percentile_approx("entry_id", 0.5)).first()[0]
    for name, part in (("early", entries.where(F.col("entry_id") <= cut)), ("late", entries.where(F.col("entry_id") > cut))):
        part.write.parquet(f"{scratch_dir}/{name}/sheet_entries.parquet")
    sheets.latest_sheet_entries(spark, f"{scratch_dir}/early", f"{scratch_dir}/table")
    merged = sheets.latest_sheet_entries(spark, f"{scratch_dir}/late", f"{scratch_dir}/table")
    at_once = sheets.latest_sheet_entries(spark, small_dir)
    assert sorted(map(str, merged.collect())) == sorted(map(str, at_once.collect()))
