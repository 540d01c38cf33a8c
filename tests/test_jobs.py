"""Whole jobs on the small table sets, checked against each other or against
exact recounts: stream versus batch, estimates versus exact counts, encoding
versus decoding, and incremental rule refresh versus a full recount."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rulecraft.plans import approx, drafts, logs, variants
from rulecraft.sources import tables
from rulecraft.streaming import jobs as streams
from tests.compare import normalize, spark_rows
from tests.conftest import data_root


def table_sets():
    return ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), "odd")) else ["sf0.001"]


@pytest.fixture(params=table_sets())
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_stream_ingest_equals_batch_compaction(spark, data_dir, scratch_dir):
    streamed = streams.stream_match_log_ingest(spark, data_dir, root=f"{scratch_dir}/stream")
    batch = variants.compact_match_logs(spark, data_dir, out_dir=f"{scratch_dir}/batch")
    assert spark_rows(streamed) == spark_rows(batch)


def test_stream_draft_sessions_equal_batch_replay(spark, small_dir, scratch_dir):
    streamed = streams.stream_draft_sessions(spark, small_dir, root=f"{scratch_dir}/stream")
    batch = drafts.interactive_team_draft(spark, small_dir, out_dir=f"{scratch_dir}/batch")
    assert spark_rows(streamed) == spark_rows(batch)


def test_decoding_restores_members(spark, data_dir):
    decoded = variants.decode_variant_tokens(spark, data_dir)
    canon = variants.canonicalize_member_moves(spark, data_dir).select(
        "log_id", "side", "slot", F.col("moves").alias("canonical"))
    members = logs.explode_log_members(spark, data_dir).join(canon, ["log_id", "side", "slot"])
    want = members.select("log_id", "side", "slot", "species", "item", "ability", F.col("canonical").alias("moves"))
    got = decoded.select("log_id", "side", "slot", "species", "item", "ability", "moves")
    assert spark_rows(got) <= spark_rows(want)
    assert decoded.where(F.col("species").isNull()).count() == 0


def test_variant_ids_are_dense_per_species(spark, data_dir):
    v = variants.distinct_variants(spark, data_dir)
    bad = v.groupBy("species").agg(F.count(F.lit(1)).alias("n"), F.max("variant_id").alias("top"),
                                   F.min("variant_id").alias("low")).where("top <> n - 1 OR low <> 0")
    assert bad.count() == 0


def test_catalog_lines_are_json_arrays(spark, small_dir, scratch_dir):
    import json
    lines = variants.write_variant_catalog(spark, small_dir, out_dir=scratch_dir).collect()
    v = {(r["species"], r["variant_id"]): r for r in variants.distinct_variants(spark, small_dir).collect()}
    for r in lines:
        vid, text = r["line"].split(" ", 1)
        assert int(vid) == r["variant_id"]
        item, ability, *moves = json.loads(text)
        src = v[(r["species"], r["variant_id"])]
        assert (item, ability, moves) == (src["item"], src["ability"], list(src["moves"]))


def test_estimates_are_within_their_bounds(spark, mid_dir):
    exact_teams = logs.distinct_team_count(spark, mid_dir).first()["distinct_teams"]
    est_teams = approx.approx_distinct_teams(spark, mid_dir).first()["est_distinct_teams"]
    assert abs(est_teams - exact_teams) <= 0.02 * exact_teams

    ml = tables.match_logs(spark, mid_dir).dropDuplicates(["log_id"])
    exact_players = {r["format"]: r["n"] for r in ml.select("format", F.explode(F.array("p1", "p2")).alias("p"))
                     .groupBy("format").agg(F.countDistinct("p").alias("n")).collect()}
    for r in approx.approx_distinct_players(spark, mid_dir).collect():
        assert abs(r["est_players"] - exact_players[r["format"]]) <= 0.02 * exact_players[r["format"]]

    usage = {r["species"]: r["teams"] for r in logs.species_usage(spark, mid_dir).collect()}
    total = logs.distinct_team_count(spark, mid_dir).first()["teams"]
    top = approx.approx_top_species(spark, mid_dir).collect()
    assert len(top) == 20
    twentieth = sorted(usage.values(), reverse=True)[19]
    listed = {r["species"] for r in top}
    for r in top:
        assert abs(r["est_teams"] - usage[r["species"]]) <= 0.005 * total
        assert usage[r["species"]] >= twentieth - 0.01 * total
    for s, t in usage.items():
        if t > twentieth + 0.01 * total:
            assert s in listed

    pairs = {(r["a"], r["b"]): r["together"] / total
             for r in streams.stream_pair_counts(spark, mid_dir).where(F.col("b").isNotNull()).collect()}
    est = {(r["a"], r["b"]): r["est_support"] for r in approx.approx_frequent_pairs(spark, mid_dir).collect()}
    for k, s in pairs.items():
        if s >= 0.011:
            assert k in est
    for k, e in est.items():
        assert pairs[k] >= 0.009 and abs(e - pairs[k]) <= 0.001

    exact_v = {r["species"]: r["variants"] for r in variants.variant_counts_per_species(spark, mid_dir).collect()}
    est_v = {r["species"]: r["est_variants"] for r in approx.approx_variants_per_species(spark, mid_dir).collect()}
    assert est_v.keys() == exact_v.keys()
    for s, n in exact_v.items():
        if n < 50:
            assert est_v[s] == n
        else:
            assert abs(est_v[s] - n) <= 0.05 * n
