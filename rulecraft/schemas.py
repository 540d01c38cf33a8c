"""Explicit schemas of the input tables and of the basket tables we write."""

from __future__ import annotations

from pyspark.sql import types as T

STATS = T.StructType([T.StructField(k, T.IntegerType()) for k in ("hp", "atk", "def", "spa", "spd", "spe")])

LOGGED_MEMBER = T.StructType([
    T.StructField("species", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("ability", T.StringType()),
    T.StructField("moves", T.ArrayType(T.StringType())),
    T.StructField("evs", STATS),
    T.StructField("ivs", STATS),
    T.StructField("level", T.IntegerType()),
])

# A member as kept in compacted baskets: the six fields the encoder uses.
MEMBER = T.StructType([
    T.StructField("species", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("ability", T.StringType()),
    T.StructField("moves", T.ArrayType(T.StringType())),
    T.StructField("evs", STATS),
    T.StructField("ivs", STATS),
])

MATCH_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("p1", T.StringType()),
    T.StructField("p2", T.StringType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("p1team", T.ArrayType(LOGGED_MEMBER)),
    T.StructField("p2team", T.ArrayType(LOGGED_MEMBER)),
])

TEAM_PASTES = T.StructType([
    T.StructField("paste_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

MOVE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SHEET_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("sheet_id", T.LongType()),
    T.StructField("event_code", T.StringType()),
    T.StructField("player", T.StringType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("species", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

DRAFT_REQUESTS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("picks", T.StringType()),
])

DRAFT_REPLIES = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("decision", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

TABLES = {
    "match_logs": MATCH_LOGS,
    "team_pastes": TEAM_PASTES,
    "move_lines": MOVE_LINES,
    "sheet_entries": SHEET_ENTRIES,
    "draft_requests": DRAFT_REQUESTS,
    "draft_replies": DRAFT_REPLIES,
}

MEMBER_BASKETS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("members", T.ArrayType(MEMBER)),
])
