"""One row per log: copies go, whatever else stays, and teams are not shuffled for it."""

from __future__ import annotations

from rulecraft.operators import logs as L

SCHEMA = "log_id long, p1 string, p1team array<string>"


def test_logs_without_copies_stay_where_they_lie(spark, capsys):
    # Ids, players and teams are made up for the test.
    logs = spark.createDataFrame([(i, f"player{i}", ["a", "b"]) for i in range(20)], SCHEMA)
    first = L.distinct_logs(logs, "p1", "p1team")
    first.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(first.collect()) == sorted(logs.collect())


def test_one_row_stays_of_each_repeated_log(spark):
    rows = [(1, "x", ["a"]), (1, "x", ["a"]), (2, "y", None), (None, "z", ["b"]), (None, "z", ["b"]), (3, None, [])]
    got = L.distinct_logs(spark.createDataFrame(rows, SCHEMA), "p1", "p1team").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, {repr(r): r for r in rows}.values()))

