"""Tournament team sheets: current entries, sheet baskets, event usage, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecraft.operators import mining, rules as R
from rulecraft.session import work_dir
from rulecraft.sources import tables
from rulecraft.streaming.publish import CommitLog

SHEET_KEY = ["sheet_id", "slot"]


def resolve_latest(entries: DataFrame) -> DataFrame:
    """Per (sheet_id, slot), the entry with the greatest submitted_at (then entry_id).

    A partially aggregated ``max`` of a struct, so a sheet re-sent many times
    never gathers its rows in one place; ``versions`` counts the rows seen.
    """
    latest = F.max(F.struct("submitted_at", "entry_id", "species", "item"))
    return entries.groupBy(*SHEET_KEY).agg(latest.alias("e"), F.count(F.lit(1)).alias("versions")).select(
        *SHEET_KEY, F.col("e.entry_id").alias("entry_id"), F.col("e.species").alias("species"),
        F.col("e.item").alias("item"), F.col("e.submitted_at").alias("submitted_at"), "versions")


def upsert_current(current: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge newly submitted entries into a current-sheet table keyed by sheet and slot."""
    fresh = resolve_latest(entries)
    if current is None:
        return fresh
    both = current.select(*fresh.columns).unionByName(fresh)
    latest = F.max(F.struct("submitted_at", "entry_id", "species", "item"))
    return both.groupBy(*SHEET_KEY).agg(latest.alias("e"), F.sum("versions").alias("versions")).select(
        *SHEET_KEY, F.col("e.entry_id").alias("entry_id"), F.col("e.species").alias("species"),
        F.col("e.item").alias("item"), F.col("e.submitted_at").alias("submitted_at"),
        F.col("versions").cast("bigint").alias("versions"))


def latest_sheet_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sheet slot's latest submission, merged into the current-sheet table below ``out_dir``.

    Each delivery adds a version of the table; entries already merged must not be delivered again."""
    log = CommitLog(spark, out_dir or work_dir(spark, "current-sheets"))
    last = log.latest()
    version = 0 if last is None else last + 1
    before = None if last is None else log.read("current", [last])
    attempt = log.begin(version)
    current = log.write(upsert_current(before, tables.sheet_entries(spark, data_dir)), "current", version, attempt)
    log.commit(version, attempt)
    return current.select(*SHEET_KEY, "entry_id", "species", "item", "versions")


def sheet_basket_table(entries: DataFrame) -> DataFrame:
    return entries.groupBy("sheet_id").agg(
        F.array_sort(F.collect_set("species")).alias("items"),
        F.count(F.lit(1)).alias("entries"),
        F.min("event_code").alias("event_code"),
    )


def sheet_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One species basket per team sheet (distinct non-null species, sorted)."""
    return sheet_basket_table(tables.sheet_entries(spark, data_dir)).select("sheet_id", "items", "entries")


def event_species_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each event's sheets that include each species."""
    baskets = sheet_basket_table(tables.sheet_entries(spark, data_dir))
    totals = baskets.groupBy("event_code").agg(F.count(F.lit(1)).alias("all_sheets"))
    counts = baskets.select("event_code", F.explode("items").alias("species")).groupBy(
        "event_code", "species").agg(F.count(F.lit(1)).alias("sheets"))
    return counts.join(totals, "event_code").select(
        "event_code", "species", "sheets", (F.col("sheets") / F.col("all_sheets")).alias("usage"))


def sheet_rules(spark: SparkSession, data_dir: str, min_support: float = 0.002) -> DataFrame:
    """Species rules mined from team sheets, ranked per antecedent."""
    baskets = sheet_baskets(spark, data_dir)
    itemsets, n = mining.frequent_itemsets(baskets, min_support, ["sheet_id"])
    rules = R.association_rules(itemsets, n).select("antecedents", "consequents", "freq", "support", "confidence", "lift")
    return R.rank_rules(rules)
