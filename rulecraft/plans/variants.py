"""Jobs that validate, compact and encode match logs into member variants.

Pipeline: distinct logs -> members -> canonical moves (vocabulary join) ->
validation -> variants with per-species ids -> encoded baskets and catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulecraft.operators import logs as L
from rulecraft.operators import mining, rules as R
from rulecraft.operators import variants as V
from rulecraft.operators.ranking import rank_within, top_k_within
from rulecraft.schemas import MEMBER, MEMBER_BASKETS
from rulecraft.session import work_dir
from rulecraft.sources import shards, tables
from rulecraft.sources.documents import read_json_document, write_json_document
from rulecraft.sources.logs import store_match_log_files
from rulecraft.sources.sinks import write_table
from rulecraft.sources.vocabulary import number_tags, parse_vocabulary, vocabulary_for_join, write_vocabulary


def read_move_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The move vocabulary file as (tag_id, tag), last id winning."""
    return parse_vocabulary(tables.move_lines(spark, data_dir))


def build_move_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct move used in the logs, numbered in binary name order;
    written as one ``id name`` line per move."""
    logs = tables.match_logs(spark, data_dir)
    moves = logs.select(F.explode(F.concat(
        F.coalesce(F.flatten(F.col("p1team.moves")), F.array().cast("array<string>")),
        F.coalesce(F.flatten(F.col("p2team.moves")), F.array().cast("array<string>")),
    )).alias("tag"))
    vocab = number_tags(moves)
    out = out_dir or work_dir(spark, "move-vocabulary")
    table = write_table(vocab, f"{out}/vocabulary_table")
    write_vocabulary(table, f"{out}/vocabulary")
    return table


def _members(spark: SparkSession, data_dir: str, keep=("file_name",)) -> DataFrame:
    return L.members(tables.match_logs(spark, data_dir), keep=keep)


def canonicalize_member_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's moves in vocabulary-id order; null with a count when unknown."""
    canon = V.canonical_moves(_members(spark, data_dir, ()), read_move_vocabulary(spark, data_dir))
    return canon.where(F.col("moves").isNotNull()).select(
        "log_id", "side", "slot", F.col("canonical").alias("moves"), "unknown")


def quarantine_bad_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs that cannot be encoded: one row per log and reason."""
    canon = V.canonical_moves(_members(spark, data_dir, ()), read_move_vocabulary(spark, data_dir))
    return V.member_problems(canon).select("log_id", "reason", "detail", "member_count")


def unknown_moves_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves used in logs that the vocabulary lacks, with usage and first play."""
    m = _members(spark, data_dir, ("played_at",)).where(F.col("moves").isNotNull())
    vocab = vocabulary_for_join(read_move_vocabulary(spark, data_dir).select(F.col("tag").alias("move")))
    used = m.select("log_id", "played_at", F.explode(F.array_distinct("moves")).alias("move"))
    unknown = used.join(vocab, "move", "left_anti")
    return unknown.groupBy("move").agg(
        F.countDistinct("log_id").alias("log_count"),
        F.count(F.lit(1)).alias("member_count"),
        F.min("played_at").alias("first_played_at"),
    )


@dataclass
class Encoding:
    problems: DataFrame   # log_id, reason, detail, member_count
    members: DataFrame    # kept members with canonical moves as ``moves``
    variants: DataFrame   # variant key, first, uses, variant_id
    tokens: DataFrame     # members with variant_id and token
    sides: DataFrame      # log_id, side and file_name of all kept sides, empty ones too

    @property
    def baskets(self) -> DataFrame:
        """log_id, side, items"""
        return V.encode_baskets(self.tokens, self.sides.select("log_id", "side"))


def encode(logs: DataFrame, vocab: DataFrame) -> Encoding:
    """Validate ``logs`` against ``vocab`` and encode kept members as variants."""
    # Everything below derives from the canonical members and their sides: written
    # down so that copies of logs are removed, and moves looked up, once.
    listed = V.canonical_moves(L.members(logs, keep=("file_name",), empty_sides=True), vocab)
    path = work_dir(logs.sparkSession, "members")
    listed = write_table(listed.drop("evs", "ivs"), f"{path}/canonical")
    canon = listed.where("slot is not null")
    problems = write_table(V.member_problems(canon), f"{path}/problems")
    kept = V.kept_members(canon, problems).drop("moves").withColumnRenamed("canonical", "moves")
    variants = V.variant_table(kept)
    tokens = V.attach_variant_ids(kept, variants)
    sides = listed.where("slot is null or slot = 0").select("log_id", "side", "file_name")
    return Encoding(problems, kept, variants, tokens, V.kept_members(sides, problems))


def team_encoding(spark: SparkSession, data_dir: str) -> Encoding:
    return encode(tables.match_logs(spark, data_dir), read_move_vocabulary(spark, data_dir))


def catalog_lines(variants: DataFrame) -> DataFrame:
    return variants.select("species", "variant_id",
                           V.catalog_line(F.col("variant_id"), F.col("item"), F.col("ability"), F.col("moves")).alias("line"))


def write_catalog(variants: DataFrame, path: str) -> None:
    """One text output per species (its folder), lines in variant_id order."""
    spark = variants.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    lines = catalog_lines(variants)
    (lines.repartitionByRange(parts, "species", "variant_id").sortWithinPartitions("species", "variant_id")
     .select("species", "line").write.mode("errorifexists").partitionBy("species").text(path))


def encode_team_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every member as a per-species variant token; writes the encoded
    baskets, the quarantine and the variant catalog."""
    enc = team_encoding(spark, data_dir)
    out = out_dir or work_dir(spark, "encoded-teams")
    write_table(enc.problems, f"{out}/quarantine")
    variants = write_table(enc.variants, f"{out}/variants")
    write_catalog(variants, f"{out}/catalog")
    return write_table(enc.baskets, f"{out}/baskets")


def encode_log_files(spark: SparkSession, logs_path: str | list[str], vocab: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Encode a folder of JSON match logs, or several, and write all teams as one JSON document.

    Logs are known by their file names, which also order them; the document's ``teams`` follow
    file name, side and slot.  Damaged files fail the job, and invalid logs go to the quarantine
    with their file name and the reason.  Returns the document as read back: pos and items.
    """
    logs = store_match_log_files(spark, logs_path, f"{work_dir(spark, 'log-files')}/logs")
    enc = encode(logs, vocab)
    out = out_dir or work_dir(spark, "encoded-log-files")
    write_table(enc.problems.join(logs.select("log_id", "file_name"), "log_id"), f"{out}/quarantine")
    teams = V.encode_baskets(enc.tokens, enc.sides)
    write_json_document(teams, f"{out}/teams.json", "items", [F.col("file_name").asc(), F.col("side").asc()])
    return read_json_document(spark, f"{out}/teams.json", "array<string>", "items")


def distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct variant once, with first sight, uses and id."""
    v = team_encoding(spark, data_dir).variants
    return v.select("species", "item", "ability", "moves",
                    F.col("first.file_name").alias("first_file"), F.col("first.side").alias("first_side"),
                    F.col("first.slot").alias("first_slot"), "uses", "variant_id")


def variant_counts_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct variants and member rows per species, and the top variant's share."""
    v = team_encoding(spark, data_dir).variants
    return v.groupBy("species").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("uses").cast("bigint").alias("members"),
        F.max("uses").alias("top"),
    ).select("species", "variants", "members", (F.col("top") / F.col("members")).alias("top_share"))


def top_variants_per_species(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used variants of each species."""
    v = team_encoding(spark, data_dir).variants
    totals = v.groupBy("species").agg(F.sum("uses").alias("members"))
    top = top_k_within(v, ["species"], [F.col("uses").desc(), F.col("variant_id").asc()], k)
    return top.join(totals, "species").select(
        "species", F.col("rank").cast("int").alias("rank"), "variant_id", "item", "ability", "moves", "uses",
        (F.col("uses") / F.col("members")).alias("share"))


def write_variant_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-species variant catalog as text lines; written one folder per species."""
    v = team_encoding(spark, data_dir).variants
    out = out_dir or work_dir(spark, "variant-catalog")
    variants = write_table(v, f"{out}/variants")
    write_catalog(variants, f"{out}/catalog")
    return catalog_lines(variants)


def decode_variant_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded tokens back to their full member variants."""
    enc = team_encoding(spark, data_dir)
    return decode_tokens(enc.baskets, enc.variants)


def decode_tokens(baskets: DataFrame, variants: DataFrame) -> DataFrame:
    rows = baskets.select("log_id", "side", F.posexplode("items").alias("slot", "token"))
    species, vid = V.split_token(F.col("token"))
    rows = rows.select("log_id", "side", F.col("slot").cast("int").alias("slot"), "token",
                       species.alias("species"), vid.alias("variant_id"))
    catalog = variants.select("species", "variant_id", "item", "ability", "moves")
    return rows.join(catalog, ["species", "variant_id"], "left").select(
        "log_id", "side", "slot", "token", "species", "item", "ability", "moves")


def compact(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(baskets, quarantine) of raw logs: one member basket per non-null side of
    each valid distinct log; a log with a null species or null moves anywhere
    is quarantined whole."""
    reduced = [F.transform(F.col(f"{s}team"), lambda m: F.struct(*[m[f.name].alias(f.name) for f in MEMBER.fields]))
               for s in L.SIDES]
    base = L.distinct_logs(logs, "file_name", "p1", "p2", reduced[0].alias("p1team"), reduced[1].alias("p2team"))

    def count_bad(side, test):
        return F.coalesce(F.size(F.filter(F.col(f"{side}team"), test)), F.lit(0))

    null_species = count_bad("p1", lambda m: m["species"].isNull()) + count_bad("p2", lambda m: m["species"].isNull())
    null_moves = count_bad("p1", lambda m: m["moves"].isNull()) + count_bad("p2", lambda m: m["moves"].isNull())
    flagged = base.withColumn("null_species", null_species).withColumn("null_moves", null_moves)
    reasons = F.filter(F.array(
        F.when(F.col("null_species") > 0, F.struct(F.lit("null_species").alias("reason"), F.col("null_species").alias("member_count"))),
        F.when(F.col("null_moves") > 0, F.struct(F.lit("null_moves").alias("reason"), F.col("null_moves").alias("member_count"))),
    ), lambda r: r.isNotNull())
    quarantine = flagged.where(F.size(reasons) > 0).select("log_id", F.explode(reasons).alias("r")).select(
        "log_id", "r.reason", F.col("r.member_count").cast("bigint").alias("member_count"))
    valid = flagged.where((F.col("null_species") == 0) & (F.col("null_moves") == 0))
    baskets = L.sides(valid, None, keep=("file_name",)).select("log_id", "side", "file_name", F.col("team").alias("members"))
    return baskets, quarantine


def compact_match_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       baskets_per_shard: int = 250_000) -> DataFrame:
    """Validated member baskets, written as even JSON-lines shards (gzip), with the
    quarantine and the move vocabulary of the valid logs."""
    baskets, quarantine = compact(tables.match_logs(spark, data_dir))
    out = out_dir or work_dir(spark, "compacted-logs")
    table = write_table(baskets, f"{out}/basket_table")
    write_table(quarantine, f"{out}/quarantine")
    shards.write_basket_rows(table.select("log_id", "side", "members"), f"{out}/shards", baskets_per_shard, "gzip")
    moves = table.select(F.explode(F.flatten(F.col("members.moves"))).alias("tag"))
    write_vocabulary(number_tags(moves), f"{out}/vocabulary")
    return table.select("log_id", "side", "members")


def basket_envelope_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               baskets_per_shard: int = 1000) -> DataFrame:
    """Write compacted baskets as envelopes and read every basket back."""
    baskets, _ = compact(tables.match_logs(spark, data_dir))
    out = out_dir or work_dir(spark, "envelopes")
    table = write_table(baskets, f"{out}/basket_table")
    shards.write_envelopes(table.select("file_name", "log_id", "side", "members"), f"{out}/envelopes",
                           [F.col("file_name").asc(), F.col("side").asc(), F.col("log_id").asc()],
                           baskets_per_shard)
    schema = T.StructType(MEMBER_BASKETS.fields + [T.StructField("file_name", T.StringType())])
    back = shards.read_envelopes(spark, f"{out}/envelopes", schema)
    return back.select("shard", "pos", "log_id", "side", F.size("members").cast("int").alias("member_count"),
                       F.col("members.species").alias("species"))


def variant_level_rules(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Rules between member variants of encoded logged teams, ranked per antecedent."""
    baskets = team_encoding(spark, data_dir).baskets
    itemsets, n = mining.frequent_itemsets(baskets, min_support, ["log_id", "side"])
    rules = R.association_rules(itemsets, n).select("antecedents", "consequents", "freq", "support", "confidence", "lift")
    return R.rank_rules(rules)


def merge_catalog(catalog: DataFrame, new_members: DataFrame) -> DataFrame:
    """Upsert the variants of ``new_members`` into ``catalog``.

    ``catalog`` holds species, variant_id, item, ability, moves; ``new_members``
    holds kept members (canonical ``moves``) with file_name, side and slot.
    Existing variants keep their ids; a new variant of a species is numbered
    after that species' largest id, in first-sight order among the new
    members.  Returns the merged catalog with ``is_new``.
    """
    seen = new_members.groupBy(*V.VARIANT_KEY).agg(F.min(F.struct("file_name", "side", "slot")).alias("first"))
    old = catalog.select(*V.VARIANT_KEY, "variant_id")
    unseen = seen.join(old, V.variant_join_condition(seen, old), "left_anti")
    top = catalog.groupBy("species").agg(F.max("variant_id").alias("top"))
    ranked = rank_within(unseen, ["species"], [F.col("first").asc()], "rank").join(top, "species", "left")
    fresh = ranked.select(
        "species", (F.coalesce("top", F.lit(-1)) + F.col("rank")).cast("int").alias("variant_id"),
        "item", "ability", "moves", F.lit(True).alias("is_new"))
    return catalog.select("species", "variant_id", "item", "ability", "moves", F.lit(False).alias("is_new")).unionByName(fresh)


def merge_variant_catalog_into(spark: SparkSession, catalog_path: str, new_logs: DataFrame, vocab: DataFrame,
                               out_dir: str) -> DataFrame:
    """Merge the variants of ``new_logs`` into the catalog table at ``catalog_path``.

    Existing rows are never rewritten: the new variants are first written to
    ``out_dir/new_variants`` (so they are computed once, against the catalog
    as it was), then appended to the catalog table.  The new logs' baskets
    are encoded with the merged ids and written to ``out_dir/baskets``.
    Returns the merged catalog with ``is_new``.
    """
    enc = encode(new_logs, vocab)
    before = spark.read.parquet(catalog_path)
    fresh = write_table(merge_catalog(before, enc.members).where("is_new").drop("is_new"),
                        f"{out_dir}/new_variants")
    fresh.write.mode("append").parquet(catalog_path)
    after = spark.read.parquet(catalog_path)
    tokens = V.attach_variant_ids(enc.members, after)
    write_table(V.encode_baskets(tokens, enc.sides.select("log_id", "side")), f"{out_dir}/baskets")
    marks = fresh.select("species", "variant_id", F.lit(True).alias("is_new"))
    return after.join(marks, ["species", "variant_id"], "left").select(
        "species", "variant_id", "item", "ability", "moves", F.coalesce("is_new", F.lit(False)).alias("is_new"))
