"""Draft jobs: clean picks, look up rules, suggest, extend and complete drafts.

Suggestion rules come from the pasted teams: the frequent-itemset rules at
support 0.001 for lookups and suggestions, and the original tool's
thresholds (every itemset seen, lift >= 0.0001) for the greedy walk and the
accept/reject replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecraft.functions.items import item_set, mask_sequence, subset_by_mask
from rulecraft.operators import recommend as Rec
from rulecraft.operators import rules as R
from rulecraft.operators.variants import split_token
from rulecraft.plans import pastes as PP
from rulecraft.plans import variants as PV
from rulecraft.session import work_dir
from rulecraft.sources import tables
from rulecraft.sources.sinks import write_table

TARGET = 6


def parse_draft_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's comma-separated picks as a clean starting draft."""
    return Rec.drafts_from_picks(tables.draft_requests(spark, data_dir))


def _drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_draft_picks(spark, data_dir).where(F.col("size") > 0).withColumn(
        "antecedents", Rec.draft_key(F.col("items")))


def _lookup_rules(spark: SparkSession, data_dir: str, drafts: DataFrame) -> DataFrame:
    itemsets, n = PP.paste_itemsets(spark, data_dir, PP.SUPPORT)
    return Rec.rules_for_keys(itemsets, n, drafts.select("antecedents"))


def rules_for_exact_antecedent(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every draft, the rules whose antecedent is exactly its species set."""
    drafts = _drafts(spark, data_dir)
    ranked = R.rank_rules(_lookup_rules(spark, data_dir, drafts).select(
        "antecedents", "consequents", "confidence", "lift"))
    return drafts.select("session_id", "antecedents").join(ranked, "antecedents").select(
        "session_id", "antecedents", "consequents", "confidence", "lift", "rank")


def suggest_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every draft's ``k`` best suggested additions."""
    drafts = _drafts(spark, data_dir)
    top = R.top_rules(_lookup_rules(spark, data_dir, drafts), k)
    return drafts.select("session_id", "antecedents").join(top, "antecedents").select(
        "session_id", "rank", "consequents", "confidence", "lift")


def best_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every draft's single best suggestion."""
    drafts = _drafts(spark, data_dir)
    best = R.best_rule(_lookup_rules(spark, data_dir, drafts), ["consequents", "confidence", "lift"])
    return drafts.select("session_id", "antecedents").join(best, "antecedents").select(
        "session_id", "consequents", "confidence", "lift")


def _leading_rejections(replies: DataFrame) -> DataFrame:
    """session_id, rejected: replies by seq before the first exact 'accept'."""
    d = replies.dropDuplicates(["session_id", "seq"]).select("session_id", "seq", "decision")
    first = d.groupBy("session_id").agg(F.min(F.when(F.col("decision") == Rec.ACCEPT, F.col("seq"))).alias("fa"))
    return d.join(first, "session_id").groupBy("session_id").agg(
        F.sum((F.col("fa").isNull() | (F.col("seq") < F.col("fa"))).cast("int")).cast("int").alias("rejected"))


def next_suggestion_after_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suggestion offered after each draft's leading run of rejections."""
    drafts = _drafts(spark, data_dir)
    rejected = _leading_rejections(tables.draft_replies(spark, data_dir))
    withn = drafts.join(rejected, "session_id", "left").withColumn(
        "rejected", F.coalesce("rejected", F.lit(0))).withColumn("rank", (F.col("rejected") + 1).cast("bigint"))
    ranked = R.rank_rules(_lookup_rules(spark, data_dir, drafts).select(
        "antecedents", "consequents", "confidence", "lift"))
    return withn.join(ranked, ["antecedents", "rank"]).select(
        "session_id", "rejected", "consequents", "confidence", "lift")


def extend_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each draft with its best suggestion's whole consequent appended."""
    drafts = parse_draft_picks(spark, data_dir)
    picks = best_suggestion(spark, data_dir).select("session_id", "consequents")
    joined = drafts.join(picks, "session_id", "left")
    return joined.select(
        "session_id",
        F.when(F.col("consequents").isNotNull(), F.concat("items", "consequents")).otherwise(F.col("items")).alias("items"),
        F.col("consequents").isNotNull().alias("extended"),
    )


def rules_containing_species(spark: SparkSession, data_dir: str, max_draft: int = 5) -> DataFrame:
    """Consequents of rules whose antecedent holds every draft item and has the
    draft list's length (repeated names kept, as the original SQL lookups)."""
    drafts = Rec.drafts_from_picks(tables.draft_requests(spark, data_dir), distinct=False)
    drafts = drafts.where((F.col("size") >= 1) & (F.col("size") <= max_draft)).select(
        "session_id", Rec.draft_key(F.col("items")).alias("probe"), F.col("size").alias("asize"))
    itemsets, n = PP.paste_itemsets(spark, data_dir, PP.SUPPORT)
    # Antecedents of at most max_draft items; each is indexed under all its
    # non-empty subsets, so "holds every draft item" becomes an equi-join.
    antecedents = itemsets.where(F.col("size") <= max_draft).select(F.col("items").alias("antecedents"))
    probes = antecedents.select(
        "antecedents", F.size("antecedents").alias("asize"),
        F.explode(mask_sequence(F.size("antecedents"))).alias("mask"),
    ).select("antecedents", "asize", subset_by_mask(F.col("antecedents"), F.col("mask")).alias("probe"))
    matched = probes.join(drafts, ["probe", "asize"]).select("session_id", "antecedents")
    rules = Rec.rules_for_keys(itemsets, n, matched.select("antecedents"))
    return matched.join(rules, "antecedents").select("session_id", "antecedents", "consequents", "confidence", "lift")


def variant_rules_for_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete member sets that go with each draft, and the sets they assume for its species."""
    species = lambda tokens: item_set(F.transform(tokens, lambda t: split_token(t)[0]))
    rules = PV.variant_level_rules(spark, data_dir).select(
        "antecedents", "consequents", "freq", "confidence", "lift", species(F.col("antecedents")).alias("key"))
    fitting = rules.where(~F.arrays_overlap("key", species(F.col("consequents"))))
    # Ranked once per set of species, not once per request.
    order = Window.partitionBy("key").orderBy(*R.rule_order())
    ranked = fitting.withColumn("rank", F.row_number().over(order).cast("bigint"))
    wanted = _drafts(spark, data_dir).select("session_id", F.col("antecedents").alias("key"))
    return wanted.join(ranked, "key").select("session_id", "antecedents", "consequents", "freq", "confidence", "lift", "rank")


def tool_rules(spark: SparkSession, data_dir: str, max_total: int | None = None) -> Rec.BasketRules:
    """Paste rules at the original tool's thresholds, found for the drafts that ask for them."""
    return Rec.BasketRules(PP.paste_baskets(spark, data_dir), PP.KEY, PP.TOOL_MIN_SUPPORT, PP.TOOL_MIN_LIFT, max_total)


def greedy_team_draft(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete each requested draft to six species, one best-rule item at a time;
    writes the completed drafts with their status."""
    drafts = parse_draft_picks(spark, data_dir).select("session_id", "items")
    done = Rec.greedy_complete(drafts, ["session_id"], target=TARGET, best=tool_rules(spark, data_dir))
    out = out_dir or work_dir(spark, "greedy-drafts")
    table = write_table(done.select("session_id", "items", "status"), f"{out}/drafts")
    return table


def team_lines(teams: DataFrame, sets: DataFrame) -> DataFrame:
    """One importable text line for each member of ``teams(session_id, items)``.

    ``sets`` gives one item, ability and list of moves for each species; a species without
    one gets a line with its name only.
    """
    members = teams.select("session_id", F.posexplode("items").alias("slot", "species"))
    part = lambda c: F.coalesce(c, F.lit(""))
    details = F.concat(F.lit(" @ "), part("item"), F.lit(" | "), part("ability"), F.lit(" | "), F.concat_ws(" / ", "moves"))
    known = sets.select("species", details.alias("details"))
    return members.join(known, "species", "left").select(
        "session_id", F.col("slot").cast("int").alias("slot"), "species", F.concat("species", F.lit(":"), part("details")).alias("line"))


def write_team_texts(lines: DataFrame, path: str) -> None:
    """Write each team of ``team_lines`` as a text block: a header, its lines in slot order and an empty line."""
    listed = F.transform(F.array_sort(F.collect_list(F.struct("slot", "line"))), lambda x: x["line"])
    blocks = lines.groupBy("session_id").agg(F.concat_ws("\n", listed).alias("members"))
    header = F.concat(F.lit("Team "), F.col("session_id").cast("string"))
    blocks.select(F.concat_ws("\n", header, "members", F.lit("")).alias("value")).write.mode("errorifexists").text(path)


def export_ready_teams(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every completed draft as importable text, each species with the set it is most often logged with."""
    out = out_dir or work_dir(spark, "ready-teams")
    teams = greedy_team_draft(spark, data_dir).where("status = 'complete'")
    lines = write_table(team_lines(teams, PV.top_variants_per_species(spark, data_dir, k=1)), f"{out}/lines")
    write_team_texts(lines, f"{out}/texts")
    return lines


def complete_short_pastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete every pasted team of one to five distinct members to six."""
    blocks = PP.paste_baskets(spark, data_dir).select(*PP.KEY, F.array_distinct("items").alias("items"))
    short = blocks.where((F.size("items") >= 1) & (F.size("items") <= 5))
    done = Rec.greedy_complete(short, PP.KEY, target=TARGET, best=tool_rules(spark, data_dir))
    return done.select(*PP.KEY, "items", "status", "added")


def _replay(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    drafts = parse_draft_picks(spark, data_dir).select("session_id", "items")
    return Rec.replay(drafts, tables.draft_replies(spark, data_dir), target=TARGET, ranked_rules=tool_rules(spark, data_dir, TARGET))


def interactive_team_draft(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay each session's accept/reject replies; writes the final drafts."""
    final, _ = _replay(spark, data_dir)
    out = out_dir or work_dir(spark, "interactive-drafts")
    return write_table(final, f"{out}/drafts")


def suggestion_acceptance_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an offer at each rank is accepted, over all replayed sessions."""
    _, offers = _replay(spark, data_dir)
    return offers.groupBy("rank").agg(
        F.count(F.lit(1)).alias("offers"),
        F.sum(F.col("is_accept").cast("bigint")).alias("accepts"),
    ).select(F.col("rank").cast("bigint").alias("rank"), "offers", "accepts",
             (F.col("accepts") / F.col("offers")).alias("accept_rate"))


def draft_reply_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replied session: repeated deliveries, numbering gaps, odd spellings
    and whether the session is known."""
    replies = tables.draft_replies(spark, data_dir)
    d = replies.dropDuplicates(["session_id", "seq"])
    rows = replies.groupBy("session_id").agg(F.count(F.lit(1)).alias("rows"))
    per = d.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("distinct_seq"),
        F.max("seq").alias("max_seq"),
        F.sum((~F.coalesce(F.col("decision").isin("accept", "reject"), F.lit(False))).cast("bigint")).alias("odd"),
    )
    known = tables.draft_requests(spark, data_dir).select("session_id", F.lit(True).alias("known"))
    return rows.join(per, "session_id").join(known, "session_id", "left").select(
        "session_id",
        (F.col("rows") - F.col("distinct_seq")).alias("duplicates"),
        "max_seq",
        (F.col("max_seq") - F.col("distinct_seq")).cast("bigint").alias("gaps"),
        "odd",
        F.coalesce("known", F.lit(False)).alias("known"),
    )

