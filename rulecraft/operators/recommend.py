"""Suggestions from ranked rules: lookups, top-k, greedy walks and replays.

A draft is an ordered array of distinct items; it is looked up by its item
set, which as a sorted array equals a rule antecedent exactly.  All drafts of
a job are served by one join; iterative completion loops over *rounds*
(bounded by the target size, since every round adds at least one item),
never over drafts, and checkpoints its state each round so lineage stays
short and a lost executor does not replay earlier rounds.

One-shot lookups build only the rules whose antecedent is some draft's set:
the rule splits of the itemset table are semi-joined to the draft keys before
the two count joins.  The iterative walks take either a rule table that is built
once, or ``BasketRules``, which finds the rules of each round's draft keys in the
baskets themselves.  The latter suits low supports: a basket of six items has 63
itemsets and 602 rules, nearly all of which no draft ever asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecraft.functions.items import complement_by_mask, mask_sequence, split_picks, subset_by_mask
from rulecraft.operators import mining
from rulecraft.operators import rules as R
from rulecraft.operators.ranking import rank_within
from rulecraft.session import work_dir
from rulecraft.sources.sinks import write_table
from rulecraft.sources.vocabulary import LOOKUP_BYTES, id_lookup, number_tags, tag_lookup

# Draft-key tables up to this many rows are broadcast into the rule lookup.
BROADCAST_KEY_ROWS = 2_000_000
# So many items, over all rows, are broadcast to find the rules of drafts in the baskets.
BROADCAST_ITEMS = 3_000_000
ACCEPT = "accept"


def drafts_from_picks(requests: DataFrame, distinct: bool = True) -> DataFrame:
    """session_id, items (clean picks), size."""
    items = split_picks(F.col("picks"), distinct=distinct)
    return requests.select("session_id", items.alias("items"), F.size(items).cast("int").alias("size"))


def draft_key(items) -> F.Column:
    return F.array_sort(F.array_distinct(items))


def _maybe_broadcast(df: DataFrame, bound_rows: int | None = None) -> DataFrame:
    rows = df.count() if bound_rows is None else bound_rows
    return F.broadcast(df) if rows <= BROADCAST_KEY_ROWS else df


def rules_for_keys(itemsets: DataFrame, n: int, keys: DataFrame, min_lift: float | None = None,
                   max_total: int | None = None) -> DataFrame:
    """Rules (with metrics) whose antecedent is one of ``keys.antecedents``.

    ``max_total`` drops rules whose antecedent plus consequent exceed it.
    """
    wanted = _maybe_broadcast(keys.select("antecedents").distinct())
    multi = itemsets.where(F.col("size") >= 2)
    if max_total is not None:
        multi = multi.where(F.col("size") <= max_total)
    splits = R.rule_splits(multi).join(wanted, "antecedents", "left_semi")
    counts = itemsets.select("items", "freq")
    fa = counts.select(F.col("items").alias("antecedents"), F.col("freq").alias("fa"))
    fc = counts.select(F.col("items").alias("consequents"), F.col("freq").alias("fc"))
    rules = R.with_metrics(splits.join(fa, "antecedents").join(fc, "consequents"), n)
    if min_lift is not None:
        rules = R.filter_by_lift(rules, min_lift)
    return rules


def rules_holding(rules: DataFrame, lists: DataFrame) -> DataFrame:
    """For each row of ``lists``, the rules whose antecedent holds all its ``items`` and is as long.

    Works on any rule table with ``antecedents`` and any lists; the result has the columns
    of both but ``items``.  A list that repeats an item is as long as it is written.
    """
    wanted = lists.where(F.size("items") > 0).withColumns({"probe": draft_key(F.col("items")), "length": F.size("items")})
    lengths = F.broadcast(wanted.select("length").distinct())  # one row per length of a list
    known = rules.select("antecedents", F.size("antecedents").alias("length")).distinct().join(lengths, "length", "left_semi")
    parts = known.select("antecedents", "length", F.explode(mask_sequence(F.col("length"))).alias("mask"))
    probes = parts.select("antecedents", "length", subset_by_mask(F.col("antecedents"), F.col("mask")).alias("probe"))
    matched = wanted.join(probes, ["probe", "length"]).drop("probe", "length", "items")
    return matched.join(rules, "antecedents")


def best_rule_table(itemsets: DataFrame, n: int, min_lift: float | None = None) -> DataFrame:
    """(antecedents, consequents) of the first-ranked rule of every antecedent,
    checkpointed.  ``best_rule`` is a partially aggregated ``min``, so a very
    common antecedent is reduced map-side."""
    rules = R.association_rules(itemsets, n)
    if min_lift is not None:
        rules = R.filter_by_lift(rules, min_lift)
    return R.best_rule(rules, ["consequents"]).checkpoint(eager=True)


def ranked_rule_table(itemsets: DataFrame, n: int, min_lift: float | None = None,
                      max_total: int | None = None, max_rank: int | None = None) -> DataFrame:
    """(antecedents, consequents, rank, depth) of every rule, ranked within its
    antecedent, where ``depth`` counts the antecedent's rules.

    ``max_total`` drops rules whose two sides together exceed it; with ``max_rank``
    only so many rules of each antecedent are ranked and kept."""
    sets = itemsets if max_total is None else itemsets.where(F.col("size") <= max_total)
    rules = R.association_rules(sets, n)
    if min_lift is not None:
        rules = R.filter_by_lift(rules, min_lift)
    path = work_dir(itemsets.sparkSession, "rules")
    rules = write_table(rules.select("antecedents", "consequents", "confidence", "lift"), f"{path}/rules")
    depth = rules.groupBy("antecedents").agg(F.count(F.lit(1)).alias("depth"))
    ranked = R.rank_rules(rules) if max_rank is None else R.top_rules(rules, max_rank)
    return write_table(ranked.join(depth, "antecedents").select("antecedents", "consequents", "rank", "depth"), f"{path}/ranked")


class BasketRules:
    """The rules of given antecedents, counted in ``baskets`` when they are asked for.

    They equal those of all itemsets with ``min_support``, in the same order.  Items are counted by their
    numbers, which lie in the order of their names, and antecedents by the number of their row, so little is
    shuffled.  Names too many to be looked up inside baskets stay as they are.
    """

    def __init__(self, baskets: DataFrame, key_cols: list[str], min_support: float, min_lift: float | None = None,
                 max_total: int | None = None):
        path = work_dir(baskets.sparkSession, "distinct-baskets")
        sets = mining.basket_sets(baskets, key_cols).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
        self.sets = write_table(sets, f"{path}/sets")
        self.n = self.sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        self.least = mining.min_count(self.n, min_support)
        self.min_lift, self.max_total = min_lift, max_total
        self._numbers = self._names = lambda items: items
        names = self.sets.select(F.explode("items").alias("tag")).distinct()
        if (names.agg(F.sum(F.octet_length("tag") + 16)).first()[0] or 0) <= LOOKUP_BYTES:
            vocabulary = number_tags(names)
            number, name = tag_lookup(vocabulary), id_lookup(vocabulary)
            self._numbers = lambda items: F.transform(items, lambda x: number(x).cast("int"))
            self._names = lambda items: F.transform(items, name)
            self.sets = write_table(self.sets.select(self._numbers(F.col("items")).alias("items"), "n"), f"{path}/numbered")

    def _counts(self, wanted: DataFrame) -> DataFrame:
        """How many baskets hold each of the ``wanted`` sets: items, freq."""
        longest = wanted.agg(F.max(F.size("items"))).first()[0] or 1
        held = self.sets.select("items", "n", F.explode(mask_sequence(F.size("items"))).alias("mask")).where(
            F.bit_count("mask") <= longest).select(subset_by_mask(F.col("items"), F.col("mask")).alias("items"), "n")
        return held.join(_maybe_broadcast(wanted), "items", "left_semi").groupBy("items").agg(F.sum("n").alias("freq"))

    def _keys(self, keys: DataFrame, path: str) -> DataFrame:
        """Each of ``keys.antecedents`` once, with its number ``key`` and its items as baskets have them in ``held``."""
        keys = keys.select("antecedents").where(F.size("antecedents") > 0).distinct()
        return write_table(keys.select(F.monotonically_increasing_id().alias("key"), "antecedents",
                                       self._numbers(F.col("antecedents")).alias("held")), f"{path}/keys")

    def _named(self, rules: DataFrame, keys: DataFrame) -> DataFrame:
        """``rules`` with the names of both sides in place of their numbers."""
        named = rules.withColumnRenamed("antecedents", "key").join(_maybe_broadcast(keys.select("key", "antecedents")), "key")
        return named.withColumn("consequents", self._names(F.col("consequents"))).select(rules.columns)

    def _numbered_rules(self, keys: DataFrame, path: str, k: int | None) -> DataFrame:
        """Rules (with metrics) of each of ``keys``, whose number is in ``antecedents``; with ``k``, the ``k`` best of each
        and maybe more.

        No rule is more frequent than its antecedent with one item of its consequent.  So where ``k`` items each
        occur ``floor`` times beside an antecedent, its ``k`` best rules are as frequent and made of such items.
        """
        sizes = [r[0] for r in keys.select(F.size("held")).distinct().collect()]
        split = self.sets.select("items", "n", F.explode(mask_sequence(F.size("items"))).alias("mask")).where(F.bit_count("mask").isin(sizes))
        holders = split.select(subset_by_mask(F.col("items"), F.col("mask")).alias("held"),
                               complement_by_mask(F.col("items"), F.col("mask")).alias("rest"), F.bit_count("mask").alias("length"), "n")
        # Distinct baskets differ in what is left beside an antecedent, so there is nothing to merge.
        holders = holders.join(_maybe_broadcast(keys.select("key", "held")), "held").select("key", "length", "rest", "n")
        holders = write_table(holders, f"{path}/holders")
        beside = holders.select("key", F.explode("rest").alias("item"), "n").groupBy("key", "item").agg(
            F.sum("n").alias("n")).where(F.col("n") >= self.least)
        # As many entries as there are items, at most.
        beside = beside.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "item")), asc=False).alias("beside"))
        fa = holders.groupBy("key").agg(F.sum("n").alias("fa"))
        floor = F.lit(self.least).cast("bigint")
        if k is not None:
            floor = F.greatest(floor, F.coalesce(F.get("beside", F.lit(k - 1))["n"], F.lit(0)))
            if self.min_lift is not None:  # a lift is no less than the confidence, so these all pass the filter
                floor = F.when(floor >= F.col("fa") * self.min_lift, floor).otherwise(F.lit(self.least))
        open_items = beside.join(fa, "key").withColumn("floor", floor).select(
            "key", "fa", "floor", F.transform(F.filter("beside", lambda b: b["n"] >= F.col("floor")), lambda b: b["item"]).alias("open"))
        open_items = write_table(open_items, f"{path}/open")
        listed = open_items.agg(F.sum(F.size("open") + 1)).first()[0] or 0
        near = F.broadcast if listed <= BROADCAST_ITEMS else lambda table: table
        parts = holders.join(near(open_items.select("key", "open")), "key").select(
            "key", "length", F.array_intersect("rest", "open").alias("rest"), "n").where(F.size("rest") > 0)
        parts = parts.select("key", "length", "rest", "n", F.explode(mask_sequence(F.size("rest"))).alias("mask"))
        if self.max_total is not None:
            parts = parts.where(F.col("length") + F.bit_count("mask") <= self.max_total)
        found = parts.select("key", subset_by_mask(F.col("rest"), F.col("mask")).alias("consequents"), "n").groupBy(
            "key", "consequents").agg(F.sum("n").alias("freq"))
        # What holds for a whole antecedent is joined after the shuffle, not sent along with each row.
        found = found.join(near(open_items.select("key", "fa", "floor")), "key").where("freq >= floor")
        found = write_table(found.select(F.col("key").alias("antecedents"), "consequents", "freq", "fa"), f"{path}/found")
        fc = self._counts(found.select(F.col("consequents").alias("items")).distinct()).select(
            F.col("items").alias("consequents"), F.col("freq").alias("fc"))
        rules = R.with_metrics(found.join(fc, "consequents"), self.n)
        return rules if self.min_lift is None else R.filter_by_lift(rules, self.min_lift)

    def rules(self, keys: DataFrame, k: int | None = None) -> DataFrame:
        """Rules (with metrics) of each of ``keys.antecedents``; with ``k``, the ``k`` best of each and maybe more."""
        path = work_dir(self.sets.sparkSession, "basket-rules")
        keys = self._keys(keys, path)
        return self._named(self._numbered_rules(keys, path, k), keys)

    def ranked(self, keys: DataFrame, k: int) -> DataFrame:
        """The ``k`` best rules of each key: antecedents, consequents, rank and ``depth``, their number."""
        path = work_dir(self.sets.sparkSession, "basket-rules")
        keys = self._keys(keys, path)
        top = R.top_rules(self._numbered_rules(keys, path, k), k).select("antecedents", "consequents", "rank")
        top = write_table(top, f"{path}/ranked")
        depth = top.groupBy("antecedents").agg(F.count(F.lit(1)).alias("depth"))
        return self._named(top.join(depth, "antecedents"), keys)


def _for_keys(table: DataFrame | BasketRules, keys: DataFrame, k: int = 1) -> DataFrame:
    """Rules of ``table`` whose antecedent is one of the (size-checked) keys; of ``BasketRules``, the ``k`` best of each."""
    if isinstance(table, BasketRules):
        return table.ranked(keys, k)
    return table.join(_maybe_broadcast(keys.select("antecedents").distinct()), "antecedents", "left_semi")


def greedy_complete(drafts: DataFrame, key_cols: list[str], itemsets: DataFrame | None = None, n: int = 0,
                    target: int = 6, min_lift: float | None = None,
                    best: DataFrame | BasketRules | None = None) -> DataFrame:
    """Grow each draft one item per round: the smallest item of the best rule
    for the draft's set, until ``target`` items or no rule.

    ``drafts`` holds ``key_cols`` and ``items`` (distinct, in order).  ``best``
    is ``BasketRules`` or a ``best_rule_table``, built here when not given.  Returns key_cols,
    items, status ('complete' or 'no_rule') and added.
    """
    state = drafts.select(*key_cols, "items", F.lit(0).alias("added"),
                          F.lit(None).cast("string").alias("status"))
    state = _settle_full(state, target).checkpoint(eager=True)
    if best is None:
        best = best_rule_table(itemsets, n, min_lift)
    for _ in range(target):
        active = state.where(F.col("status").isNull())
        if active.isEmpty():
            break
        active = active.withColumn("antecedents", draft_key(F.col("items")))
        stepped = active.join(_for_keys(best, active).select("antecedents", "consequents"), "antecedents", "left")
        stepped = stepped.select(
            *key_cols,
            F.when(F.col("consequents").isNotNull(), F.concat("items", F.array(F.col("consequents")[0])))
            .otherwise(F.col("items")).alias("items"),
            (F.col("added") + F.col("consequents").isNotNull().cast("int")).alias("added"),
            F.when(F.col("consequents").isNull(), F.lit("no_rule")).alias("status"),
        )
        state = _settle_full(state.where(F.col("status").isNotNull()).unionByName(stepped), target)
        state = state.checkpoint(eager=True)
    return state.select(*key_cols, "items", "status", F.col("added").cast("int").alias("added"))


def _settle_full(state: DataFrame, target: int) -> DataFrame:
    full = F.size("items") >= target
    return state.withColumn("status", F.when(F.col("status").isNull() & full, F.lit("complete"))
                            .otherwise(F.col("status")))


def reply_ordinals(replies: DataFrame) -> DataFrame:
    """One row per (session_id, seq) with ``ordinal``: its 1-based place by seq."""
    distinct = replies.dropDuplicates(["session_id", "seq"]).select("session_id", "seq", "decision")
    ranked = rank_within(distinct, ["session_id"], [F.col("seq").asc()], "ordinal")
    return ranked.withColumn("is_accept", F.coalesce(F.col("decision") == F.lit(ACCEPT), F.lit(False)))


def replay(drafts: DataFrame, replies: DataFrame, itemsets: DataFrame | None = None, n: int = 0, target: int = 6,
           min_lift: float | None = None, ranked_rules: DataFrame | BasketRules | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay accept/reject replies against the ranked rules.

    Each round offers the consequents of the rules whose antecedent is the
    draft's set, rank 1 first; a reply other than exactly 'accept' moves to
    the next rank, 'accept' appends the offered items and starts a new round.
    Rules whose two sides exceed ``target`` items are never offered.
    ``ranked_rules`` is a ``ranked_rule_table`` or ``BasketRules`` with that
    limit, built here when not given.

    Returns (final drafts: session_id, items, status, accepted;
    offers: session_id, ordinal, rank, is_accept).
    """
    ordinals = reply_ordinals(replies).checkpoint(eager=True)
    totals = ordinals.groupBy("session_id").agg(F.count(F.lit(1)).alias("total"))
    accepts = ordinals.where("is_accept").select("session_id", "ordinal")
    state = drafts.select("session_id", "items").join(totals, "session_id", "left").select(
        "session_id", "items", F.coalesce("total", F.lit(0)).alias("total"),
        F.lit(0).cast("bigint").alias("consumed"), F.lit(0).alias("accepted"),
        F.lit(None).cast("string").alias("status"))
    state = _settle_full(state, target).checkpoint(eager=True)
    # No session gets past as many rules as it has replies.
    most = totals.agg(F.coalesce(F.max("total"), F.lit(1))).first()[0]
    if ranked_rules is None:
        ranked_rules = ranked_rule_table(itemsets, n, min_lift, max_total=target, max_rank=most)
    rounds = []
    for _ in range(target + 1):
        active = state.where(F.col("status").isNull())
        if active.isEmpty():
            break
        active = active.withColumn("antecedents", draft_key(F.col("items")))
        # One rule more than replies tells whether the rules are exhausted.
        ranked = _for_keys(ranked_rules, active, most + 1)
        depth = ranked.groupBy("antecedents").agg(F.max("depth").alias("depth"))
        nxt = active.select("session_id", "consumed").join(accepts, "session_id").where(
            F.col("ordinal") > F.col("consumed")).groupBy("session_id").agg(F.min("ordinal").alias("next_accept"))
        look = active.join(depth, "antecedents", "left").join(nxt, "session_id", "left")
        offset = F.col("next_accept") - F.col("consumed")
        accepted_now = F.col("depth").isNotNull() & F.col("next_accept").isNotNull() & (offset <= F.col("depth"))
        look = look.withColumn(
            "outcome",
            F.when(F.col("depth").isNull(), F.lit("no_rule"))
            .when(accepted_now, F.lit("accept"))
            .when(F.col("total") - F.col("consumed") >= F.col("depth"), F.lit("exhausted"))
            .otherwise(F.lit("pending")),
        ).withColumn(
            "end",
            F.when(F.col("outcome") == "accept", F.col("next_accept"))
            .when(F.col("outcome") == "exhausted", F.col("consumed") + F.col("depth"))
            .when(F.col("outcome") == "pending", F.col("total"))
            .otherwise(F.col("consumed")),
        ).withColumn("pick_rank", F.when(F.col("outcome") == "accept", offset))
        picked = look.join(
            ranked.select("antecedents", F.col("rank").alias("pick_rank"), "consequents"),
            ["antecedents", "pick_rank"], "left")
        rounds.append(picked.select("session_id", F.col("consumed").alias("start"), "end"))
        nxt_state = picked.select(
            "session_id",
            F.when(F.col("outcome") == "accept", F.concat("items", "consequents")).otherwise(F.col("items")).alias("items"),
            "total",
            F.col("end").cast("bigint").alias("consumed"),
            (F.col("accepted") + (F.col("outcome") == "accept").cast("int")).alias("accepted"),
            F.when(F.col("outcome") == "accept", F.lit(None).cast("string")).otherwise(F.col("outcome")).alias("status"),
        )
        state = _settle_full(state.where(F.col("status").isNotNull()).unionByName(nxt_state), target)
        state = state.checkpoint(eager=True)
    final = state.select("session_id", "items", "status", F.col("accepted").cast("int").alias("accepted"))
    if rounds:
        spans = rounds[0]
        for r in rounds[1:]:
            spans = spans.unionByName(r)
        offers = spans.join(ordinals, "session_id").where(
            (F.col("ordinal") > F.col("start")) & (F.col("ordinal") <= F.col("end"))
        ).select("session_id", "ordinal", (F.col("ordinal") - F.col("start")).alias("rank"), "is_accept")
    else:
        offers = ordinals.where(F.lit(False)).select("session_id", "ordinal", F.lit(0).cast("bigint").alias("rank"), "is_accept")
    return final, offers
