"""Frequent itemset mining over basket DataFrames.

A basket is a row with key columns and an ``items`` array.  Its item set is
the sorted distinct non-null items; every basket counts towards ``N``, empty
ones too.  Itemsets are counted exactly:

1. count single items (``explode`` + ``groupBy``, partially aggregated);
2. when the minimum count is above one, drop infrequent items from each
   basket (looked up inside the basket when the frequent items are few enough
   for that, a shuffle join otherwise) -- no superset of an infrequent item
   can be frequent;
3. count pairs, and then, when the minimum count is above one, only such longer
   subsets whose pairs are all frequent;
4. otherwise enumerate each basket's subsets of size 2..max_length with bitmasks
   (an exploded ``sequence`` and a popcount filter).

All counts come from a ``groupBy``.  Map-side partial aggregation collapses hot itemsets
before the shuffle, so one very common item does not land in one task.

Enumeration is exponential in the pruned basket width.  Where a basket is wider than
``max_width``, itemsets are grown on projected baskets instead: for each frequent itemset,
only what follows it in the baskets that hold it is kept, only as far as it is frequent there,
and equal remainders are counted together.  That costs about as much as the frequent itemsets
that baskets hold, not as all their subsets.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecraft.functions.items import MASK_WIDTH, item_set, mask_in_range, mask_sequence, subset_by_mask
from rulecraft.session import work_dir
from rulecraft.sources.sinks import write_table
from rulecraft.sources.vocabulary import LOOKUP_BYTES, tag_lookup

# Frequent-item tables up to this many rows are broadcast for pruning.
BROADCAST_ITEM_ROWS = 200_000
MAX_WIDTH = 12
# Subsets of up to this many items are built directly.
SHORT = 3


def min_count(n: int, min_support: float) -> int:
    """Least count c >= 1 with c / n >= min_support, the threshold read as an exact decimal."""
    s = Fraction(str(min_support))
    return max(1, math.ceil(s * n))


def basket_sets(baskets: DataFrame, key_cols: list[str], items_col: str = "items") -> DataFrame:
    """Key columns plus the basket's item set as ``items``."""
    return baskets.select(*key_cols, item_set(F.col(items_col)).alias("items"))


def to_baskets(rows: DataFrame, id_cols: list[str], item_col: str) -> DataFrame:
    """Baskets from any long table: one row per ``id_cols`` key with the sorted
    distinct non-null values of ``item_col`` as ``items``.

    ``collect_set`` is partially aggregated, and a basket holds one entry per
    distinct item, so a basket is as large as its own item set and no larger.
    """
    return rows.groupBy(*id_cols).agg(F.array_sort(F.collect_set(item_col)).alias("items"))


def item_counts(sets: DataFrame) -> DataFrame:
    return sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))


def _lookup(names: DataFrame, name: str) -> Callable[[Column], Column] | None:
    """Whether a string is in the column ``name``, as a function for use inside arrays; None if they are too many."""
    size = names.agg(F.sum(F.octet_length(name) + 16)).first()[0] or 0
    if size > LOOKUP_BYTES:
        return None
    number = tag_lookup(names.select(F.col(name).alias("tag"), F.lit(1).alias("tag_id")))
    return lambda value: number(value).isNotNull()


def _prune(sets: DataFrame, key_cols: list[str], frequent_items: DataFrame, bound: int) -> DataFrame:
    """Keep only frequent items in each basket; baskets left with < 2 items drop out."""
    frequent = _lookup(frequent_items, "item")
    if frequent is not None:
        return sets.withColumn("items", F.filter("items", frequent)).where(F.size("items") >= 2)
    fi = frequent_items.select("item")
    if bound <= BROADCAST_ITEM_ROWS:
        fi = F.broadcast(fi)
    exploded = sets.where(F.size("items") >= 2).select(*key_cols, F.explode("items").alias("item"))
    kept = exploded.join(fi, "item", "left_semi")
    return (
        kept.groupBy(*key_cols)
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .where(F.size("items") >= 2)
    )


def _by_pairs(sets: DataFrame, least: int, max_length: int | None) -> DataFrame:
    """Itemsets of two items and more that ``least`` baskets hold; longer ones are made of frequent pairs only."""
    path = work_dir(sets.sparkSession, "pairs")
    pairs = write_table(count_subsets(sets, 2, 2).where(F.col("freq") >= least), f"{path}/frequent")
    if max_length == 2 or pairs.isEmpty():
        return pairs
    # Names that hold the separator can only make a pair pass that is counted in vain.
    joined = lambda a, b: F.concat(a, F.lit("\n"), b)
    frequent = _lookup(pairs.select(joined(F.col("items")[0], F.col("items")[1]).alias("pair")).distinct(), "pair")
    if frequent is None:
        return pairs.unionByName(count_subsets(sets, 3, max_length).where(F.col("freq") >= least))
    longer = _linked_subsets(sets, lambda a, b: frequent(joined(a, b)), max_length)
    return pairs.unionByName(_count(longer).where(F.col("freq") >= least))


def _linked_subsets(sets: DataFrame, linked: Callable[[Column, Column], Column], max_length: int | None) -> DataFrame:
    """One row per (basket, subset of three items and more, any two of them ``linked``) as ``itemset``.

    Subsets are grown item by item as bitmasks: ``open`` holds the items linked with all of ``mask``.
    """
    none, every = F.lit(0).cast("bigint"), F.lit(-1).cast("bigint")
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), i)
    links = lambda x, i: F.aggregate(
        F.transform("items", lambda y, j: F.when((j > i) & linked(x, y), bit(j)).otherwise(none)), none, lambda a, b: a.bitwiseOR(b))
    steps = F.transform("items", lambda x, i: F.struct(bit(i).alias("bit"), links(x, i).alias("links")))
    fits = lambda f, step: f["open"].bitwiseAND(step["bit"]) != 0
    if max_length is not None:
        fits = lambda f, step: (f["open"].bitwiseAND(step["bit"]) != 0) & (F.bit_count(f["mask"]) < max_length)
    grown = F.aggregate(steps, F.array(F.struct(none.alias("mask"), every.alias("open"))), lambda found, step: F.concat(
        found, F.transform(F.filter(found, lambda f: fits(f, step)), lambda f: F.struct(
            f["mask"].bitwiseOR(step["bit"]).alias("mask"), f["open"].bitwiseAND(step["links"]).alias("open")))))
    masks = sets.where(F.size("items") >= 3).select("items", F.explode(grown["mask"]).alias("mask")).where(mask_in_range(F.col("mask"), 3))
    return masks.select(subset_by_mask(F.col("items"), F.col("mask")).alias("itemset"))


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    key_cols: list[str],
    max_length: int | None = None,
    items_col: str = "items",
    max_width: int = MAX_WIDTH,
    n: int | None = None,
) -> tuple[DataFrame, int]:
    """Every non-empty itemset S with f(S)/N >= min_support (and |S| <= max_length).

    Returns ``(itemsets, N)``; itemsets has columns items, size, freq, support.
    """
    # The item sets feed a size pass, the item counts and the pruning join:
    # written down so an expensive upstream plan runs once.
    sets = write_table(basket_sets(baskets, key_cols, items_col), f"{work_dir(baskets.sparkSession, 'item-sets')}/sets")
    stats = sets.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("items")).alias("occurrences"),
                     F.max(F.size("items")).alias("widest")).first()
    if n is None:
        n = stats["n"]
    occurrences = stats["occurrences"] or 0
    if n == 0:
        empty = sets.sparkSession.createDataFrame([], "items array<string>, size int, freq bigint, support double")
        return empty, 0
    c = min_count(n, min_support)
    singles = write_table(item_counts(sets).where(F.col("freq") >= c), f"{work_dir(sets.sparkSession, 'items')}/frequent")
    result = singles.select(F.array("item").alias("items"), F.lit(1).alias("size"), "freq")
    if max_length is None or max_length >= 2:
        if c > 1:
            # Items of count >= c number at most (total item occurrences) / c.
            bound = occurrences // c
            pruned = _prune(sets, key_cols, singles, bound)
        else:
            pruned = sets.where(F.size("items") >= 2)
        if (max_length is None or max_length > SHORT) and stats["widest"] > max_width:
            multi = _by_projection(pruned, c, max_length)
        elif c > 1 and stats["widest"] <= max_width:
            multi = _by_pairs(pruned, c, max_length)
        else:
            multi = count_subsets(pruned, 2, max_length).where(F.col("freq") >= c)
        result = result.unionByName(multi)
    result = result.withColumn("support", F.col("freq").cast("double") / F.lit(float(n)))
    return result.select("items", F.col("size").cast("int"), F.col("freq").cast("bigint"), "support"), n


def subset_rows(sets: DataFrame, low: int, max_length: int | None, keep: list[str] | None = None) -> DataFrame:
    """One row per (basket, subset of size low..max_length) as ``itemset``.

    With ``max_length``, baskets may have any width: no longer subset is ever made.  Without it,
    all subsets of a basket are listed, so one of more than ``MASK_WIDTH`` items fails the job.
    """
    keep = keep or []
    if max_length is None:
        too_wide = F.concat(F.lit(f"all subsets wanted of a basket wider than {MASK_WIDTH} items: "), F.size("items").cast("string"))
        guarded = F.when(F.size("items") > MASK_WIDTH, F.raise_error(too_wide)).otherwise(F.col("items"))
        masks = sets.select(*keep, guarded.alias("items")).select(*keep, "items", F.explode(mask_sequence(F.size("items"))).alias("mask"))
        return masks.where(mask_in_range(F.col("mask"), low)).select(*keep, subset_by_mask(F.col("items"), F.col("mask")).alias("itemset"))
    if max_length <= SHORT:
        return _short_subsets(sets, low, max_length, keep)
    empty = F.array().cast("array<string>")
    subsets = F.aggregate("items", F.array(empty), lambda found, item: F.concat(found, F.transform(
        F.filter(found, lambda x: F.size(x) < max_length), lambda x: F.concat(x, F.array(item)))))
    return sets.select(*keep, F.explode(subsets).alias("itemset")).where(F.size("itemset") >= low)


def _extended(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Each row's ``itemset`` (whose last item is at 1-based place ``last``) with each later item of the basket."""
    later = F.expr("if(last < size(items), sequence(last + 1, size(items)), array())")
    return rows.select(*keep, "items", "itemset", F.explode(later).alias("last")).select(
        *keep, "items", F.concat("itemset", F.array(F.element_at("items", F.col("last")))).alias("itemset"), "last")


def _short_subsets(sets: DataFrame, low: int, max_length: int, keep: list[str]) -> DataFrame:
    empty = F.array().cast("array<string>")
    rows = sets.select(*keep, "items", empty.alias("itemset"), F.lit(0).alias("last"))
    levels = []
    for length in range(1, max_length + 1):
        rows = _extended(rows, keep)
        if length >= low:
            levels.append(rows.select(*keep, "itemset"))
    return reduce(DataFrame.unionByName, levels)


def _by_projection(sets: DataFrame, least: int, max_length: int | None) -> DataFrame:
    """Itemsets of two items and more that ``least`` baskets hold, grown item by item.

    Each row stands for ``n`` baskets that hold ``itemset`` and then the items of ``rest``.
    """
    spark = sets.sparkSession
    empty = F.array().cast("array<string>")
    rows = sets.groupBy(F.col("items").alias("rest")).agg(F.count(F.lit(1)).alias("n")).withColumn("itemset", empty)
    levels, length = [], 0
    while max_length is None or length < max_length:
        length += 1
        path = work_dir(spark, "projected-baskets")
        rows = write_table(rows, f"{path}/rows")
        longer = rows.select("itemset", F.explode("rest").alias("item"), "n").groupBy("itemset", "item").agg(F.sum("n").alias("freq"))
        longer = write_table(longer.where(F.col("freq") >= least), f"{path}/counts")
        if longer.isEmpty():
            break
        if length > 1:
            levels.append(longer.select(F.concat("itemset", F.array("item")).alias("items"), "freq", F.lit(length).alias("size")))
        if length > 1:  # the baskets hold frequent items only
            frequent = longer.groupBy("itemset").agg(F.collect_list("item").alias("frequent"))
            rows = rows.join(frequent, "itemset").select("itemset", F.array_intersect("rest", "frequent").alias("rest"), "n")
        rows = rows.select("itemset", "rest", "n", F.posexplode("rest").alias("at", "item")).where(F.col("at") < F.size("rest") - 1).select(
            F.concat("itemset", F.array("item")).alias("itemset"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n",
        ).groupBy("itemset", "rest").agg(F.sum("n").alias("n"))
    return reduce(DataFrame.unionByName, levels, spark.createDataFrame([], "items array<string>, freq bigint, size int"))


def count_subsets(sets: DataFrame, low: int, max_length: int | None) -> DataFrame:
    return _count(subset_rows(sets, low, max_length))


def _count(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("itemset").alias("items")).agg(F.count(F.lit(1)).alias("freq")).withColumn(
        "size", F.size("items")
    )


def itemset_baskets(baskets: DataFrame, itemsets: DataFrame, key_cols: list[str], size: int,
                    items_col: str = "items") -> DataFrame:
    """Long form: one row per (frequent itemset of ``size``, basket holding it)."""
    sets = basket_sets(baskets, key_cols, items_col)
    rows = subset_rows(sets.where(F.size("items") >= size), size, size, keep=key_cols)
    wanted = itemsets.where(F.col("size") == size).select(F.col("items").alias("itemset"))
    return rows.join(wanted, "itemset", "left_semi").select(F.col("itemset").alias("items"), *key_cols)


def one_smaller_subsets(items):
    """All subsets of ``items`` with one element removed (order kept)."""
    return F.transform(
        F.sequence(F.lit(0), F.size(items) - 1),
        lambda i: F.filter(items, lambda x, j: j != i),
    )


def maximal_itemsets(itemsets: DataFrame, min_size: int = 2) -> DataFrame:
    """Frequent itemsets (size >= min_size) with no frequent proper superset.

    By downward closure it is enough to look at supersets one item larger:
    every one-smaller subset of a frequent itemset is marked non-maximal.
    """
    children = (
        itemsets.where(F.col("size") >= 2)
        .select(F.explode(one_smaller_subsets(F.col("items"))).alias("items"))
        .distinct()
    )
    return itemsets.where(F.col("size") >= min_size).join(children, "items", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no superset of equal count.

    A superset with the same count as S is frequent too, and then so is some
    superset one item larger with that count, so only frequent one-larger
    supersets need checking.
    """
    children = (
        itemsets.where(F.col("size") >= 2)
        .select(F.explode(one_smaller_subsets(F.col("items"))).alias("items"), "freq")
        .distinct()
    )
    return itemsets.join(children, ["items", "freq"], "left_anti").select(*itemsets.columns)
