"""Column expressions over item arrays: sets, bitmask subsets, pick lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_set(items: Column) -> Column:
    """Sorted (binary order), distinct, null-free array; a null array becomes empty."""
    return F.coalesce(
        F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull()))),
        F.array().cast("array<string>"),
    )


# Widest item array whose subsets are enumerated by bitmask.
MASK_WIDTH = 24


def mask_sequence(size: Column, *, proper: bool = False) -> Column:
    """Masks 1 .. 2^size - 1 (2^size - 2 when ``proper``) as an array to explode;
    empty when there is none.  Explode it, then keep rows with ``mask_in_range``
    (a plain filter in generated code)."""
    top = F.pow(F.lit(2.0), size).cast("bigint") - F.lit(2 if proper else 1)
    # sequence(1, 0) is [1, 0], so sizes that give no mask must be guarded.
    return F.when(top >= 1, F.sequence(F.lit(1).cast("bigint"), top)).otherwise(F.array().cast("array<bigint>"))


def mask_in_range(mask: Column, low: int, high: Column | int | None = None) -> Column:
    """Whether the mask selects between ``low`` and ``high`` items."""
    bits = F.bit_count(mask)
    cond = bits >= low
    if high is not None:
        cond = cond & (bits <= (F.lit(high) if isinstance(high, int) else high))
    return cond


def subset_by_mask(items: Column, mask: Column) -> Column:
    """Elements of ``items`` whose position bit is set in ``mask`` (order kept)."""
    return F.filter(items, lambda x, i: F.bit_get(mask, i) == 1)


def complement_by_mask(items: Column, mask: Column) -> Column:
    """Elements of ``items`` whose position bit is clear in ``mask`` (order kept)."""
    return F.filter(items, lambda x, i: F.bit_get(mask, i) == 0)


def split_picks(text: Column, *, distinct: bool = True) -> Column:
    """Comma-separated picks to an array: parts trimmed of spaces, empty parts
    dropped, later repeats dropped (first kept) when ``distinct``; null gives []."""
    parts = F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")
    if distinct:
        parts = F.array_distinct(parts)
    return F.coalesce(parts, F.array().cast("array<string>"))
