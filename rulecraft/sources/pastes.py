"""Text team pastes: cut bodies into blocks and blocks into member names.

A body is text whose carriage returns are removed and which is split into
lines at line feeds.  A block is a maximal run of non-empty lines, so any
number of empty lines separate blocks and the last block needs no empty line
after it.  The first line of a block is a header; the next lines are member
lines, and a member is the text before the first colon (the whole line when
there is none), not trimmed.

All of this is per-row string and array work (``split``, ``slice``,
``transform``), so parsing is a narrow map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEAM_WIDTH = 6


def body_blocks(body: Column) -> Column:
    """The blocks of a body as an array of strings (lines joined by LF)."""
    text = F.regexp_replace(body, "\r", "")
    # Strip empty lines at both ends, then split at runs of two or more LFs.
    text = F.regexp_replace(text, "^\n+|\n+\\z", "")
    return F.filter(F.split(text, "\n{2,}"), lambda b: b != "")


def block_lines(block: Column) -> Column:
    return F.split(block, "\n")


def member_name(line: Column) -> Column:
    return F.substring_index(line, ":", 1)


def paste_blocks(pastes: DataFrame) -> DataFrame:
    """One row per block: paste_id, block (1-based), lines (all lines of the block)."""
    return pastes.select(
        "paste_id", F.posexplode(body_blocks(F.col("body"))).alias("pos", "text")
    ).select(
        "paste_id",
        (F.col("pos") + 1).cast("int").alias("block"),
        block_lines(F.col("text")).alias("lines"),
    )


def parse_team_pastes(pastes: DataFrame, width: int = TEAM_WIDTH) -> DataFrame:
    """paste_id, block, items (member names in line order), members (lines taken)."""
    blocks = paste_blocks(pastes)
    member_lines = F.slice(F.col("lines"), 2, width)
    return blocks.select(
        "paste_id",
        "block",
        F.transform(member_lines, member_name).alias("items"),
        F.size(member_lines).cast("int").alias("members"),
    )


def paste_problems(pastes: DataFrame, width: int = TEAM_WIDTH) -> DataFrame:
    """Blocks that do not hold exactly ``width`` member lines, or whose first
    ``width`` member lines include one without a colon."""
    blocks = paste_blocks(pastes)
    all_members = F.size(F.col("lines")) - 1
    first = F.slice(F.col("lines"), 2, width)
    no_colon = F.size(F.filter(first, lambda x: ~x.contains(":")))
    out = blocks.select(
        "paste_id",
        "block",
        all_members.cast("int").alias("member_lines"),
        no_colon.cast("int").alias("no_colon"),
    )
    problem = (
        F.when(F.col("member_lines") < width, "short")
        .when(F.col("member_lines") > width, "long")
        .when(F.col("no_colon") > 0, "no_colon")
    )
    return out.withColumn("problem", problem).where(F.col("problem").isNotNull())


def read_paste_files(spark, path: str) -> DataFrame:
    """Pasted text files under ``path`` as (file_name, body): one row per file,
    read whole as UTF-8 text, ready for ``paste_blocks`` with ``file_name`` as
    the paste key."""
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("body"))
