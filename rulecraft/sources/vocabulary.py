"""Move vocabulary: ``<id> <name>`` lines in, ``tag_id, tag`` rows out, and back.

Reading splits each line at its first space; only a trailing carriage return
is removed from the name, so spaces, hyphens, apostrophes and trailing
numbers survive.  When a name appears on several lines the line with the
greatest ``line_no`` gives its id.  A line with no space, or an id that is not
an integer, fails the job.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecraft.operators.ranking import global_position

# Vocabularies up to this many rows are broadcast when joined to members.
BROADCAST_VOCABULARY_ROWS = 1_000_000
# Vocabularies up to this many bytes of names can be part of a plan.
LOOKUP_BYTES = 16 << 20


def parse_vocabulary(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Rows of (line_no, line) to one (tag_id, tag) row per distinct name."""
    line = F.col(line_col)
    checked = F.when(
        F.instr(line, " ") == 0,
        F.raise_error(F.concat(F.lit("vocabulary line without a space: "), line)),
    ).otherwise(line)
    head = F.substring_index(checked, " ", 1)
    tag_id = F.when(
        ~head.rlike("^-?[0-9]+$"),
        F.raise_error(F.concat(F.lit("vocabulary id is not an integer: "), head)),
    ).otherwise(head).cast("bigint")
    name = F.regexp_replace(F.expr(f"substr({line_col}, instr({line_col}, ' ') + 1)"), "\r\\z", "")
    parsed = lines.select(F.col(order_col).alias("order"), tag_id.alias("tag_id"), name.alias("tag"))
    return parsed.groupBy("tag").agg(F.max_by("tag_id", "order").alias("tag_id")).select("tag_id", "tag")


def number_tags(tags: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Distinct non-null tags numbered 0.. in binary (code point) order."""
    distinct = tags.select(F.col(tag_col).alias("tag")).where(F.col("tag").isNotNull()).distinct()
    numbered = global_position(distinct, [F.col("tag").asc()], "pos")
    return numbered.select((F.col("pos") - 1).cast("bigint").alias("tag_id"), "tag")


def vocabulary_lines(vocab: DataFrame) -> DataFrame:
    return vocab.select("tag_id", F.concat_ws(" ", F.col("tag_id").cast("string"), F.col("tag")).alias("line"))


def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """Write one ``id name`` line per tag, files and lines in id order."""
    spark = vocab.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    (vocabulary_lines(vocab).repartitionByRange(parts, "tag_id").sortWithinPartitions("tag_id")
     .select("line").write.mode("errorifexists").text(path))


def read_vocabulary_text(spark, path: str) -> DataFrame:
    """Read ``id name`` text files back; the file order and line order give line_no."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    return parse_vocabulary(raw.select(F.struct("file", "row").alias("line_no"), "line"))


def vocabulary_for_join(vocab: DataFrame) -> DataFrame:
    """Broadcast the vocabulary when its checked size allows, else join normally."""
    if vocab.count() <= BROADCAST_VOCABULARY_ROWS:
        return F.broadcast(vocab)
    return vocab


def tag_lookup(vocab: DataFrame) -> Callable[[Column], Column]:
    """A function from tags to their ids, null for unknown ones, for use inside arrays.

    The vocabulary becomes one constant, cut into small maps by the tags' checksums.  A names
    list of over ``LOOKUP_BYTES`` is refused: that is no vocabulary any more.
    """
    size = vocab.agg(F.sum(F.octet_length("tag") + 16)).first()[0] or 0
    if size > LOOKUP_BYTES:
        raise ValueError(f"a vocabulary of {size} bytes is too large to look tags up within arrays")
    tags = vocab.select("tag", "tag_id").collect()
    parts: list[dict[str, int]] = [{} for _ in range(len(tags) // 4 + 1)]
    for row in tags:
        parts[zlib.crc32(row["tag"].encode()) % len(parts)][row["tag"]] = row["tag_id"]
    maps = F.from_json(F.lit(json.dumps(parts)), "array<map<string,bigint>>")
    return lambda tag: F.get(maps, (F.crc32(tag) % len(parts)).cast("int"))[tag]


def id_lookup(vocab: DataFrame) -> Callable[[Column], Column]:
    """The way back from ``tag_lookup`` for a vocabulary numbered 0.. without gaps."""
    tags = [row["tag"] for row in vocab.select("tag_id", "tag").orderBy("tag_id").collect()]
    names = F.from_json(F.lit(json.dumps(tags)), "array<string>")
    return lambda tag_id: F.get(names, tag_id)
