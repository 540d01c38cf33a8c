"""Exact token counts of texts of any length, by splicing overlapping chunks.

A very long text is cut into chunks that overlap, and each chunk is encoded by
itself.  Two neighbours are joined at a boundary in their overlap that is proven
to be stable: between two characters that stand side by side in no vocabulary
entry.  Merges can never cross such a place, so the tokens on either side do not
depend on what lies beyond it, and both encodings have a boundary there.  Where an
overlap holds no such place, the text is encoded again with a wider overlap, in the
end as a whole.

Defined cases: null and empty texts have no tokens; every row of the input gives
one row, repeated ids included.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from rulecraft.session import work_dir

SPACE = "▁"  # how the vocabulary spells a space


@lru_cache(maxsize=2)
def load(model_file: str) -> tuple[sentencepiece.SentencePieceProcessor, frozenset[str]]:
    """The tokenizer and every pair of neighbouring characters in its vocabulary."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(processor.serialized_model_proto())
    norm = spec.normalizer_spec
    if norm.precompiled_charsmap or norm.remove_extra_whitespaces:
        raise ValueError("chunks need a model that leaves characters as they are")
    pieces = [p.piece for p in spec.pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
    return processor, frozenset(p[i : i + 2] for p in pieces for i in range(len(p) - 1))


def stable_boundary(text: str, start: int, stop: int, pairs: frozenset[str]) -> int | None:
    """The first place in start..stop-1 that no token can span, or None."""
    spelled = text[start - 1 : stop].replace(" ", SPACE)
    return next((start + i for i in range(len(spelled) - 1) if spelled[i : i + 2] not in pairs), None)


def chunk_tokens(chunk: str, left: int, right: int, overlap: int, model_file: str) -> tuple[int | None, int, int]:
    """Tokens of one chunk between its splice points, and the two points.

    ``left`` and ``right`` say how many characters at either end are shared with a
    neighbour (0 at the ends of the text).  The count is None if one of the shared
    parts has no stable boundary that the encoding confirms.
    """
    processor, pairs = load(model_file)
    begin = stable_boundary(chunk, 1, left, pairs) if left else 0
    end = stable_boundary(chunk, len(chunk) - right + 1, len(chunk), pairs) if right else len(chunk)
    if begin is None or end is None:
        return None, 0, 0
    starts = [begins for begins, _ in processor.encode(chunk, return_type="offset_mapping")["offsets"]]

    def at(place: int) -> int | None:
        """The number of tokens before ``place``, or None if a token spans it."""
        n = bisect_left(starts, place)
        return n if n == len(starts) or starts[n] == place else None

    first, last = at(begin) if left else 0, at(end) if right else len(starts)
    if first is None or last is None:
        return None, 0, 0
    return last - first, begin, end


def count_tokens(docs: DataFrame, model_file: str, chunk_chars: int = 32_768, overlap: int = 256) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    Texts of up to ``chunk_chars`` characters are encoded where they are; longer ones
    are spread over the cluster as chunks.
    """
    spark = docs.sparkSession

    @F.arrow_udf("bigint")
    def whole(texts: pa.Array) -> pa.Array:
        processor, _ = load(model_file)
        return pa.array([len(processor.encode(x.as_py())) if x.is_valid else 0 for x in texts], pa.int64())

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("bigint").alias("n_bytes")
    short = rows.where(F.char_length("text") <= chunk_chars).select("doc_id", size, whole("text").alias("n_tokens"))

    # Written down, as each pass over the long texts needs the same row numbers.
    long_path = work_dir(spark, "long-texts")
    rows.where(F.char_length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id()).write.parquet(long_path)
    rest = spark.read.parquet(long_path)
    done = short
    while not rest.isEmpty():
        path = work_dir(spark, "spliced-counts")
        _spliced(rest, model_file, chunk_chars, overlap).write.parquet(path)
        counted = spark.read.parquet(path)
        done = done.unionByName(counted.where("n_tokens is not null").select("doc_id", "n_bytes", "n_tokens"))
        rest = rest.join(counted.where("n_tokens is null").select("row"), "row", "left_semi")
        overlap *= 8
        chunk_chars = max(chunk_chars, 4 * overlap)
    return done


def _spliced(rows: DataFrame, model_file: str, step: int, overlap: int) -> DataFrame:
    """One row per text: its tokens, or null where an overlap has to be wider."""

    @F.arrow_udf("tokens bigint, begin bigint, end bigint")
    def encode(chunks: pa.Array, lefts: pa.Array, rights: pa.Array) -> pa.Array:
        found = [chunk_tokens(c.as_py(), left.as_py(), right.as_py(), overlap, model_file)
                 for c, left, right in zip(chunks, lefts, rights)]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 3,
                                          ["tokens", "begin", "end"])

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        # Chunk k holds the characters from k * step to (k + 1) * step + overlap.
        return pa.array([[t[i : i + step + overlap] for i in range(0, max(len(t) - overlap, 1), step)]
                         for t in texts.to_pylist()], pa.list_(pa.string()))

    chunks = (
        rows.withColumns({"n_bytes": F.octet_length("text").cast("bigint"), "n_chars": F.char_length("text"), "chunks": cut("text")})
        .select("row", "doc_id", "n_bytes", "n_chars", F.size("chunks").alias("n"), F.posexplode("chunks").alias("k", "chunk"))
        .withColumn("left", F.when(F.col("k") > 0, overlap).otherwise(0))
        .withColumn("right", F.when(F.col("k") < F.col("n") - 1, overlap).otherwise(0))
        .repartition("row", "k")
    )
    parts = chunks.withColumn("part", encode("chunk", "left", "right"))
    # Neighbours agree on every splice point if the parts cover the text exactly.
    return parts.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_bytes").alias("n_bytes"),
        F.when(
            (F.count("part.tokens") == F.count(F.lit(1)))
            & (F.sum(F.col("part.end") - F.col("part.begin")) == F.first("n_chars")),
            F.sum("part.tokens"),
        ).alias("n_tokens"),
    )
