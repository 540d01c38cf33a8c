"""Quality rules: word counts, repetition and bands of compression ratios.

Text that repeats itself compresses far better than prose, and encoded or random
text hardly at all.  Both are judged by the ratio of plain to zstandard size, of
the whole text and of fixed chunks of it.  As a short text has little to repeat,
the limits depend on the length of what is compressed.

Defined cases: a null text counts as an empty one; an empty text has no words and
fails the base rule; rows are judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"

VERDICT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double, reason string"
)


@dataclass(frozen=True)
class Bands:
    """Lowest and highest ratio allowed, by the number of bytes compressed.

    ``limits`` holds (bytes from, lowest ratio, highest ratio), ascending.  Below the
    first entry anything passes: there the compressor's own header decides.
    ``chunk_bytes`` is the size of the fixed chunks, and a text fails when more than
    ``max_bad_share`` of its bytes lie in chunks outside their limits.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (128, 0.95, 2.6),
        (256, 1.10, 2.8),
        (512, 1.20, 3.2),
        (1024, 1.30, 3.6),
        (4096, 1.40, 4.2),
        (16384, 1.45, 5.0),
        (65536, 1.50, 6.0),
    )
    chunk_bytes: int = 4096
    max_bad_share: float = 0.3
    level: int = 3

    def judge(self, size: int, ratio: float) -> str | None:
        """Why a text of this size and ratio is out of its band, or None."""
        for start, low, high in reversed(self.limits):
            if size >= start:
                return "incompressible" if ratio < low else "repetitive" if ratio > high else None
        return None


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in ``words``."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # three numbers no longer fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(windows)] |= twice
    return int(covered.sum())


def judge_text(data: bytes, bands: Bands, compressor: zstandard.ZstdCompressor) -> tuple:
    """The fields of ``VERDICT`` for one UTF-8 text."""
    words = data.split()
    in_words = b"".join(words)
    # Code points are the bytes that do not continue one.
    word_chars = len(in_words) - int(np.count_nonzero((np.frombuffer(in_words, np.uint8) & 0xC0) == 0x80))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_window_words(words)
    base_failed = len(words) < 50 or 100 * repeated > 50 * len(words)

    ratio = len(data) / len(compressor.compress(data)) if data else 0.0
    reason = bands.judge(len(data), ratio)
    bad = 0
    if len(data) > bands.chunk_bytes:
        for at in range(0, len(data), bands.chunk_bytes):
            chunk = data[at : at + bands.chunk_bytes]
            if bands.judge(len(chunk), len(chunk) / len(compressor.compress(chunk))):
                bad += len(chunk)
    elif reason:
        bad = len(data)
    share = bad / len(data) if data else 0.0
    if reason is None and share > bands.max_bad_share:
        reason = "bad chunks"
    if base_failed:
        reason = "too few words" if len(words) < 50 else "repeated windows"
    return (len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeated,
            base_failed, reason is None, ratio, share, reason)


def verdict(text: Column, bands: Bands = Bands()) -> Column:
    """A struct column (see ``VERDICT``) that judges each whole text."""

    @F.arrow_udf(VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        rows = [judge_text(x.as_buffer().to_pybytes() if x.is_valid else b"", bands, compressor)
                for x in texts.cast(pa.binary())]
        columns = list(zip(*rows)) if rows else [[]] * 10
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2 + [pa.string()]
        names = [part.split()[0] for part in VERDICT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return judge(text)


def judge_documents(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """``doc_id`` with the verdict's fields, one row per row of ``docs``."""
    return docs.select("doc_id", verdict(F.col("text"), bands).alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns as they were."""
    return docs.where(verdict(F.col("text"), bands)["kept"])
