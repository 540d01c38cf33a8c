"""Small tables of documents that the tests make up, with the odd rows every operator must take."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = ["an", "re", "tho", "mi", "sel", "ka", "dor", "ing", "u", "ver"]
COLUMNS = "doc_id bigint, text string, lang string, score double, block int, start bigint"


def prose(seed: int, words: int) -> str:
    """Invented sentences of about ten words."""
    draw = random.Random(seed)
    out = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." if k % 10 == 9 else w for k, w in enumerate(out))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null ids and texts, empty and blank texts, ties, copies, repeated rows and one very long text."""
    return [
        (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (6, prose(6, 120)), (6, prose(6, 120)),
        (7, prose(6, 120)), (8, "x" * 5000), (9, prose(9, 20000)), (10, "Ünïcode 😀 日本 end!"), (None, prose(11, 60)), (12, "a\x00b <|endoftext|> c"),
    ]


@pytest.fixture(scope="session")
def table(spark):
    """Make a DataFrame of (doc_id, text) rows with extra columns whose names operators also use."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", 0.5, 3, 7) for i, t in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
