"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.  All but the last return rows with the
columns of ``documents``.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rulecraft.llm import jobs, labelled, mixing, near_duplicates, packing, quality, toxicity
from rulecraft.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model of the toxicity labels finds toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    texts, toxic = labelled.sample(docs, labels, "toxic", [1, 0], per_class=2000)
    return toxicity.drop_toxic(docs, toxicity.fit(texts, toxic))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves or hardly compress."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that good ones make up 95 % of the tokens; every one is used at least once.

    The corpus grows as far as that takes.
    """
    mixture = jobs.domain_classifier(spark, docs, data_dir)
    mixture.low = 1.0
    table = mixing.domain_table(docs, mixture)
    return mixing.repeat_documents(docs, mixing.fit_rates(table, mixture, {"good": 0.95, "poor": 0.04, "toxic": 0.01}, growth=None))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near-duplicates", drop_copies),
    ("domain mixture", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
