"""Jobs over the ``documents`` and ``labels`` tables with the settings used in production.

Each takes ``(spark, data_dir)`` and returns one row per document (or per piece of
one), keyed by ``doc_id``.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecraft.llm import fingerprints, labelled, language_model, mixing, near_duplicates, packing, passages, quality, sharding, token_counts, token_files, toxicity
from rulecraft.session import work_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted to four fifths of the toxicity labels."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    texts, toxic = labelled.sample(docs, _labels(spark, data_dir).where(~held_out), "toxic", [1, 0], per_class=2000)
    scores = toxicity.score_documents(docs, toxicity.fit(texts, toxic))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )


def labelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted to two thirds of the quality labels."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = passages.fit(*passages.labelled_bags(docs, _labels(spark, data_dir).where(~held_out), "quality", per_class=1000))
    return passages.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "start", "stop", "weight"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    groups = near_duplicates.group_documents(_documents(spark, data_dir), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its words, its repetition and its compression ratios."""
    return quality.judge_documents(_documents(spark, data_dir))


def spliced_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and flag those that overflow a 4096-token context."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def permuted_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by one at most."""
    placed = sharding.shuffled_shards(_documents(spark, data_dir), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as packed shards, read them back and digest each document's."""
    path = work_dir(spark, "token-shards")
    token_files.write_token_shards(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), path)
    return token_files.read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, in order, into training sequences of 2048 tokens; one row per piece."""
    pieces = packing.pack(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and tell how alike they are."""
    return fingerprints.fingerprint_edits(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a byte model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = language_model.score_texts(_documents(spark, data_dir), learn=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes"
    )


DOMAINS = ["good", "poor", "toxic"]


def label_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents' domains: toxic, or else good or poor by their quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return _labels(spark, data_dir).select("doc_id", domain.alias("domain"))


def domain_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> mixing.Mixture:
    """A classifier of ``docs`` by domain, fitted to at most 1000 labelled documents of each.

    ``docs`` may be what is left of the ``documents`` table: the classifier learns from the whole
    table, and how common each domain is from the labels of ``docs``.
    """
    labels = label_domains(spark, data_dir)
    texts, domains = labelled.sample(_documents(spark, data_dir), labels, "domain", DOMAINS, per_class=1000)
    known = {row["domain"]: row["count"] for row in labels.join(docs, "doc_id", "left_semi").groupBy("domain").count().collect()}
    return mixing.Mixture(DOMAINS, mixing.fit_classifier(texts, domains, DOMAINS)).with_shares(
        [domains.count(name) for name in DOMAINS], [known.get(name, 0) for name in DOMAINS]
    )


def mixed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates at which to use each document for 90 % good, 8 % poor and 2 % toxic tokens."""
    docs = _documents(spark, data_dir)
    classifier = domain_classifier(spark, docs, data_dir)
    table = mixing.domain_table(docs, classifier)
    mixture = mixing.fit_rates(table, classifier, {"good": 0.90, "poor": 0.08, "toxic": 0.02})
    return table.withColumn("rate", mixing.rates_of(F.col("domains"), mixture)).select(
        "doc_id", "tokens", *(F.col("domains")[k].alias(f"p_{name}") for k, name in enumerate(DOMAINS)), "rate",
        mixing.copies(F.col("rate"), F.col("doc_id")).alias("copies"),
    )
