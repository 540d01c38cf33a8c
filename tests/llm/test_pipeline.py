"""The corpus pipeline on a small table that the test makes up."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import odd_texts, prose


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch_dir):
    # Made up for the test: the insult "blurgh" marks toxic documents.
    rows = [(100 + k, prose(k, 150) + (" Kato blurgh you." if k % 5 == 0 else "")) for k in range(150)]
    rows += [(1000, prose(1, 150)), (1001, "again and " * 100)] + [r for r in odd_texts() if r[0] is not None]
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(100 + k, 1, int(k % 5 == 0)) for k in range(150)],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns, kept = docs.columns, []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{k}")
        docs = spark.read.parquet(f"{scratch_dir}/{k}")
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert k == 4 or docs.columns == columns
    clean = {100 + k for k in range(150) if k % 5}
    toxic = {100 + k for k in range(150) if k % 5 == 0}
    assert clean <= kept[0] and not toxic & kept[0]
    assert clean <= kept[1] and 1001 not in kept[1]
    assert clean <= kept[2] and 1000 not in kept[2]
    assert kept[4] == kept[3] == kept[2]
