"""The whole pipeline on the small tables: what each stage keeps, and that its decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from stopwise.llm import jobs


def test_stages(spark, small_dir):
    docs = jobs.table(spark, small_dir, "documents")
    seen, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
        seen[name] = docs.toPandas()
        assert name == "tokens" or docs.columns == columns
    assert 0 < len(seen["near_duplicates"]) < len(seen["quality"]) < 200 == jobs.table(spark, small_dir, "documents").count()
    assert set(seen["secrets"].doc_id) == set(seen["near_duplicates"].doc_id)
    assert not seen["secrets"].text.str.contains("AKIA[A-Z0-9]{16}").any()
    assert seen["tokens"].text.sort_values().tolist() == seen["mix"].text.sort_values().tolist()
