"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_takes_effect(spark, sf0001):
    raw = docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [raw.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), f"test-{name}")
        rows.append(docs.count())
        if name != "tokens":
            assert docs.columns == raw.columns
    assert rows == sorted(rows, reverse=True) and rows[-1] < rows[0]
    assert docs.where("not lossless").count() == 0
    assert docs.select("doc_id").distinct().count() == rows[-1]
