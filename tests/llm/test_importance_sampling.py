"""Resampling on documents that took no part in training the target model."""

from __future__ import annotations

import os

import pytest

from postpulse.llm.importance_sampling import resample

INSULTS = "trash|clown|idiot|scum|worthless|moron|pathetic|loser|disgusting|stupid"


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_documents(spark, data_root, size):
    documents, labels = [spark.read.parquet(os.path.join(data_root, size, f"{name}.parquet"))
                         for name in ("documents", "labels")]
    good = labels.where("quality = 1 AND toxic = 0")
    sample = resample(documents, good.where("doc_id % 2 = 0")).select("doc_id").distinct()
    kept = {r.doc_id for r in sample.collect()}
    held_out = {r.doc_id for r in good.where("doc_id % 2 = 1").collect()}
    toxic = {r.doc_id for r in documents.join(labels.where("toxic = 1"), "doc_id")
             .where(f"lower(text) RLIKE '{INSULTS}'").collect()}
    assert len(held_out & kept) > 0.9 * len(held_out)
    assert len(toxic & kept) < 0.25 * len(toxic)
