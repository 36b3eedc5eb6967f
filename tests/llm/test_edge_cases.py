"""Empty tables, nulls, repeated rows and clashing column names."""

from __future__ import annotations

import os

import pytest

from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.line_templates import drop_recurring_lines
from postpulse.llm.near_duplicates import keep_one_of_each
from postpulse.llm.packing import pack_documents
from postpulse.llm.quality_rules import keep_good_documents

SCHEMA = "doc_id bigint, text string, row string, id string, text_key string, places string"
GOOD = "The quick brown fox jumps over the lazy dog while seven small birds watch from a tree."
ROWS = [(1, GOOD, "r", "i", "k", "p"), (1, GOOD, "r", "i", "k", "p"), (2, GOOD, None, "i", "k", "p"),
        (None, None, None, None, None, None), (3, "", "r", "i", "k", "p"), (4, "two words", "", "", "", "")]


@pytest.mark.parametrize("stage, kept", [
    (keep_good_documents, [1, 1, 2]),
    (drop_recurring_lines, [None, 1, 1, 2, 3, 4]),
    (keep_one_of_each, [None, 1, 3, 4]),
    (lambda docs: drop_contaminated(docs, docs.where("doc_id = 4").selectExpr("1 AS item_id", "text")),
     [None, 1, 1, 2, 3]),
])
def test_stages_keep_columns(spark, stage, kept):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = stage(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id for r in found.collect()), key=lambda x: x or 0) == kept
    assert stage(docs.limit(0)).count() == 0


def test_packing_null_and_empty_texts(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    pieces = pack_documents(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert sorted(p.doc_tokens for p in pieces)[:2] == [1, 1]  # the end mark alone
    assert len(pieces) == len(ROWS)
    assert pack_documents(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0
