"""Repeated passages of near copies: the space they take, and groups that no single task compares."""

from __future__ import annotations

import random

from postpulse.llm import repeated_passages


def test_near_copies_take_few_rows(spark, monkeypatch):
    # Made-up texts: copies of one text, each with a word of its own after every 60 words.
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=7)) for _ in range(600)]
    texts = [(i, " ".join(f"{w} own{i}x{n}" if n % 60 == i else w for n, w in enumerate(words)))
             for i in range(30)]
    documents, rows, stored = spark.createDataFrame(texts, "doc_id long, text string"), [], repeated_passages.stored

    def counted(df):
        table = stored(df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(repeated_passages, "stored", counted)
    found = sorted(map(tuple, repeated_passages.remove_repeats(documents).collect()))
    assert sum(rows) < sum(len(text) for _, text in texts) / 20
    assert any(removed for _, _, removed, _, _ in found)
    across_tasks = repeated_passages.remove_repeats(documents, group_size=1)
    assert sorted(map(tuple, across_tasks.collect())) == found
