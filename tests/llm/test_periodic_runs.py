"""Runs of repeated words, compared with a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postpulse.llm.periodic_runs import (_runs_word_by_word, collapsed, find_periodic_runs,
                                         find_runs, word_numbers)


def runs_by_definition(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((a, k, q) for (a, k), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_every_run_is_found(least):
    draw = random.Random(7)
    for case in range(400):
        words = draw.choices(range(1 + case % 4), k=draw.randrange(90))
        if case % 3 == 0:  # a long period between other words
            part = draw.choices(range(50), k=draw.randrange(1, 40))
            words += (part * 4)[:draw.randrange(4 * len(part))] + draw.choices(range(3), k=5)
        numbers = np.array(words, dtype=np.int64)
        assert find_runs(numbers, least) == runs_by_definition(words, least), words


def test_texts_that_fool_the_hashes():
    # The Thue-Morse word gives equal sums for different strings.
    word = np.array([bin(i).count("1") % 2 for i in range(1 << 13)])
    assert find_runs(word) == _runs_word_by_word(word, 12)


def test_one_word_over_and_over():
    assert find_runs(np.zeros(300_000, dtype=np.int64)) == [(0, 300_000, 1)]


def test_collapsed_text_keeps_the_first_period():
    words = b"so it went a b c a b c a b c a b c a b on".split()
    runs = find_runs(word_numbers(words))
    assert runs == [(3, 14, 3)]
    assert collapsed(words, runs) == b"so it went a b c on"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (2, " \t\n", None), (3, "ah " * 20, "x"),
                                  (3, "ah " * 20, "x")], "doc_id bigint, text string, runs string")
    found = sorted(map(tuple, find_periodic_runs(docs).collect()), key=str)
    assert found == [(1, 0, [], ""), (2, 0, [], ""), (3, 20, [(0, 20, 1)], "ah"),
                     (3, 20, [(0, 20, 1)], "ah"), (None, 0, [], "")]
    assert find_periodic_runs(docs.limit(0)).count() == 0
