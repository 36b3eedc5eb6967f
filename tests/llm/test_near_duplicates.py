"""Near duplicates that are hard to find among many texts that are almost as alike."""

from __future__ import annotations

import random

import numpy as np

from postpulse.llm.near_duplicates import BANDS, ROWS, _donors, band_keys, near_duplicate_texts


def test_small_sets_share_a_bucket():
    draw, donors, apart = np.random.default_rng(3), _donors(BANDS * ROWS), 0
    for _ in range(5000):
        five = np.sort(draw.integers(0, 2**64, 5, dtype=np.uint64))
        four = np.delete(five, draw.integers(5))
        apart += not (band_keys(five, BANDS, ROWS, donors) == band_keys(four, BANDS, ROWS, donors)).any()
    assert apart <= 5, apart


def test_pairs_within_large_buckets(spark):
    # Made-up texts: each replaces 8 of the same 200 words.  Few replace so many of the same places
    # that they share 80 %, and these have nothing in common that the others lack.
    draw = random.Random(5)
    places = [draw.sample(range(200), 8) for _ in range(1000)]
    texts = [" ".join(f"x{i}-{k}" if k in replaced else f"w{k}" for k in range(200))
             for i, replaced in enumerate(places)]
    common = np.ones((len(places), 200))
    for row, replaced in zip(common, places):
        row[replaced] = 0
    common = common[:, 1:] * common[:, :-1]  # pairs of words that all texts began with
    shared = common @ common.T
    group = np.arange(len(places))
    for i, j in np.argwhere(np.triu(100 * shared >= 80 * (2 * 199 - shared), 1)):
        group[group == group[j]] = group[i]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = near_duplicate_texts(docs, shingle_words=2, percent=80)
    assert found.select("group").distinct().count() == len(set(group.tolist())) < len(places)
