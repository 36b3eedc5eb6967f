"""The similarity join on sets that are all almost alike, with trees of many levels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postpulse.llm.signature_trees import candidate_pairs
from postpulse.llm.similarity_join import similar_documents, similar_texts


def test_no_pair_is_lost_on_the_way_down():
    draw = np.random.default_rng(2)
    n, words = 600, 4  # bitmaps of 256 bits; sets of 30 to 60 values, many with the same origin
    origins = [draw.choice(10**6, 60, replace=False) for _ in range(40)]
    sets = [set(o[:draw.integers(30, 61)].tolist()) | set(draw.choice(10**6, 3).tolist())
            for o in (origins[i] for i in draw.integers(0, 40, n))]
    bits = np.zeros((n, words * 64), dtype=np.uint8)
    for row, found in zip(bits, sets):
        row[[x % (words * 64) for x in found]] = 1
    bits = np.packbits(bits, axis=1).view(np.uint64)
    sizes, groups = np.array([len(s) for s in sets]), draw.integers(0, 300, n)
    tree = np.repeat([0, 1, 2], [400, 150, 50])
    roots = np.array([[0, 0], [0, 1], [2, 2]])
    found = {(int(a), int(b)) for x, y in candidate_pairs(tree, bits, sizes, groups, roots, 80)
             for a, b in zip(x, y)}
    assert len(found) == len({tuple(sorted(p)) for p in found})
    wanted = {(a, b) for a in range(n) for b in range(a + 1, n)
              if [tree[a], tree[b]] in roots.tolist() and groups[a] != groups[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert wanted and wanted <= found
    assert len(found) < n * n / 8


@pytest.mark.parametrize("members", [2_000_000, 20_000])
def test_sets_that_are_almost_alike(spark, members):
    # Made-up texts: each replaces 8 of the same 200 words, so that few pairs share 80 %.
    draw = random.Random(5)
    places = [draw.sample(range(200), 8) for _ in range(700)]
    texts = [" ".join(f"x{i}-{k}" if k in replaced else f"w{k}" for k in range(200))
             for i, replaced in enumerate(places)]
    common = np.ones((len(places), 200))
    for row, replaced in zip(common, places):
        row[replaced] = 0
    common = common[:, 1:] * common[:, :-1]
    shared = common @ common.T
    group = np.arange(len(places))
    for i, j in np.argwhere(np.triu(100 * shared >= 80 * (2 * 199 - shared), 1)):
        group[group == group[j]] = group[i]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = similar_texts(docs, shingle_words=2, percent=80, tree_members=members)
    assert found.select("group").distinct().count() == len(set(group.tolist())) < len(places)


def test_odd_rows(spark):
    rows = [(3, "a b c d e f", "x"), (2, "A B C D E F", "x"), (None, "a b c d e f", None), (1, None, "x"),
            (4, " \n", "x"), (5, "two words", "x"), (6, "two  words", "x"), (7, "two", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    docs = docs.selectExpr("*", "'y' AS id", "'z' AS size")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {3: (2, 2), 2: (2, 2), None: (2, 2), 1: (0, 1), 4: (0, 4), 5: (1, 5), 6: (1, 5),
                     7: (1, 7)}
    assert similar_documents(docs.limit(0)).count() == 0
