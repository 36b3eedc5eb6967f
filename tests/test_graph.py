"""Graph jobs against brute-force versions on small built graphs."""

from __future__ import annotations

import numpy as np

from postpulse.operators.graph import hashtag_components, shared_user_rank

# Made-up (user, hashtag) links: two components and an isolated hashtag.
LINKS = [("u1", "#b"), ("u1", "#c"), ("u2", "#c"), ("u2", "#d"), ("u3", "#a"),
         ("u3", "#e"), ("u4", "#z"), ("u5", "#b"), ("#b", "#y"), ("u6", "#y")]


def _brute_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, h in links:
        parent[find(("u", u))] = find(("h", h))
    groups = {}
    for u, h in links:
        groups.setdefault(find(("h", h)), set()).add(("h", h))
        groups.setdefault(find(("u", u)), set()).add(("u", u))
    out = {}
    for members in groups.values():
        tags = sorted(n for k, n in members if k == "h")
        users = [n for k, n in members if k == "u"]
        for t in tags:
            out[t] = (tags[0], len(tags), len(users))
    return out


def _brute_rank(links, d=0.85, iters=500):
    tags = sorted({h for _, h in links})
    idx = {t: i for i, t in enumerate(tags)}
    users = {}
    for u, h in set(links):
        users.setdefault(u, set()).add(h)
    n = len(tags)
    w = np.zeros((n, n))
    for hs in users.values():
        for g in hs:
            for h in hs:
                if g != h:
                    w[idx[g], idx[h]] += 1
    r = np.full(n, 1.0 / n)
    totals = w.sum(axis=1)
    for _ in range(iters):
        dangling = r[totals == 0].sum()
        flow = np.zeros(n)
        for g in range(n):
            if totals[g] > 0:
                flow += r[g] * w[g] / totals[g]
        r = (1 - d) / n + d * (flow + dangling / n)
    return {t: r[idx[t]] for t in tags}


def test_components_match_union_find(spark):
    links = spark.createDataFrame(LINKS, "user string, hashtag string")
    got = {r.hashtag: (r.component, r.component_hashtags, r.component_users)
           for r in hashtag_components(links).collect()}
    assert got == _brute_components(LINKS)


def test_rank_matches_power_iteration(spark):
    links = spark.createDataFrame(LINKS, "user string, hashtag string")
    got = {r.hashtag: r.rank for r in shared_user_rank(links).collect()}
    want = _brute_rank(LINKS)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for t, v in want.items():
        assert abs(got[t] - v) <= 1e-4 * v, t


def test_long_chain_is_one_component(spark):
    links = [(f"user{i:03}", f"#tag{i + j:03}") for i in range(300) for j in (0, 1)]
    found = hashtag_components(spark.createDataFrame(links, "user string, hashtag string"))
    assert {(r.component, r.component_hashtags, r.component_users)
            for r in found.collect()} == {("#tag000", 301, 300)}
