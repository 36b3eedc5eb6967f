"""The secret scan on long texts and its entropy windows.  All secrets here are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.llm.secrets import find_secrets, window_entropy

RANDOM_KEY = "q8Zt5LmXw2RvB7nKc4Jd"


def _spans(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [[(s.kind, s.start, s.end) for s in row.spans]
            for row in find_secrets(rows).orderBy("doc_id").collect()]


def test_entropy_equals_plain_version(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcXYZ019é", k=n)) for n in (0, 1, 19, 20, 21, 60, 400)] + ["a" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = rows.select("i", window_entropy(F.col("text")).alias("bits")).orderBy("i").collect()
    for text, row in zip(texts, found):
        best = max((sum(-n / 20 * math.log2(n / 20) for n in Counter(text[i:i + 20]).values())
                    for i in range(len(text) - 19)), default=0)
        assert row.bits == pytest.approx(best, abs=1e-9)


def test_random_strings_beside_known_forms(spark):
    found = _spans(
        spark, f"é {RANDOM_KEY}.", f"token: {RANDOM_KEY}", f"{RANDOM_KEY}_token = short1",
        f"token: abc {RANDOM_KEY}", f"\0{RANDOM_KEY}\0", "a-plain-name-of-many-words", "", None)
    assert found == [
        [("entropy", 2, 22)], [("assign", 0, 27)], [("assign", 21, 35)],
        [("entropy", 11, 31)],  # three characters are no secret, so the string stands alone
        [("entropy", 1, 21)], [], [], []]


def test_many_matches_in_one_text(spark):
    draw = random.Random(6)
    values = ["%032x" % draw.getrandbits(128) for _ in range(50_000)]
    hexes, assigned = _spans(spark, " ".join(values), "\n".join(f"token={v}" for v in values))
    assert hexes == [("hex", 33 * i, 33 * i + 32) for i in range(len(values))]
    assert assigned[::2] == [("assign", 39 * i, 39 * i + 38) for i in range(len(values))]
    assert assigned[1::2] == [("hex", 39 * i + 6, 39 * i + 38) for i in range(len(values))]
