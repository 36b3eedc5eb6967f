"""Which lines count as boilerplate."""

from __future__ import annotations

import random

from postpulse.llm.line_templates import drop_recurring_lines


def test_shared_line_in_unrelated_documents(spark):
    # Made-up documents.  Whatever the hashes of the shared lines, each must be found.
    shared = [f"Shared notice {'abcdefghijklmnopqrst'[i]} of this made up site" for i in range(20)]
    rows = [(f"{line}\n\nOnly {chr(97 + i)}{chr(97 + k)} has this line here",)
            for i, line in enumerate(shared) for k in range(12)]
    kept = drop_recurring_lines(spark.createDataFrame(rows, "text string"), leading=6).collect()
    assert not [r.text for r in kept if "Shared" in r.text]


def _words(draw, n):
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(n))


def test_several_shared_lines_in_each_document(spark):
    # Made-up sites: 40 pages each, with 9 shared lines and 300 words of their own.
    draw, rows, shared = random.Random(3), [], set()
    for _ in range(20):
        lines = [_words(draw, 8) for _ in range(9)]
        shared.update(lines)
        for _ in range(40):
            own = [". ".join(_words(draw, 12) for _ in range(5)) for _ in range(5)]
            rows.append(("\n".join(lines[:4] + own + lines[4:]),))
    kept = drop_recurring_lines(spark.createDataFrame(rows, "text string")).collect()
    left = [line for r in kept for line in r.text.split("\n")]
    assert not shared.intersection(left)
    assert len(left) == 20 * 40 * 5


def test_copies_keep_their_lines(spark):
    # Made-up texts: 30 copies, of which every second has another word at one place.
    draw = random.Random(4)
    lines = [". ".join(_words(draw, 12) for _ in range(4)) for _ in range(10)]
    rows = []
    for i in range(30):
        text = "\n".join(lines)
        rows.append((text.replace(text.split()[40], f"changed{chr(97 + i)}") if i % 16 == 0 else text,))
    kept = drop_recurring_lines(spark.createDataFrame(rows, "text string")).collect()
    assert sorted(r.text for r in kept) == sorted(t for t, in rows)
