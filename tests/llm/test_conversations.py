"""Repair of conversations, compared with a search over all edits.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random

from postpulse.llm.conversations import cheapest_edits, repair_conversations, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def edits_by_search(symbols):
    """The least (cost, edits) over all ways, kept for each role of the last turn."""
    def with_inserts(ways):
        for _ in range(3):
            for role, (cost, edits) in list(ways.items()):
                after = FOLLOWS[role][-1]
                ways[after] = min(ways.get(after, (9**9, "")), (cost + 3, edits + "I"))
        return ways

    ways = {"": (0, "")}
    for role, fault in symbols:
        after = {}
        for last, (cost, edits) in with_inserts(ways).items():
            options = [(4, "D", last)]
            if fault != "x":
                mend = 3 * (fault == "t")
                options.append((3 + mend, "R", FOLLOWS[last][-1]))
                if role in FOLLOWS[last]:
                    options.append((mend, "K", role))
            for more, edit, to in options:
                after[to] = min(after.get(to, (9**9, "")), (cost + more, edits + edit))
        ways = after
    ways = with_inserts(ways)
    return min(ways[role] for role in ("", "a") if role in ways)


def runs(symbols):
    return [(s, len(list(g))) for s, g in itertools.groupby(symbols)]


def test_cheapest_edits():
    kinds = [role + fault for role in "sua " for fault in "-tx"]
    draw = random.Random(1)
    for n in range(3000):
        some = draw.sample(kinds, 1 + n % 5)
        symbols = [s for s in draw.choices(some, k=draw.randrange(7)) for _ in range(draw.choice((1, 1, 5)))]
        assert cheapest_edits(runs(symbols)) == edits_by_search(symbols), symbols


def test_long_runs():
    symbols = ["s-"] + ["u-"] * 3000 + ["ax"] * 1500 + ["a-"]
    assert cheapest_edits(runs(symbols)) == edits_by_search(symbols)


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "user", "Why?"),
    (1, 3, "assistant", "Because"), (1, 5, "assistant", " \n"),
    (2, None, "user", "One."), (2, 1, "user", "Two."), (2, 1, "user", "Two."),
    (None, 0, None, None), (3, 4, "assistant", "Only this."), (4, 0, "user", ""),
]


def test_repaired_rows(spark):
    rows = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string")
    rows = rows.selectExpr("*", "'x' AS id", "'y' AS report", "'z' AS audit")
    found = {r.conv_id: r for r in repair_conversations(rows).collect()}
    assert [tuple(found[i])[1:8] for i in (1, 2, 3, 4, None)] == [
        (1, 1, 1, 1, 2, 11, "KKDKD"), (0, 0, 1, 0, 2, 7, "KRD"), (0, 0, 0, 0, 0, 3, "IK"),
        (0, 1, 0, 0, 0, 4, "D"), (0, 1, 0, 0, 0, 4, "D")]
    lines = {}
    for r in sorted(repaired_turns(rows).collect(), key=lambda r: (r.conv_id, r.position)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be brief.", "user:Why?", "assistant:Because"],
                     2: ["user:One.", "assistant:Two."], 3: ["user:", "assistant:Only this."]}
    for conversation, row in found.items():
        text = "\n".join(lines.get(conversation, []))
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert repair_conversations(rows.limit(0)).count() == 0
