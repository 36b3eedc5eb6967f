"""Repair of conversations at the least cost: faulty turns go, missing ones come in.

A repaired conversation has an optional system turn and then pairs of a user's and an assistant's
turn.  What an edit costs depends only on the role and fault of its turn and on the role before
it, so each kind of turn is one small table: the least cost of getting from one role to another
over such a turn (a min-plus transition).  Equal turns in a row are one run, which is passed by
binary powers of its table, kept for all conversations.  Going back from the end gives the least
cost that is still to come before each run; going forward again, the edits are chosen one by one.

Turns are judged without their texts, as one symbol each.  The texts are read a second time, in
the same order, to apply the edits.  No step holds the texts of a whole conversation, so that a
very long one only takes longer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import utf8

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: What an edit of a turn costs.  Keeping a truncated turn, in either role, costs MEND more.
DELETE, INSERT, KEEP, REROLE, MEND = 4, 3, 0, 3, 3
NEVER = 1 << 60

#: States: the role of the last turn.  A conversation may end at its start or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (0, NEVER, NEVER, 0)
#: The only role that may be written after each.
NEXT = (USER, USER, ASSISTANT, USER)
OF_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: Edits are chosen for so many equal turns at a time.
PIECE = 1024

Costs = tuple[int, ...]
Table = tuple[Costs, ...]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn after a role: edit, its cost and the role it leads to.

    A symbol is the role's initial and the turn's fault: ``-`` none, ``t`` truncated, ``x`` one
    that has to go.  Edits come in the order of their letters.
    """
    role, fault = OF_INITIAL.get(symbol[0]), symbol[1]
    yield "D", DELETE, state
    if fault != "x":
        mend = MEND if fault == "t" else 0
        if role == NEXT[state] or (role == SYSTEM and state == START):
            yield "K", KEEP + mend, role
        yield "R", REROLE + mend, NEXT[state]


def _with_inserts(costs: Costs) -> Costs:
    """The least cost to come after each role, if turns may be inserted first."""
    costs = list(costs)
    for _ in range(3):  # no cheapest way inserts more than a user and an assistant
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def _power(symbol: str, doublings: int) -> Table:
    """Least costs between roles over 2**doublings turns of a kind, inserts before each included."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return tuple(tuple(min(a + half[k][j] for k, a in enumerate(row)) for j in range(4))
                     for row in half)
    over = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _edits(symbol, state):
            over[state][after] = min(over[state][after], cost)
    return tuple(zip(*(_with_inserts(column) for column in zip(*over))))


def _passed(symbol: str, length: int, after: Costs) -> Costs:
    """The least costs to come before a run of equal turns, given those behind it."""
    doublings = 0
    while length:
        if length & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, doublings))
        length, doublings = length >> 1, doublings + 1
    return after


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of a repair, and its edits; of several, the first in ASCII order.

    ``runs`` are pairs of a symbol (see ``_edits``) and the number of such turns in a row.
    Edits: D delete, I insert, K keep, R give another role.
    """
    runs = [(symbol, min(PIECE, length - done)) for symbol, length in runs
            for done in range(0, length, PIECE)]
    behind = [_with_inserts(ENDS)]
    for symbol, length in reversed(runs):
        behind.append(_passed(symbol, length, behind[-1]))
    total, state, audit = behind.pop()[START], START, []
    for symbol, length in runs:
        to_come = [behind.pop()]
        for _ in range(length - 1):
            to_come.append(_passed(symbol, 1, to_come[-1]))
        while to_come:
            after = to_come.pop()
            here = _passed(symbol, 1, after)
            letter = ""
            while letter in ("", "I"):
                options = [(edit, role) for edit, cost, role in _edits(symbol, state)
                           if cost + after[role] == here[state]]
                if INSERT + here[NEXT[state]] == here[state]:
                    options.append(("I", NEXT[state]))
                letter, state = min(options)
                audit.append(letter)
    while ENDS[state]:
        audit.append("I")
        state = NEXT[state]
    return total, "".join(audit)


#: What is known of a conversation before its texts are read again.
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Judge:
    """Collects the turns of one conversation, in order, as runs of symbols."""

    def __init__(self):
        self.runs: list[list] = []
        self.faults = {"b": 0, "d": 0, "t": 0, "-": 0}
        self.illegal, self.before, self.initial = 0, None, None
        self.turns, self.first, self.last = 0, None, None

    def add(self, turn, role: str, digest: bytes, fault: str, later: bool) -> None:
        if fault != "b" and (later or self.before == (turn, role, digest)):
            fault = "d"
        self.faults[fault] += 1
        symbol = (role[:1] or " ") + ("x" if fault in "bd" else fault)
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1][1] += 1
        else:
            self.runs.append([symbol, 1])
        if self.before:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn
        self.before, self.initial = (turn, role, digest), role[:1]

    def report(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        cost, audit = cheapest_edits([tuple(run) for run in self.runs])
        return (gaps, self.faults["b"], self.faults["d"], self.faults["t"], self.illegal, cost, audit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000
                ) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)],
                                             schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)],
                                         schema=schema)


def _mapped(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]],
            columns: str) -> DataFrame:
    """Apply a function from rows to rows to each partition."""
    empty = rows.sparkSession.createDataFrame([], columns).toArrow().schema
    return rows.mapInArrow(lambda batches: _in_batches(function(_rows(batches)), empty), columns)


def _judged(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, judge = None, None
    for conversation, *turn in rows:
        if judge is None or conversation != current:
            if judge:
                yield (current, *judge.report())
            current, judge = conversation, _Judge()
        judge.add(*turn)
    if judge:
        yield (current, *judge.report())


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edited turns (id, role, text) of each conversation, after a row with its report.

    Each conversation begins with the row of its report, which holds the edits.
    """
    audit, place, initial = "", 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal place, initial
        while audit[place:place + 1] == "I":
            role = "assistant" if initial == "u" else "user"
            place, initial = place + 1, role[0]
            yield None, role, ""

    for report, role, text in rows:
        if report is not None:
            yield from inserted()
            audit, place, initial = report["audit"], 0, ""
            yield report, None, None
            continue
        yield from inserted()
        edit, place = audit[place], place + 1
        if edit == "R":
            role = "assistant" if initial == "u" else "user"
        if edit != "D":
            initial = role[:1]
            yield None, role, text
    yield from inserted()


def _hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each report with the SHA-256 of the repaired conversation, a line ``role:text`` per turn."""
    report, digest, between = None, None, b""
    for head, role, text in _edited(rows):
        if head is None:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
            continue
        if report:
            yield (*report.values(), digest.hexdigest())
        report, digest, between = head, hashlib.sha256(), b""
    if report:
        yield (*report.values(), digest.hexdigest())


def _numbered(rows: Iterator[tuple]) -> Iterator[tuple]:
    conversation, position = None, 0
    for head, role, text in _edited(rows):
        if head is None:
            yield conversation, position, role, text
            position += 1
        else:
            conversation, position = head["id"], 0


def _turns(conversations: DataFrame, id_column: str) -> DataFrame:
    return conversations.select(
        F.col(id_column).alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.unhex(F.md5(utf8("text"))).alias("digest"))


def _fault(text: str) -> Column:
    said = F.rtrim(text, F.lit(WHITE_SPACE))
    return (F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(*".!?"), "-").otherwise("t"))


def _with_reports(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with its report: report, role, text."""
    id_type = turns.schema["id"].dataType.simpleString()
    narrow = turns.select("id", "turn", "role", "digest", _fault("text").alias("fault"))
    first = (narrow.groupBy("id", "role", "digest")
             .agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
             .select(F.col("id").alias("id_"), F.col("role").alias("role_"),
                     F.col("digest").alias("digest_"), "first.turn"))
    same = (narrow["id"].eqNullSafe(first["id_"]) & (narrow["role"] == first["role_"])
            & (narrow["digest"] == first["digest_"]))
    symbols = (narrow.join(first, same)
               .select(narrow["id"], narrow["turn"], "role", "digest", "fault",
                       (~narrow["turn"].eqNullSafe(first["turn"])).alias("later"))
               .repartition("id").sortWithinPartitions("id", "turn", "role", "digest"))
    columns = f"id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string"
    reports = _mapped(symbols, _judged, columns)
    heads = reports.select("id", F.struct(*reports.columns).alias("report"))
    return (turns.unionByName(heads, allowMissingColumns=True).repartition("id")
            .sortWithinPartitions("id", F.col("report").isNull(), "turn", "role", "digest")
            .select("report", "role", "text"))


def repair_conversations(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and a digest.

    ``conversations`` has a row for each turn: the id, ``turn``, ``role`` and ``text``; other
    columns are not read.  Turns stand in the order of ``turn``, null first; rows with the same
    number by role and then by a digest of the text.  Null roles and texts count as empty, and rows
    without an id as one conversation.  Columns:

    - gaps: numbers missing between the least and the greatest turn
    - blank, duplicate, truncated: turns by their first fault: no text, role and text as in an
      earlier turn, or a text that ends without ``.``, ``!`` or ``?``
    - illegal: neighbours other than system-user, user-assistant and assistant-user
    - cost, audit: the cheapest edits (see ``cheapest_edits``) and what they cost
    - repaired_sha256: of the repaired conversation, a line ``role:text`` for each turn
    """
    turns = _turns(conversations, id_column)
    columns = (f"id {turns.schema['id'].dataType.simpleString()}, "
               + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string")
    return _mapped(_with_reports(turns), _hashed, columns).withColumnRenamed("id", id_column)


def repaired_turns(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: id, position from 0, role and text.

    See ``repair_conversations``.  A conversation of which nothing is left has no rows.
    """
    turns = _turns(conversations, id_column)
    columns = f"id {turns.schema['id'].dataType.simpleString()}, position bigint, role string, text string"
    return _mapped(_with_reports(turns), _numbered, columns).withColumnRenamed("id", id_column)
