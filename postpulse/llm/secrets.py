"""Finding credentials in text with Spark's own functions.

Known forms (an assignment to a name like ``token``, access key ids, long hexadecimal strings)
are found by patterns.  Other candidates, unbroken strings of letters and digits, are judged by
the Shannon entropy of a sliding window: the counts of the window's characters are updated by
the character that enters and the one that leaves.  Each character class has its own threshold,
since 16 symbols can't reach the entropy of 64.  An allow-list drops candidates that are known
to be harmless, such as UUIDs; it never drops the known forms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import with_computed

#: Kinds in the order in which spans with one start are reported.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_LEAST = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Unbroken strings; those that touch an assignment hold null characters.
CANDIDATE = r"(?<![\x00A-Za-z0-9+/_=-])[\x00A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
#: Least entropy in bits of the best window, by character class (log2(20) is 4.32).
THRESHOLDS = {"digits": 99.0, "hex": 3.0, "mixed": 3.7}
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)example|sample|placeholder|changeme",
    r"(?i)^(sha|md)[0-9]+[-=]",  # published checksums
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """What ``body`` makes of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _pieces(text: Column, pattern: str, group: int = 0) -> Column:
    """The text cut at all matches: structs of the gap before a match, the match and its group.

    ``split`` and ``regexp_extract_all`` cut at the same matches; the last gap has no match.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"),
                        value.alias("value"))


def _located(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right as structs of start, end (code points) and value.

    Starts are running sums of lengths.  Each match copies the list that it is added to, so n pieces
    are summed in about sqrt(n) blocks, which then move to where they start.
    """
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    zero = F.lit(0).cast("bigint")

    def step(state, piece):
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        return F.when(piece["match"].isNull(), state).otherwise(F.struct(
            end.alias("at"),
            F.concat(state["found"], F.array(F.struct(
                start.alias("start"), end.alias("end"), piece["value"].alias("value"))))
            .alias("found")))

    def in_blocks(pieces):
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(pieces), size), lambda first: F.aggregate(
            F.slice(pieces, first, size), F.struct(zero.alias("at"), nothing.alias("found")), step))

    def joined(blocks):
        starts = F.aggregate(blocks, F.array(zero), lambda known, block: F.concat(
            known, F.array(F.element_at(known, -1) + block["at"])))
        return _with(starts, lambda at: F.flatten(F.transform(blocks, lambda block, i: F.transform(
            block["found"], lambda m: F.struct(
                (m["start"] + at[i]).alias("start"), (m["end"] + at[i]).alias("end"),
                m["value"].alias("value"))))))

    return F.when(text.rlike(pattern), _with(_with(_pieces(text, pattern, group), in_blocks), joined)
                  ).otherwise(nothing)


def _without_assignments(text: Column) -> Column:
    """The text with a null character for each one of an assignment, so that places stay."""
    blank = F.lit("\0")

    def masked(piece):
        known = F.length(piece["value"]) >= ASSIGN_LEAST
        return F.concat(F.replace(piece["gap"], blank, F.lit(" ")), F.coalesce(
            F.when(known, F.repeat(blank, F.length(piece["match"]))).otherwise(piece["match"]), F.lit("")))

    return F.when(text.rlike(ASSIGN), F.array_join(F.transform(_pieces(text, ASSIGN, 1), masked), "")
                  ).otherwise(F.replace(text, blank, F.lit(" ")))


def _count(window: Column, character: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, character, F.lit("")))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))


def window_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row.

    With counts c of the window's n characters it is log2(n) - sum(c * log2(c)) / n, so a
    step needs only the counts of the leaving and the entering character.  A string shorter
    than the window has none and gives 0.
    """
    def step(state, entering):
        full = F.length(state["text"]) == window
        leaving = F.when(full, F.substring(state["text"], 1, 1)).otherwise(F.lit(""))
        rest = F.when(full, F.substring(state["text"], 2, window)).otherwise(state["text"])
        left = F.when(full, _count(state["text"], leaving)).otherwise(F.lit(0))
        met = _count(rest, entering)
        total = (state["total"] - _weight(left) + _weight(left - 1)
                 - _weight(met) + _weight(met + 1))
        text = F.concat(rest, entering)
        return F.struct(text.alias("text"), total.alias("total"),
                        F.when(F.length(text) == window, F.least(state["least"], total))
                        .otherwise(state["least"]).alias("least"))

    most = float(window) * 64
    start = F.struct(F.lit("").alias("text"), F.lit(0.0).alias("total"),
                     F.lit(most).alias("least"))
    return F.aggregate(
        F.split(candidate, ""), start, step,
        lambda s: F.when(s["least"] < most, F.log2(F.lit(float(window))) - s["least"] / window)
        .otherwise(F.lit(0.0)))


def _suspicious(candidate: Column, thresholds: dict[str, float]) -> Column:
    """Whether an unbroken string looks random for its character class and isn't allowed."""
    threshold = (F.when(candidate.rlike(r"^[0-9+/_=-]+$"), thresholds["digits"])
                 .when(candidate.rlike(r"^[0-9a-fA-F]+$"), thresholds["hex"])
                 .otherwise(thresholds["mixed"]))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    mixed = candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]")
    return mixed & ~allowed & F.when(mixed & ~allowed, window_entropy(candidate) >= threshold)


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 thresholds: dict[str, float] = THRESHOLDS) -> DataFrame:
    """One row per document: its id and an array of spans (start, rank, kind, end).

    Spans are ordered by start, then kind; offsets are code points and ends exclusive.  Spans
    of one kind never overlap; those of different kinds may.  An entropy span that touches a
    known form is left out.  A null or empty text has no spans.  Nothing is shuffled, other
    columns are not read, and repeated rows give repeated results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def as_kind(found: Column, kind: str) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"), x["end"].alias("end")))

    assigned = F.filter(_located(text, ASSIGN, 1), lambda x: F.length(x["value"]) >= ASSIGN_LEAST)
    known = F.concat(as_kind(assigned, "assign"), as_kind(_located(text, ACCESS), "access"),
                     as_kind(_located(text, HEX), "hex"))
    rows = with_computed(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
        known=known, candidates=_with(_without_assignments(text), lambda rest: _located(rest, CANDIDATE)))
    # Key ids and hexadecimal strings lie within one unbroken string, so it shows them by itself.
    random = F.filter("candidates", lambda c: ~c["value"].rlike(f"\\x00|{ACCESS}|{HEX}")
                      & _suspicious(c["value"], thresholds))
    return (with_computed(rows, spans=F.array_sort(F.concat("known", as_kind(random, "entropy"))))
            .select(F.col("id").alias(id_column), "spans"))
