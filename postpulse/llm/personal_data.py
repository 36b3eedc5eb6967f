"""Finding personal data: patterns propose spans, checksums confirm them, context scores them.

Kinds, in the order in which spans are reported: email, ip, card, phone, iban.  Spans of one
kind never overlap.  Cards must pass the Luhn check and IBANs the mod-97 check
and the length of their country.  A span's score
starts from how strong its validator is and rises when a word that announces its kind stands
shortly before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")

#: Score without context: a checksum or a strict form says more than a loose pattern.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "email": ("email", "mail", "contact", "correo"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "cuenta"),
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Starts only where a run of digits starts: a later start in the run could match no better.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Length of the IBANs of each country.
_IBAN_LENGTH = {country: int(n) for n, countries in (x.split(":") for x in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK",
    "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL",
    "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR",
    "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL", "29:BR EG PS QA UA",
    "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def mod97_valid(iban: str) -> bool:
    """The IBAN check: country and check digits moved to the end, letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walk back from each @, so a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Capitals and digits may follow an IBAN, so each end of a word is tried, the last first."""
    found = _IBAN.search(text)
    while found:
        run, end = found[0], len(found[0])
        while end > 0:
            compact = run[:end].replace(" ", "")
            if (15 <= len(compact) <= 34 and mod97_valid(compact)
                    and len(compact) == _IBAN_LENGTH.get(run[:2], len(compact))):
                yield found.start(), found.start() + end
                break
            end = run.rfind(" ", 0, end)
        found = _IBAN.search(text, found.start() + max(end, 1))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", m.start(), m.end()
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end


def personal_spans(text: str | None) -> list[Span]:
    """All spans of a text by kind and start; offsets are code points, ends exclusive."""
    spans = []
    for kind, start, end in _proposals(text or ""):
        near = {w.lower() for w in _WORD.findall(text, max(0, start - CONTEXT_CHARS), start)}
        bonus = CONTEXT_BONUS if near.intersection(CONTEXT_WORDS[kind]) else 0.0
        spans.append(Span(kind, start, end, round(min(1.0, BASE_SCORE[kind] + bonus), 2)))
    return spans


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("score", pa.float64())]))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: its id and an array of spans (kind, start, end, score).

    A null or empty text has no spans.  Rows are independent of each other: repeated rows
    give repeated results, other columns are not read, and nothing is shuffled.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in personal_spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)],
                                             names=["id", "spans"])

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(scan, f"id {id_type}, spans array<struct<kind:string,start:bigint,"
                              "end:bigint,score:double>>")
            .withColumnRenamed("id", id_column))
