"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept when no rule rejects it.  The order of the rules never changes a verdict,
only the work: each rule is timed on a small sample, and those that reject the most documents
for their cost run first.  A document's measures are computed when a rule first asks for them.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import utf8

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW_WORDS = 5


class Measures:
    """Measures of one UTF-8 text.  Words are separated by ASCII white space."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text.translate(None, WHITE_SPACE).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of five words that occur more than once in the text."""
        windows = list(zip(*(self.words[i:] for i in range(WINDOW_WORDS))))
        if len(set(windows)) == len(windows):
            return 0
        counts, covered, end = Counter(windows), 0, 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + WINDOW_WORDS - max(start, end)
                end = start + WINDOW_WORDS
        return covered

    @cached_property
    def upper_share(self) -> float:
        """Share of capitals among the ASCII letters."""
        lower = sum(map(self.text.count, _LOWER))
        upper = sum(map(self.text.count, _UPPER))
        return upper / max(1, lower + upper)


_LOWER = [bytes([c]) for c in range(ord("a"), ord("z") + 1)]
_UPPER = [bytes([c]) for c in range(ord("A"), ord("Z") + 1)]


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], bool]


RULES = (
    Rule("too few words", lambda m: m.n_words < 10),
    Rule("repeats itself", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("many symbols", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    Rule("repeated lines", lambda m: 2 * m.n_dup_lines > 1 + m.text.count(b"\n")),
    Rule("odd word length", lambda m: not 2 * m.n_words <= m.word_chars <= 25 * m.n_words),
    Rule("mostly capitals", lambda m: m.upper_share > 0.5),
)


def cascade_order(texts: Sequence[bytes], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second on the given texts, the best first."""
    def yield_of(rule: Rule) -> float:
        fresh = [Measures(t) for t in texts]
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, fresh))
        return rejected / max(time.perf_counter() - began, 1e-9)

    return sorted(rules, key=yield_of, reverse=True)


def planned_rules(documents: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES,
                  sample_rows: int = 200) -> list[Rule]:
    """The rules in the order found on the first ``sample_rows`` texts (fewer if long)."""
    rows = documents.select(utf8(F.substring(text_column, 1, 20_000)).alias("text"))
    return cascade_order([bytes(r.text) for r in rows.limit(sample_rows).collect()], rules)


def passes(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether no rule rejects the text, asking the rules in the given order."""
    rules = list(rules)

    @F.pandas_udf("boolean")
    def verdict(texts: pd.Series) -> pd.Series:
        return pd.Series([not any(r.rejects(m) for r in rules)
                          for m in map(Measures, texts)], dtype=bool)

    return verdict(utf8(text))


def keep_good_documents(documents: DataFrame, text_column: str = "text",
                        rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns.

    A null text counts as empty and has too few words.  Repeated rows share a verdict.
    """
    return documents.where(passes(F.col(text_column),
                                  planned_rules(documents, text_column, rules)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document with its id, its measures and whether every rule lets it pass."""
    ordered = planned_rules(documents, text_column, rules)

    @F.pandas_udf(", ".join(f"{name} bigint" for name in MEASURES) + ", kept boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for m in map(Measures, texts):
            kept = not any(r.rejects(m) for r in ordered)
            rows.append((*(getattr(m, name) for name in MEASURES), kept))
        return pd.DataFrame(rows, columns=[*MEASURES, "kept"])

    return (documents.select(F.col(id_column), judged(utf8(text_column)).alias("judged"))
            .select(id_column, "judged.*"))
