"""The text rules: word-list sentiment and the self-harm phrase screen.

Both are keyword screens with no measured accuracy.  Text is lower-cased with
Unicode rules and split on runs of ASCII white space only (a no-break space does
not split); punctuation stays on its token, so ``genial!`` is not ``genial``.
Each distinct token counts once.  Phrases match as plain substrings of the
lower-cased text, without word boundaries or accent folding.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Positive words of the sentiment rule (15); accented and plain spellings are
# separate entries.
POSITIVE_WORDS = (
    "bonito", "bueno", "encanta", "excelente", "fantastico", "fantástico",
    "feliz", "genial", "gran", "hermoso", "increible", "increíble",
    "maravilloso", "mejor", "perfecto",
)

# Negative words of the sentiment rule (15).
NEGATIVE_WORDS = (
    "aburrido", "detesto", "enojado", "feo", "furioso", "horrible", "mal",
    "malo", "molesto", "odio", "peor", "pesimo", "pésimo", "terrible", "triste",
)

# Self-harm phrases of the alert screen (8), matched as substrings.
SENSITIVE_PHRASES = (
    "depresion grave", "fin de todo", "hacerme daño", "me quiero morir",
    "no quiero vivir", "no vale la pena vivir", "quiero morir", "suicidio",
)

LABEL_POSITIVE = "positivo"
LABEL_NEGATIVE = "negativo"
LABEL_NEUTRAL = "neutro"
SENTIMENT_LABELS = (LABEL_POSITIVE, LABEL_NEGATIVE, LABEL_NEUTRAL)

# Runs of ASCII white space, as a Java regex.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens of a text, split on ASCII white space."""
    return F.split(F.lower(_col(text)), ASCII_WHITESPACE_RUN)


def lexicon_hits(text: Column | str, words: Sequence[str]) -> Column:
    """Number of distinct tokens of ``text`` found in ``words``."""
    return F.size(F.array_intersect(tokens(text), _literal_array(words)))


def sentiment_label(pos: Column | str, neg: Column | str) -> Column:
    """positivo, negativo or neutro from positive and negative hit counts."""
    pos, neg = _col(pos), _col(neg)
    return (F.when(pos > neg, F.lit(LABEL_POSITIVE))
            .when(neg > pos, F.lit(LABEL_NEGATIVE))
            .otherwise(F.lit(LABEL_NEUTRAL)))


def sentiment_score(pos: Column | str, neg: Column | str) -> Column:
    """1.0, -1.0 or 0.0 from the hit counts; the size of the margin is ignored."""
    pos, neg = _col(pos), _col(neg)
    return (F.when(pos > neg, F.lit(1.0))
            .when(neg > pos, F.lit(-1.0))
            .otherwise(F.lit(0.0)))


def sensitive_phrase_match(text: Column | str,
                           phrases: Sequence[str] = SENSITIVE_PHRASES) -> Column:
    """True when the lower-cased text contains any phrase as a substring."""
    lowered = F.lower(_col(text))
    match = F.lit(False)
    for phrase in phrases:
        match = match | lowered.contains(phrase)
    return match


def is_alert(text: Column | str, sensitive: Column | str,
             phrases: Sequence[str] = SENSITIVE_PHRASES) -> Column:
    """A post with text that is flagged exactly "true" or matches a phrase.

    A null flag counts as "false"; "True" is not a flag.  A post without text
    never alerts, flagged or not.
    """
    text, sensitive = _col(text), _col(sensitive)
    flagged = F.coalesce(sensitive, F.lit("false")) == F.lit("true")
    return text.isNotNull() & (flagged | sensitive_phrase_match(text, phrases))


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFKD", text), na_action="ignore")


def plain_letters(text: Column | str) -> Column:
    """A text as lower-case letters and digits with single spaces between words.

    Accents and invisible characters go, and styled letters become ordinary ones.  Only texts beyond
    ASCII pass through Python, as Spark has no function for Unicode's compatibility forms.
    """
    text = _col(text)
    letters = F.lower(F.coalesce(_decomposed(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text))
    letters = F.regexp_replace(letters, r"[\p{M}\p{Cf}]+", "")
    return F.trim(F.regexp_replace(letters, r"[^\p{L}\p{N}]+", " "))


def plain_phrase(phrase: str) -> str:
    """What ``plain_letters`` makes of a phrase of letters and spaces."""
    letters = unicodedata.normalize("NFKD", phrase).lower()
    return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())
