"""Column expressions: parsing of loosely typed text fields and the text rules.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation and works on streams as well.
"""

from postpulse.functions.parsing import (
    epoch_millis_to_time,
    lenient_integer_text,
    parse_int32,
    parse_window_start,
)
from postpulse.functions.text import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    SENSITIVE_PHRASES,
    is_alert,
    lexicon_hits,
    sensitive_phrase_match,
    sentiment_label,
    sentiment_score,
    tokens,
)

__all__ = [
    "NEGATIVE_WORDS", "POSITIVE_WORDS", "SENSITIVE_PHRASES",
    "epoch_millis_to_time", "is_alert", "lenient_integer_text",
    "parse_int32", "parse_window_start",
     "tokens",
]
