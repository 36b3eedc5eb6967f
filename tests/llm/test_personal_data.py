"""Personal data next to other words."""

from __future__ import annotations

import pytest

from postpulse.llm.personal_data import personal_spans


@pytest.mark.parametrize("text, expected", [
    # Published sample numbers, in made-up sentences.
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC: COBADEFF", ["DE89 3704 0044 0532 0130 00"]),
    ("DE89370400440532013000 GB82 WEST 1234 5698 7654 32 OK",
     ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]),
    ("NR12 KONTO DE89 3704 0044 0532 0130 00", ["DE89 3704 0044 0532 0130 00"]),
    ("DE88 3704 0044 0532 0130 00 BIC", []),
])
def test_ibans(text, expected):
    assert [text[s.start:s.end] for s in personal_spans(text) if s.kind == "iban"] == expected
