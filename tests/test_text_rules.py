"""Hand-written cases for decoding, lenient parsing and the text rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import records
from postpulse.functions import (
    epoch_millis_to_time,
    is_alert,
    lexicon_hits,
    parse_int32,
    parse_window_start,
    sensitive_phrase_match,
    sentiment_label,
    sentiment_score,
)
from postpulse.functions.parsing import utc_hour
from postpulse.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from postpulse.operators.records import decode_posts, encode_posts

# Made-up post texts with their word-list label and phrase match.
TEXT_CASES = [
    ("Un dia excelente", "positivo", False),
    ("GENIAL y feliz pero feo", "positivo", False),
    ("odio este trafico", "negativo", False),
    ("bueno bueno bueno triste feo", "negativo", False),
    ("bonito pero aburrido", "neutro", False),
    ("que genial!", "neutro", False),
    ("INCREÍBLE concierto", "positivo", False),
    ("reunion a las tres", "neutro", False),
    ("PÉSIMO servicio", "negativo", False),
    ("es el FIN DE TODO", "neutro", True),
    ("sin fin de todos modos", "neutro", True),
    ("charla sobre depresión grave", "neutro", False),
    ("no es bueno", "positivo", False),
    ("increible increíble mal", "positivo", False),
    ("", "neutro", False),
    ("genial feliz", "neutro", False),
    ("\tgenial\n", "positivo", False),
]


def test_labels_scores_and_phrases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TEXT_CASES], "text string")
    pos, neg = lexicon_hits("text", POSITIVE_WORDS), lexicon_hits("text", NEGATIVE_WORDS)
    out = df.select("text", sentiment_label(pos, neg).alias("label"),
                    sentiment_score(pos, neg).alias("score"),
                    sensitive_phrase_match("text").alias("phrase")).collect()
    got = {r.text: (r.label, r.phrase, r.score) for r in out}
    scores = {"positivo": 1.0, "negativo": -1.0, "neutro": 0.0}
    for text, label, phrase in TEXT_CASES:
        assert got[text] == (label, phrase, scores[label]), text


@pytest.mark.parametrize("text,sensitive,expected", [
    ("reunion a las tres", "true", True),
    ("reunion a las tres", "True", False),
    ("reunion a las tres", "false", False),
    ("reunion a las tres", None, False),
    ("es el FIN DE TODO", "false", True),
    ("es el FIN DE TODO", None, True),
    (None, "true", False),
])
def test_alert_flag(spark, text, sensitive, expected):
    df = spark.createDataFrame([(text, sensitive)], "text string, sensitive string")
    assert df.select(is_alert("text", "sensitive")).first()[0] is expected


@pytest.mark.parametrize("raw,expected", [
    ("12", 12), (" 12 ", 12), ("12.7", 12), ("-4", -4), ("+7", 7), ("-12.9", -12),
    ("1e3", None), ("n/a", None), ("", None), ("3000000000", None),
    ("2147483647", 2147483647), ("٣", None), (None, None), ("12.", None),
])
def test_parse_int32(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(parse_int32("s")).first()[0] == expected


UTC = dt.timezone.utc


@pytest.mark.parametrize("raw,expected", [
    (" 1777852809999 ", dt.datetime(2026, 5, 4, 0, 0, 9, tzinfo=UTC)),
    ("1704067209999", dt.datetime(2024, 1, 1, 0, 0, 9, tzinfo=UTC)),
    ("1777871086970.5", dt.datetime(2026, 5, 4, 5, 4, 46, tzinfo=UTC)),
    ("-1500", dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)),
    ("1.7e12", None), ("abc", None), ("", None), (None, None),
    ("99999999999999999999", None), ("9999999999999999", None),
])
def test_event_time(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    got = df.select(epoch_millis_to_time("s").alias("t")).first().t
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected


def test_window_start_text(spark):
    df = spark.createDataFrame([("2026-05-04T10:00:10.000Z",), ("2026-05-04 10:00:10",),
                                ("junk",)], "s string")
    got = [r[0] for r in df.select(parse_window_start("s")).collect()]
    want = dt.datetime(2026, 5, 4, 10, 0, 10)
    assert got[0] == want and got[1] == want and got[2] is None


def test_decode_edge_cases(spark):
    # Made-up records: malformed, non-object, wrong-case and typed values.
    values = ['{bad', '', '[1]', '{"User":"a"}', None, 'null',
              '{"user":"a","likes":12,"sensitive":true,"z":1}', '{"user":"b","text":"x y"}']
    rows = {r.offset: r for r in decode_posts(records(spark, values)).collect()}
    for i in range(6):
        assert all(rows[i][f] is None for f in ("user", "text", "hashtag", "likes",
                                                "timestamp", "sensitive"))
    assert (rows[6].user, rows[6].likes, rows[6].sensitive) == ("a", "12", "true")
    assert rows[7].text == "x y" and rows[7].hashtag is None


def test_encode_then_decode_round_trip(spark, odd):
    from postpulse.plans import tables
    decoded = decode_posts(tables.topic(spark, odd, "post_records"))
    encoded = encode_posts(decoded)
    again = decode_posts(encoded.withColumn("value", F.col("value").cast("binary")))
    fields = ["partition", "offset", "user", "text", "hashtag", "likes", "timestamp",
              "sensitive"]
    non_empty = decoded.where(F.coalesce(*[F.col(f) for f in fields[2:]]).isNotNull())
    assert non_empty.select(fields).exceptAll(again.select(fields)).count() == 0
    assert again.select(fields).exceptAll(non_empty.select(fields)).count() == 0


def test_only_ascii_blanks_are_ignored_around_numbers(spark):
    row = spark.range(1).select(parse_int32(F.lit(" 12\n")).alias("a"),
                                parse_int32(F.lit("12\u0085")).alias("b"),
                                parse_int32(F.lit("12\u2028")).alias("c")).first()
    assert tuple(row) == (12, None, None)


def test_hours_are_utc_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hour = utc_hour(F.timestamp_seconds(F.lit(1777855000)))
        assert spark.range(1).select(F.unix_seconds(hour)).first()[0] == 1777852800
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
