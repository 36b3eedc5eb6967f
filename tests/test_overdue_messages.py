"""Overdue alert messages over several micro-batches.  All messages are made up."""

from __future__ import annotations

from builders import at
from postpulse.sources import stream_files
from postpulse.streaming import jobs
from postpulse.streaming.sinks import FolderSinks, read_written

MESSAGES = "message_id bigint, username string, recipient string, created_at timestamp"
RECEIPTS = "receipt_id bigint, message_id bigint, status string, reported_at timestamp"


def _message(number, minutes):
    return number, f"user{number}", "duty@example.org", None if minutes is None else at(60 * minutes)


def _run(spark, folder, messages, receipts, number):
    """Lands a file for each stream, runs until both are read, and returns reports by batch."""
    streams = []
    for name, rows, schema in (("messages", messages, MESSAGES), ("receipts", receipts, RECEIPTS)):
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.parquet(f"{folder}/{name}/{number}")
        streams.append(stream_files(spark, f"{folder}/{name}/*", frame.schema, max_files_per_trigger=1))
    sinks, overdue = FolderSinks(str(folder)), jobs.overdue_messages(*streams)
    jobs.await_all(spark, [jobs.start_query(overdue, "overdue", sinks.table("overdue"),
                                            sinks.checkpoint("overdue"), jobs.AVAILABLE_NOW)])
    rows = read_written(spark, sinks.table_path("overdue"), overdue.schema).collect()
    return sorted(r.message_id for r in rows)


def test_messages_are_reported_once_and_in_time(spark, tmp_path):
    first = [_message(1, 0), _message(2, 0), _message(3, 1), _message(4, 10), _message(5, None), _message(6, 12)]
    receipts = [(1, 1, "accepted", at(1)), (2, 2, "delivered", at(15 * 60)),  # 2: at its deadline
                (3, 3, "Delivered", at(90)), (4, None, "delivered", at(9e6)), (5, 9, "delivered", None)]
    assert _run(spark, tmp_path, first, receipts, 0) == []  # messages have come to minute 12 only
    # Minute 15 isn't beyond the deadline of message 1; the clock of receipts still stands there.
    assert _run(spark, tmp_path, [_message(7, 12), _message(8, 40)], [(6, 4, "delivered", at(15 * 60))], 1) == []
    # The latest receipt, of a bounced message, moves the clock; 1 is delivered too late.
    late = [(7, 1, "delivered", at(16 * 60)), (8, 6, "delivered", at(17 * 60)), (9, 8, "bounced", at(28 * 60))]
    assert _run(spark, tmp_path, [_message(9, 41)], late, 2) == [1, 3, 7]
    end = [(10, 3, "delivered", at(29 * 60)), (11, 9, "deferred", at(90 * 60))]
    assert _run(spark, tmp_path, [_message(10, 95)], end, 3) == [1, 3, 7, 8, 9]
    left = (spark.read.format("statestore").option("joinSide", "left")
            .load(FolderSinks(str(tmp_path)).checkpoint("overdue")))
    assert [r.value.message_id for r in left.collect()] == [10]  # the state of all others is gone
