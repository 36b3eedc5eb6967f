"""Removing every byte that lies in a long string which also starts somewhere else.

Strings are ranked by prefix doubling: the rank of 2n bytes comes from the pair of ranks at a
position and n bytes later, up to the threshold length.  Ranks are hashes, so a task names the
strings of its own texts without a global sort.  Positions that can't repeat drop out early:

1. Each long string is represented by an anchor, the least rank of its short substrings.  Equal
   strings have equal anchors, and neighbours mostly share theirs, so one row stands for a run
   of starts with all the bytes their strings cover.
2. A run whose anchor is unique doesn't repeat at all and drops out first.  One whose covered
   bytes occur twice repeats as a whole.
3. What is left are runs with a common anchor but different surroundings.  Their covered bytes meet
   by anchor, and a task ranks the starts itself: the bytes take far less room than a rank for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import as_bytes, mix
from postpulse.llm.near_duplicates import text_node
from postpulse.llm.tables import stored, utf8

#: Longer anchors mean more runs but far fewer starts to rank one by one.
ANCHOR_BYTES = 200
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_ONE_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    ranks = first * _FIRST + second
    ranks ^= ranks >> np.uint64(29)
    ranks *= _SECOND
    ranks ^= ranks >> np.uint64(32)
    return ranks


def ranks(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, ascending, the rank of the string of so many bytes at every position."""
    found, done, current = [], 1, _ONE_BYTE[data]
    for length in lengths:
        while 2 * done <= length:
            current, done = _paired(current[:-done], current[done:]), 2 * done
        rest = length - done
        found.append(_paired(current[:-rest], current[rest:]) if rest else current)
    return found


def _least_of_runs(values: np.ndarray, run: int) -> np.ndarray:
    done = 1
    while done < run:
        step = min(done, run - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[0::2], edges[1::2] - 1


def starts_by_anchor(text: bytes, length: int):
    """Runs of starts with one anchor: first, last, anchor, context; then runs that repeat
    within the text itself: first, last.  The context ranks all bytes that a run covers."""
    data, none = as_bytes(text), np.empty(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none.view(np.uint64), none.view(np.uint64), none, none
    short, whole = ranks(data, ANCHOR_BYTES, length)
    reach = length - ANCHOR_BYTES + 1
    anchors = _least_of_runs(short, reach)
    first = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
    last = np.append(first[1:], len(anchors)) - 1
    if (last - first).max() >= reach:  # periodic text; a context must be covered by its two ends
        first = np.concatenate([np.arange(a, b + 1, reach) for a, b in zip(first, last)])
        last = np.append(first[1:], len(anchors)) - 1
    context = mix(_paired(whole[first], whole[last]) + (last - first).astype(np.uint64))
    ordered = np.sort(whole)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    own = _runs(np.isin(whole, again)) if len(again) else (none, none)
    return first, last, anchors[first], context, *own


_RUN = "text_key binary, first int, last int, anchor bigint, context bigint"


def _describe(texts: DataFrame, length: int) -> DataFrame:
    """All runs of starts; those with a null anchor repeat within their own text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, text in enumerate(batch.column(1)):
                first, last, anchor, context, own, own_last = starts_by_anchor(text.as_py(), length)
                parts.append((np.full(len(first) + len(own), row), np.append(first, own),
                              np.append(last, own_last), np.append(anchor, own.view(np.uint64)),
                              np.append(context, own.view(np.uint64)),
                              np.arange(len(first) + len(own)) >= len(first)))
            row, first, last, anchor, context, own = map(np.concatenate, zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(anchor.view(np.int64), mask=own),
                 pa.array(context.view(np.int64), mask=own)],
                names=["text_key", "first", "last", "anchor", "context"])

    return texts.mapInArrow(describe, _RUN)


def _covered(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes that the strings of each wanted run cover; equal documents may give them again."""
    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            found = []
            for key, text, runs in zip(*(batch.column(c) for c in ("text_key", "text", "runs"))):
                if key != before:
                    before, text = key, text.as_py()
                    found += [(r["anchor"], r["context"], text[r["first"]:r["last"] + length])
                              for r in runs.as_py()]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))],
                    names=["anchor", "context", "covered"])

    runs = (wanted.groupBy("text_key")
            .agg(F.collect_list(F.struct("first", "last", "anchor", "context")).alias("runs")))
    return (documents.join(runs, "text_key").select("id", "text_key", "text", "runs")
            .mapInArrow(cover, "anchor bigint, context bigint, covered binary"))


_SPANS = "anchor bigint, context bigint, spans array<struct<first: int, last: int>>"


def _compare_groups(covered: DataFrame, length: int) -> DataFrame:
    """Starts that repeat among the runs of an anchor, for anchors with few different runs."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for anchor, group in zip(batch.column(0).to_pylist(), batch.column(1)):
                group = group.as_py()
                own = [ranks(as_bytes(run["covered"]), length)[0] for run in group]
                _, place, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
                ends = np.cumsum([len(r) for r in own])[:-1]
                for run, again in zip(group, np.split(times[place] > 1, ends)):
                    if again.any():
                        found.append({"anchor": anchor, "context": run["context"], "spans": [
                            {"first": int(a), "last": int(b)} for a, b in zip(*_runs(again))]})
            yield pa.RecordBatch.from_pylist(found, schema=spans)

    spans = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("spans", pa.list_(
        pa.struct([("first", pa.int32()), ("last", pa.int32())])))])
    return (covered.groupBy("anchor").agg(F.collect_set(F.struct("context", "covered")).alias("group"))
            .mapInArrow(compare, _SPANS))


def _compare_starts(covered: DataFrame, length: int) -> DataFrame:
    """The same start by start, for anchors with any number of different runs."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ranks(as_bytes(text.as_py()), length)[0] for text in batch.column(2)]
            sizes = [len(r) for r in found]
            row = pa.array(np.repeat(np.arange(len(found)), sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row),
                 pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                 pa.array(np.concatenate(found).view(np.int64))],
                names=["anchor", "context", "place", "rank"])

    starts = covered.mapInArrow(rank, "anchor bigint, context bigint, place int, rank bigint")
    place = F.struct("context", "place")
    repeated = (starts.groupBy("anchor", "rank").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                .where("a != b").select("anchor", "rank"))
    return (starts.join(repeated, ["anchor", "rank"]).groupBy("anchor", "context")
            .agg(F.collect_set(F.struct(F.col("place").alias("first"), F.col("place").alias("last")))
                 .alias("spans")))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 400, group_size: int = 500) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans and kept (the bytes that are left).

    A byte goes when any ``length``-byte string over it also starts elsewhere, in another
    document or in the same one; strings are judged on the input and may overlap.  All copies
    go, so equal documents of ``length`` bytes or more end up empty.  Texts are UTF-8; null
    and empty ones have no bytes.

    A task compares up to ``group_size`` different runs with a common anchor; larger groups are
    compared across tasks, with the same result.
    """
    # A key that can't be null, and the same columns at both joins, let Spark shuffle the texts once.
    rows = documents.select(F.col(id_column).alias("id"),
                            F.coalesce(text_node(text_column), F.lit(b"")).alias("text_key"),
                            utf8(text_column).alias("text"))
    described = stored(_describe(rows.select("text_key", "text"), length))
    runs = described.where("anchor IS NOT NULL")
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    runs = stored(runs.join(shared, "anchor"))
    contexts = stored(runs.groupBy("anchor", "context")
                      .agg(F.count(F.lit(1)).alias("n"),
                           F.min(F.struct("text_key", "first", "last")).alias("sample")))
    sizes = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    mixed = stored(contexts.join(sizes, "anchor").select("anchor", "context", "size", "sample.*"))
    few, many = (_covered(rows, mixed.where(F.col("size") <= group_size), length),
                 _covered(rows, mixed.where(F.col("size") > group_size), length))

    def all_starts(first: str, last: str) -> Column:
        return F.array(F.struct(F.lit(0).alias("first"), (F.col(last) - F.col(first)).alias("last")))

    spans = (contexts.where("n > 1")
             .select("anchor", "context", all_starts("sample.first", "sample.last").alias("spans"))
             .unionByName(_compare_groups(few, length)).unionByName(_compare_starts(many, length)))
    own = described.where("anchor IS NULL").select("text_key", "first", all_starts("first", "last").alias("spans"))
    found = (runs.join(spans, ["anchor", "context"]).select("text_key", "first", "spans")
             .unionByName(own).groupBy("text_key")
             .agg(F.collect_set(F.struct("first", "spans")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_without(text.as_py(), found or [], length)
                   for text, found in zip(batch.column(1), batch.column(2).to_pylist())]
            sizes, removed, spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return (rows.join(found, "text_key", "left").select("id", "text", "runs")
            .mapInArrow(cut, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, "
                             "kept binary").withColumnRenamed("id", id_column))


def _without(text: bytes, runs: list[dict], length: int) -> tuple[int, int, int, bytes]:
    """Sizes, number of removed runs, and the text without all strings that start in ``runs``."""
    data = as_bytes(text)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    for run in runs:
        for span in run["spans"]:
            change[run["first"] + span["first"]] += 1
            change[run["first"] + span["last"] + length] -= 1
    covered = np.cumsum(change[:-1]) > 0
    return len(data), int(covered.sum()), len(_runs(covered)[0]), data[~covered].tobytes()
