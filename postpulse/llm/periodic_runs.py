"""Runs of repeated words: stretches of a text that repeat themselves with some period.

A text grows word by word, and each block of words whose length is a power of two gets a catcher
once it is complete.  The catcher waits for its block to come again, between about two and four
block lengths further on: every square (a string of words that directly follows itself) holds such
a block in its first half, so none passes unseen.  When the block comes again, comparing what lies
before and behind both places, by hashes of prefixes, gives the whole stretch with this period.
Squares of one stretch merge into one run, with its smallest period.

Catchers of one size work together as array operations, in slices, so that memory stays in
proportion to the text, and time to the text times the logarithm of its length, even if a text is
one word over and over.  Hashes only propose: every run is compared word by word in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import mix, powers
from postpulse.llm.tables import utf8

#: Catchers compare about so many pairs of places at once.
SLICE = 1 << 20


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def _agreement(same: Callable[[np.ndarray], np.ndarray], room: np.ndarray) -> np.ndarray:
    """The greatest length up to ``room`` for which two places agree; shorter ones agree too."""
    length = np.zeros(len(room), dtype=np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step := step >> 1:
        longer = length + step
        fits = longer <= room
        length = np.where(fits & same(np.where(fits, longer, 0)), longer, length)
    return length


def _returns(sums: np.ndarray, size: int, shortest: int, longest: int
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``size`` words that come again ``shortest`` to ``longest`` words later.

    Yields starts and distances in slices.
    """
    hashes = sums[size:] - sums[:-size]
    blocks = np.arange(0, len(hashes) - shortest, size)
    later = np.lib.stride_tricks.sliding_window_view(
        np.append(hashes, np.zeros(longest, dtype=np.uint64)), longest - shortest + 1)
    factors = powers(longest + 1)[shortest:]
    rows = max(1, SLICE // len(factors))
    for i in range(0, len(blocks), rows):
        starts = blocks[i:i + rows]
        places = later[starts[0] + shortest::size][:len(starts)]
        block, distance = np.nonzero(places == hashes[starts, None] * factors)
        starts, distance = starts[block], distance + shortest
        inside = starts + distance < len(hashes)
        if inside.any():
            yield starts[inside], distance[inside]


def _least_periods(runs: np.ndarray) -> np.ndarray:
    """Of sorted rows (start, end, period), the first for each start and end."""
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]


def _inside_known(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
                  ) -> np.ndarray:
    """Whether a stretch lies in a run whose period divides its own, so that it adds nothing.

    Of several runs around its start, only the one that reaches furthest is asked.
    """
    reach = np.maximum.accumulate(runs[:, 1])
    furthest = np.maximum.accumulate(np.where(runs[:, 1] == reach, np.arange(len(runs)), 0))
    place = np.searchsorted(runs[:, 0], starts, side="right") - 1
    run = runs[furthest[np.maximum(place, 0)]]
    return (place >= 0) & (ends <= run[:, 1]) & (periods % run[:, 2] == 0)


def find_runs(numbers: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of numbered words, by start and then period.

    A run is a stretch that repeats with its smallest period, holds that period twice and
    ``least`` words, and can't be extended with the same period.
    """
    n, runs = len(numbers), np.empty((0, 3), dtype=np.int64)
    if n < least:
        return []
    sums = np.append(np.uint64(0), np.cumsum(mix(numbers.astype(np.uint64) + np.uint64(1))
                                             * powers(n)))

    def same(a, b, length):  # a lies before b
        return (sums[a + length] - sums[a]) * powers(n)[b - a] == sums[b + length] - sums[b]

    # The smallest blocks also serve all shorter periods, as a run has ``least`` words.
    size, shortest = 1 << max(0, (least // 2 + 1).bit_length() - 2), 1
    while 2 * shortest <= n:
        longest = 4 * size - 2
        for a, q in _returns(sums, size, shortest, longest):
            if len(runs):
                new = ~_inside_known(_least_periods(runs), a, a + q + size, q)
                a, q = a[new], q[new]
            b = a + q
            before = _agreement(lambda k: same(a - k, b - k, k), a)
            after = _agreement(lambda k: same(a, b, k), n - b)
            length = before + q + after
            caught = np.stack([a - before, b + after, q], axis=1)
            caught = caught[(length >= least) & (length >= 2 * q)]
            if len(caught):
                runs = np.unique(np.concatenate([runs, caught]), axis=0)
        size, shortest = 2 * size, longest + 1
    chosen = [(int(a), int(b - a), int(q)) for a, b, q in _least_periods(runs)]
    if all(np.array_equal(numbers[a:a + k - q], numbers[a + q:a + k]) for a, k, q in chosen):
        return sorted(chosen, key=lambda run: (run[0], run[2]))
    return _runs_word_by_word(numbers, least)


def _runs_word_by_word(numbers: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The same without hashes, in quadratic time: for texts that were built to fool them."""
    runs: dict[tuple[int, int], int] = {}
    for q in range(1, len(numbers) // 2 + 1):
        equal = np.zeros(len(numbers) - q + 2, dtype=np.int8)
        equal[1:-1] = numbers[:-q] == numbers[q:]
        edges = np.flatnonzero(np.diff(equal))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a + q >= max(least, 2 * q):
                runs.setdefault((a, b - a + q), q)
    return sorted(((a, k, q) for (a, k), q in runs.items()), key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, each run cut to its first period."""
    if not runs:
        return b" ".join(words)
    covers = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        covers[start + period] += 1
        covers[start + length] -= 1
    return b" ".join([w for w, n in zip(words, np.cumsum(covers).tolist()) if not n])


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def find_periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       least_words: int = 12) -> DataFrame:
    """One row per document: its id, n_words, runs and the collapsed text.

    Words are what stands between ASCII white space.  ``runs`` is an array of (start, length,
    period) in words, by start and then period.  ``collapsed`` has one space between words and
    only the first period of each run.  A null, empty or blank text has no words, no runs and an
    empty collapsed text.  Rows are independent: repeated rows give repeated results, other
    columns are not read, and nothing is shuffled.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch.column(1):
                words = text.as_py().split()
                found = find_runs(word_numbers(words), least_words)
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(collapsed(words, found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, _RUNS),
                 pa.array(texts, pa.binary())], names=["id", "n_words", "runs", "collapsed"])

    return (documents.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
            .mapInArrow(scan, f"id {id_type}, n_words bigint, runs array<struct<start:bigint,"
                              "length:bigint,period:bigint>>, collapsed binary")
            .select(F.col("id").alias(id_column), "n_words", "runs",
                    F.col("collapsed").cast("string").alias("collapsed")))
