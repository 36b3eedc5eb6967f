"""Packing documents into token sequences of a fixed length.

Bounded-space online packing: a task keeps a fixed number of sequences open.  A document fills
whole sequences first; its rest goes to the open sequence that it fits best.  When it fits none,
the fullest one is topped up with a cut of the rest, or padded if the gap is tiny, and closed.
What is still open at the end of a partition is joined up, and the last, partly filled sequence
of every partition is merged with those of other partitions in a second, small step.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import as_bytes, span_hashes
from postpulse.llm.tables import utf8
from postpulse.session import checkpoint_root

#: How the vocabulary splits a text into words before it merges bytes.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                r"""|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Holds the added tokens, which stand for a whole string wherever a text holds it.
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
_END = np.array([END_OF_DOCUMENT], dtype="<u4")
#: Partly filled sequences of so many partitions are merged in one task.
PARTITIONS_PER_MERGE = 1024

# First bytes of all characters that are, or may be, white space.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True
#: Texts are tokenized together in slices of about so many bytes.
SLICE_BYTES = 4 << 20


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word of many texts once.

    The word pattern always starts a new word at a space before a visible character, and
    around a line break between two visible characters.  Texts may therefore be cut there,
    and their tokens put together from those of the pieces.
    """

    KEPT_WORDS = 500_000

    def __init__(self, tokenizer_dir: str):
        import tiktoken

        with open(os.path.join(tokenizer_dir, TOKENIZER), encoding="utf-8") as file:
            self._added = {t["content"].encode(): np.array([t["id"]], dtype="<u4")
                           for t in json.load(file)["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(b"(" + (b"|".join(map(re.escape, longest_first)) or b"(?!)") + b")")
        with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._line_break = ranks[b"\n"]
        self._encode = tiktoken.Encoding(
            "byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
            special_tokens={}).encode_ordinary
        self._known: dict[bytes, list[int]] = {}

    def _learn(self, words: list[bytes], plain: list[bool]) -> None:
        """Encode new words; plain ones as the lines of one text, which keep apart."""
        if len(self._known) > self.KEPT_WORDS:
            self._known.clear()
        lines = [w for w, is_plain in zip(words, plain) if is_plain]
        if lines:
            ids = self._encode(b"\n".join(lines).decode())
            breaks = np.flatnonzero(np.array(ids) == self._line_break).tolist()
            self._known.update(zip(lines, [
                ids[a + 1:b] for a, b in zip([-1, *breaks], [*breaks, len(ids)])]))
        for word, is_plain in zip(words, plain):
            if not is_plain:
                self._known[word] = self._encode(word.decode())

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each UTF-8 text."""
        if not any(token in text for token in self._added for text in texts):
            return self._ordinary(texts)
        parts = [self._at_added.split(text) for text in texts]  # every second one is an added token
        ids = iter(self._ordinary([part for split in parts for part in split[::2]]))
        return [np.concatenate([self._added[part] if i % 2 else next(ids)
                                for i, part in enumerate(split)]) for split in parts]

    def _ordinary(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of texts without added tokens."""
        joined = b"".join(texts)
        if not joined:
            return [np.empty(0, dtype="<u4") for _ in texts]
        data = as_bytes(joined)
        hidden = _MAYBE_SPACE[data]
        visible_next = np.append(~hidden[1:], False)
        visible_before = np.append(False, ~hidden[:-1] & (data[:-1] < 0x80))
        ends = np.cumsum([len(t) for t in texts])
        visible_next[ends[ends > 0] - 1] = False  # the next text doesn't count
        breaks = np.flatnonzero((data == 0x0A) & visible_next & visible_before)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-1] = (data == 0x20) & visible_next
        for places in (0, breaks, breaks + 1, ends):
            cut[places] = True
        cuts = np.flatnonzero(cut)
        starts, stops = cuts[:-1], cuts[1:]
        _, first, word = np.unique(span_hashes(data, starts, stops), return_index=True,
                                   return_inverse=True)
        starts, stops = starts[first], stops[first]
        words = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        # Plain: visible at both ends but for one space before, and nothing hidden within.
        spaces = np.append(0, np.cumsum(hidden))
        plain = spaces[stops] - spaces[starts] == ((data[starts] == 0x20) & (stops - starts > 1))
        known = [self._known.get(w) for w in words]
        new = [i for i, ids in enumerate(known) if ids is None]
        self._learn([words[i] for i in new], plain[new].tolist())
        for i in new:
            known[i] = self._known[words[i]]
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known))
        flat = np.fromiter(chain.from_iterable(known), dtype="<u4", count=int(sizes.sum()))
        counts = sizes[word]
        total = np.cumsum(counts)
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[word] - total + counts, counts)
                   + np.arange(total[-1])]
        before = np.append(0, total)[np.searchsorted(cuts, ends)]
        return np.split(ids, before[:-1])


class Piece(NamedTuple):
    """Some of a document's tokens: where they start in it, and its whole length."""

    document: int | None
    start: int
    document_tokens: int
    ids: np.ndarray


class Packer:
    """Fills sequences of ``length`` tokens, with at most ``open_sequences`` open at a time."""

    def __init__(self, length: int, open_sequences: int, least_cut: int):
        self.length, self.most_open, self.least_cut = length, open_sequences, least_cut
        self.open: list[tuple[int, list[Piece]]] = []  # free tokens and pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this closes."""
        while len(piece.ids) >= self.length:
            head, piece = self._cut(piece, self.length)
            yield [head]
        while len(piece.ids):
            size = len(piece.ids)
            fits = [i for i, (free, _) in enumerate(self.open) if free >= size]
            if fits:
                best = min(fits, key=lambda i: self.open[i][0])
                free, pieces = self.open.pop(best)
                pieces.append(piece)
                if free == size:
                    yield pieces
                else:
                    self.open.append((free - size, pieces))
                return
            if len(self.open) < self.most_open:
                self.open.append((self.length - size, [piece]))
                return
            fullest = min(range(len(self.open)), key=lambda i: self.open[i][0])
            free, pieces = self.open.pop(fullest)
            if free >= self.least_cut:
                head, piece = self._cut(piece, free)
                pieces.append(head)
            yield pieces

    def close(self) -> Iterator[list[Piece]]:
        """Join up what is still open; only the last sequence may be partly filled."""
        left, self.open, self.most_open, self.least_cut = self.open, [], 1, 1
        for _, pieces in sorted(left, key=lambda x: x[0]):
            for piece in pieces:
                yield from self.add(piece)
        yield from (pieces for _, pieces in self.open)

    @staticmethod
    def _cut(piece: Piece, size: int) -> tuple[Piece, Piece]:
        return (piece._replace(ids=piece.ids[:size]),
                piece._replace(ids=piece.ids[size:], start=piece.start + size))


def _rows(sequences: Iterator[tuple[int, list[Piece]]], keep_ids) -> dict[str, list]:
    rows: dict[str, list] = {name: [] for name in _FIELDS}
    for sequence, pieces in sequences:
        offset, partial = 0, keep_ids(pieces)
        for p in pieces:
            ids = p.ids.tobytes()
            for name, value in zip(_FIELDS, (p.document, p.start, len(p.ids), zlib.crc32(ids),
                                             p.document_tokens, sequence, offset,
                                             ids if partial else None)):
                rows[name].append(value)
            offset += len(p.ids)
    return rows


_FIELDS = ("document", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
           "ids")
_SCHEMA = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in _FIELDS])
_DDL = ", ".join(f"{n} {'binary' if n == 'ids' else 'bigint'}" for n in _FIELDS)


def pack_documents(documents: DataFrame, tokenizer_dir: str, id_column: str = "doc_id",
                   text_column: str = "text", length: int = 2048, open_sequences: int = 32,
                   least_cut: int = 16) -> DataFrame:
    """Cut all documents into pieces and place each in a sequence of at most ``length`` tokens.

    A document's tokens are those of its text and one end mark; a null or empty text has the
    end mark alone.  Returns one row per piece: the document's id, ``start`` and ``length`` in
    its tokens, the CRC-32 of the ids (unsigned 32-bit, little-endian), the document's number
    of tokens, ``sequence_id``, and ``offset`` in the sequence.  Every token lies in exactly
    one piece.  Sequences are full but for gaps below ``least_cut`` tokens and one last
    sequence for each group of partitions.  Repeated rows are packed once each.  The id must
    be an integer or null.

    Tokens are computed once: the pieces are written to the checkpoint folder, with the ids of
    only the partly filled last sequence of each partition.
    """
    checkpoint_root(documents.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordTokenizer(tokenizer_dir)
        packer = Packer(length, open_sequences, least_cut)
        sequence = TaskContext.get().partitionId() << 32

        def numbered(closed):
            nonlocal sequence
            for pieces in closed:
                yield sequence, pieces
                sequence += 1

        for batch in batches:
            for ids, texts in _slices(batch):
                closed = chain.from_iterable(
                    packer.add(Piece(i, 0, len(tokens) + 1, np.append(tokens, _END)))
                    for i, tokens in zip(ids, tokenize(texts)))
                yield pa.RecordBatch.from_pydict(_rows(numbered(closed), lambda _: False),
                                                 schema=_SCHEMA)
        yield pa.RecordBatch.from_pydict(
            _rows(numbered(packer.close()), lambda ps: sum(len(p.ids) for p in ps) < length),
            schema=_SCHEMA)

    def merge(table: pa.Table) -> pa.Table:
        packer, pieces = Packer(length, 1, 1), table.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        first = pieces[0]["sequence_id"]  # its own partition's number stays unique
        closed = chain(chain.from_iterable(
            packer.add(Piece(p["document"], p["start"], p["doc_tokens"],
                             np.frombuffer(p["ids"], dtype="<u4"))) for p in pieces),
            packer.close())
        numbered = ((first + i, sequence) for i, sequence in enumerate(closed))
        return pa.Table.from_pydict(_rows(numbered, lambda _: False), schema=_SCHEMA)

    pieces = (documents.select(F.col(id_column).cast("bigint").alias("id"),
                               utf8(text_column).alias("text"))
              .mapInArrow(pack, _DDL).checkpoint())
    group = F.shiftright("sequence_id", 32) / PARTITIONS_PER_MERGE
    merged = (pieces.where("ids IS NOT NULL")
              .groupBy(F.floor(group).alias("merged_together")).applyInArrow(merge, _DDL))
    return (pieces.where("ids IS NULL").unionByName(merged).drop("ids")
            .withColumnRenamed("document", id_column))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list, list[bytes]]]:
    """The batch's ids and texts, a few megabytes of text at a time."""
    ids, texts, size = [], [], 0
    for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        ids.append(i)
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= SLICE_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
