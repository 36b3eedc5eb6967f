"""Operators compared with plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from postpulse.llm import queries

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [(r.doc_id, r.text) for r in
            spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select("doc_id", *columns).collect())


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def joined(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def test_contamination(spark, odd, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    passages = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        item = words(r.text)
        n = min(10, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            passages[tuple(item[i:i + n])].add(str(r.item_id))
    expected = Counter()
    for doc_id, text in texts:
        doc, hit, items = words(text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(doc) - n + 1):
                if found := passages.get(tuple(doc[i:i + n])):
                    items |= found
                    hit.update(range(i, i + n))
        expected[doc_id, len(doc), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)] += 1
    assert rows(queries.benchmark_contamination(spark, odd), "n_words", "n_hit", "n_items",
                "items_sha256", "contaminated") == expected


def test_shards(spark, odd, texts):
    found = queries.shard_documents(spark, odd).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    for shard in range(16):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 16) for r in found)
    assert any(r.grown_shard == 16 for r in found)


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in twice) % 10 == 0


def test_personal_data(spark, odd, texts):
    def digits(m):
        return re.sub(r"[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+",
                 lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    expected = Counter()
    for doc_id, text in texts:
        spans = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items()
                 for m in re.finditer(p, text or "") if ok(m)]
        counts = Counter(k for k, _, _ in spans)
        expected[doc_id, *(counts[k] for k in kinds), sha(joined(spans))] += 1
    assert rows(queries.personal_data_spans(spark, odd), "n_email", "n_ip", "n_card", "n_phone",
                "base_sha256") == expected


def test_secrets(spark, odd, texts):
    assign = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                        r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    expected = Counter()
    for doc_id, text in texts:
        text = text or ""
        spans = [("assign", m) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [("access", m) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = sorted(((k, m.start(), m.end()) for k, m in spans),
                       key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))
        counts = Counter(k for k, _, _ in spans)
        expected[doc_id, counts["assign"], counts["access"], counts["hex"], sha(joined(spans))] += 1
    assert rows(queries.secret_spans(spark, odd), "n_assign", "n_access", "n_hex",
                "base_sha256") == expected


def test_packing_round_trip(spark, odd, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in texts]
    pieces = queries.packed_sequences(spark, odd).collect()
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in whole)
    by_id = defaultdict(list)
    for doc_id, ids in whole:
        by_id[doc_id].append(ids)
    for p in pieces:
        crcs = {zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[p.start:p.start + p.length]))
                for ids in by_id[p.doc_id] if len(ids) == p.doc_tokens}
        assert p.ids_crc32 in crcs
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= 2048
    assert len(sequences) * 2048 < 1.01 * sum(p.length for p in pieces) + 2048


def test_quality_measures(spark, odd, texts):
    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated))

    found = queries.document_quality(spark, odd)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert rows(found, *names) == Counter((i, *measures(t or "")) for i, t in texts)
    assert found.where("base_failed AND kept").isEmpty()


def groups_by_definition(texts, n):
    """Each document's number of shingles of n words, and the least id that links reach from it."""
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    where = defaultdict(list)
    for i, found in enumerate(sets):
        for shingle in found:
            where[shingle].append(i)
    for i, found in enumerate(sets):
        shared = Counter(j for s in found for j in where[s] if j < i)
        for j, both in shared.items():
            if 100 * both >= 80 * (len(found) + len(sets[j]) - both):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(texts):
        if sets[i] and doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return Counter((i, len(sets[k]), least.get(root(k), i) if sets[k] else i)
                   for k, (i, _) in enumerate(texts))


def test_near_duplicates(spark, odd, texts):
    found = queries.near_duplicate_groups(spark, odd)
    assert rows(found, "n_shingles", "component_id") == groups_by_definition(texts, 2)


def test_similar_documents(spark, odd, texts):
    found = queries.similar_document_groups(spark, odd)
    assert rows(found, "n_shingles", "component_id") == groups_by_definition(texts, 5)


def test_repeated_passages(spark, odd, texts):
    data, length = [(i, (t or "").encode()) for i, t in texts], 400
    counts = Counter(hash(t[i:i + length]) for _, t in data for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, text in data:
        kept, spans, end = bytearray(), 0, 0  # end: of the last repeated string
        for i, byte in enumerate(text):
            if i + length <= len(text) and counts[hash(text[i:i + length])] > 1:
                spans += i > end or not end  # one that starts right at the end joins on
                end = i + length
            if i >= end:
                kept.append(byte)
        expected[doc_id, len(text), len(text) - len(kept), spans,
                 hashlib.sha256(kept).hexdigest()] += 1
    assert rows(queries.without_repeated_passages(spark, odd), "n_bytes", "n_removed", "n_spans",
                "kept_sha256") == expected
