"""Finding passages of benchmark items in training documents by winnowing.

Every passage of ``window`` words is represented by the least hash of its k-grams, so two equal
passages always share that fingerprint, wherever they stand.  Neighbouring passages mostly share
theirs as well, which leaves few distinct fingerprints per document to join with those of the
items.  The hits are then extended: in the texts with a common fingerprint, the passages it stands
for are compared word by word.  An item shorter than a passage is compared as a whole, with
fingerprints for its own length.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import packed, with_computed
from postpulse.session import checkpoint_root

#: Words hold letters, digits and everything outside ASCII; the rest of ASCII separates them.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column | str) -> Column:
    """The words of a text as an array, with A-Z in lower case; none for a null text."""
    text = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(SEPARATORS))
    lowered = (F.when(F.length(text) == F.octet_length(text), F.lower(text))
               .otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower())))
    return F.when(F.length(text) > 0, F.split(lowered, _BETWEEN)
                  ).otherwise(F.array().cast("array<string>"))


def _starts(items: Column, run: int) -> Column:
    """Positions from 0 at which ``run`` elements in a row start; empty if there are none."""
    return F.when(F.size(items) >= run, F.sequence(F.lit(0), F.size(items) - run)
                  ).otherwise(F.array().cast("array<int>"))


def with_fingerprints(rows: DataFrame, sizes: list[int], words: str = "words") -> DataFrame:
    """Add, for each passage size n, ``marks_n``: the fingerprint of every n words in a row.

    It is the least hash of the passage's k-grams, where k is half of n.  Hashes are computed
    in a step of their own, so that each is computed once.
    """
    def grams(n: int) -> Column:
        k = (n + 1) // 2
        return F.transform(_starts(F.col(words), k), lambda i: F.xxhash64(
            F.lit(n), *[F.get(F.col(words), i + j) for j in range(k)]))

    def least(n: int) -> Column:
        run, hashes = n - (n + 1) // 2 + 1, F.col(f"_grams_{n}")
        if run == 1:
            return hashes
        return F.transform(_starts(hashes, run), lambda i: F.least(
            *[F.get(hashes, i + j) for j in range(run)]))

    hashed = with_computed(rows, **{f"_grams_{n}": grams(n) for n in sizes})
    return (with_computed(hashed, **{f"marks_{n}": least(n) for n in sizes})
            .drop(*[f"_grams_{n}" for n in sizes]))


def find_contamination(documents: DataFrame, items: DataFrame, text_column: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       window: int = 10) -> DataFrame:
    """One row per distinct text: text_key, n_words, n_hit and items.

    A word is hit when it lies in a passage of ``window`` words, or in a whole shorter item,
    that also occurs in an item.  ``items`` holds the ids of these items in string order.
    Words are compared in lower case (A-Z only).  Null and empty texts have no words; items
    without words match nothing.  The text_key of a document is ``text_key(text)``.
    """
    checkpoint_root(documents.sparkSession)
    item_words = (items.select(F.col(item_id).cast("string").alias("item"),
                               words_of(item_text).alias("words"))
                  .withColumn("size", F.least(F.size("words"), F.lit(window)))
                  .where("size > 0").checkpoint())
    sizes = sorted(r.size for r in item_words.select("size").distinct().collect())  # at most window
    if not sizes:
        return (documents.select(text_key(text_column).alias("text_key"),
                                 F.size(words_of(text_column)).cast("bigint").alias("n_words"))
                .distinct().withColumns({"n_hit": F.lit(0).cast("bigint"),
                                         "items": F.array().cast("array<string>")}))
    passages = _item_passages(item_words, sizes).checkpoint()
    texts = documents.select(text_key(text_column).alias("text_key"),
                             F.col(text_column).alias("text"))
    marks = [F.array_distinct(f"marks_{n}") for n in sizes]
    sketches = (with_fingerprints(with_computed(texts, words=words_of("text")), sizes)
                .select("text_key", F.size("words").cast("bigint").alias("n_words"),
                        F.concat(*marks).alias("marks")).checkpoint())
    hits = (sketches.select("text_key", F.explode("marks").alias("mark"))
            .join(passages.select("mark").distinct(), "mark")
            .groupBy("text_key").agg(F.collect_set("mark").alias("marks")))
    # The few texts with a common fingerprint, each once.
    suspects = (texts.join(hits, "text_key")
                .groupBy("text_key").agg(F.first("text").alias("text"), F.first("marks").alias("marks")))
    suspects = with_fingerprints(with_computed(suspects, words=words_of("text")), sizes)
    found = None
    for n in sizes:
        at_mark = (suspects.select("text_key", "marks", "words",
                                   F.posexplode(f"marks_{n}").alias("at", "mark"))
                   .where(F.array_contains("marks", F.col("mark")))
                   .select("text_key", "at", F.lit(n).alias("size"),
                           F.array_join(F.slice("words", F.col("at") + 1, n), " ").alias("passage")))
        found = at_mark if found is None else found.unionByName(at_mark)
    found = found.join(passages.select("passage").distinct(), "passage").checkpoint()
    spans = (found.groupBy("text_key")
             .agg(_covered(F.array_sort(F.collect_set(F.struct("at", "size")))).alias("n_hit")))
    named = (found.select("text_key", "passage").distinct().join(passages, "passage")
             .groupBy("text_key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (sketches.groupBy("text_key").agg(F.first("n_words").alias("n_words"))
            .join(spans.join(named, "text_key"), "text_key", "left")
            .select("text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def text_key(text: Column | str) -> Column:
    """A key that equal texts share; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _item_passages(words: DataFrame, sizes: list[int]) -> DataFrame:
    """Every passage of every item once: item, size, passage, mark."""
    parts = [with_fingerprints(words.where(F.col("size") == n), [n])
             .select("item", "size", "words", F.posexplode(f"marks_{n}").alias("at", "mark"))
             .select("item", "size", "mark",
                     F.array_join(F.slice("words", F.col("at") + 1, n), " ").alias("passage"))
             for n in sizes]
    return reduce(DataFrame.unionByName, parts).distinct()


def _covered(spans: Column) -> Column:
    """Number of words under spans (at, size) that are ordered by start."""
    def step(state, span):
        end = (span["at"] + span["size"]).cast("bigint")
        new = F.greatest(end - F.greatest(span["at"].cast("bigint"), state["end"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(end, state["end"]).alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("end")), step, lambda s: s["n"])


def drop_contaminated(documents: DataFrame, items: DataFrame, text_column: str = "text",
                      **options) -> DataFrame:
    """The documents without any hit, with all their columns; those without text stay."""
    found = find_contamination(documents, items, text_column, **options)
    rows = documents.select(packed(documents).alias("row"), text_key(text_column).alias("text_key"))
    return (rows.join(found.where("n_hit > 0").select("text_key"), "text_key", "left_anti")
            .select("row.*"))
