"""Dropping boilerplate lines by their templates.

Lines descend a tree of fixed depth, as log parsers build it: first by their number of words,
then by their leading words, with anything that holds a digit replaced by a mark.  Within a leaf,
words that many documents have at the same place are constant and all others are variable
fields; a line's constants make its template.  Lines are dropped when their template recurs
across documents.

Copies of one document would make all its lines recur.  Documents therefore count by a sketch,
which copies share, and a template counts once for each sketch.  The sketch is one sentence of the
document's other lines, drawn by its hash, long ones more often: mostly one of the document's own
text, not of another line that unrelated documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.decontamination import text_key
from postpulse.llm.tables import packed, stored, with_computed
from postpulse.session import checkpoint_root

FIELD = "<*>"
#: A word that holds a digit, tried only where a word starts.
_VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _drawn_sentence(line: Column) -> Column:
    """One sentence of a line and its rank, the least of all; a sentence's chance is its length."""
    def ranked(sentence: Column) -> Column:
        hashed = F.xxhash64(sentence)
        chance = (F.shiftrightunsigned(hashed, 11) + 1) / F.lit(float(1 << 53))
        return F.struct((-F.ln(chance) / F.length(sentence)).alias("rank"), hashed.alias("hash"))

    sentences = F.filter(F.split(line, r"[.!?]+\s*"), lambda x: F.length(F.btrim(x)) > 0)
    return F.array_min(F.transform(sentences, ranked))


def _masked_lines(documents: DataFrame, text_column: str) -> DataFrame:
    """text_key, lines (with variable words masked, each with its drawn sentence) and the two least
    of these sentences."""
    text = F.col("text")
    masked = F.when(text.rlike("[0-9]"), F.regexp_replace(text, _VARIABLE, F.lit(FIELD))).otherwise(text)
    rows = documents.select(text_key(text_column).alias("text_key"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    lines = F.transform(F.split(masked, "\n"), lambda x: F.struct(
        x.alias("line"), _drawn_sentence(x).alias("drawn")))
    rows = with_computed(rows, lines=lines).drop("text")
    rows = with_computed(rows, least=F.array_min("lines.drawn"))
    return rows.withColumn("second", F.array_min(F.filter(
        "lines.drawn", lambda x: x.isNotNull() & (x != F.col("least")))))


def recurring_lines(documents: DataFrame, text_column: str = "text", leading: int = 3,
                    least_words: int = 4, least_documents: int = 10,
                    constant_share: float = 0.6) -> DataFrame:
    """Positions of boilerplate lines: text_key, places (from 0), for texts that have any.

    A line counts if it has ``least_words`` words.  A template recurs when documents with
    ``least_documents`` different sketches have it and at least ``constant_share`` of its
    words are constant.
    """
    checkpoint_root(documents.sparkSession)
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    lines = (_masked_lines(documents, text_column)
             .select("text_key", "least", "second", F.posexplode("lines").alias("place", "entry"))
             .select("text_key", "place", "entry.line",
                     F.when(F.col("entry.drawn") == F.col("least"), F.col("second.hash"))
                     .otherwise(F.col("least.hash")).alias("sketch"))
             .withColumn("line", F.btrim("line")).withColumn("n", spaces + 1)
             .where(F.col("n") >= least_words)
             .withColumns({"leaf": F.xxhash64("n", F.substring_index("line", " ", leading)),
                           "line_key": F.xxhash64("n", "line")}))
    placed = lines.select("text_key", "sketch", "place", "leaf", "line_key").checkpoint()

    def recurring(rows: DataFrame, key: str) -> DataFrame:
        return (rows.select(key, "sketch").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= least_documents).select(key))

    busy = placed.join(recurring(placed, "leaf"), "leaf").checkpoint()
    # Written as a table, its size is known, and the lines needn't be shuffled to join a small one.
    wanted = stored(busy.groupBy("line_key").agg(F.first("leaf").alias("leaf")))
    distinct_lines = (lines.select("line_key", "line", "n")
                      .join(wanted, "line_key").dropDuplicates(["line_key"]))
    words = (distinct_lines.select("line_key", "leaf", "n",
                                   F.posexplode(F.split("line", " ")).alias("at", "word"))
             .select("line_key", "n", F.xxhash64("leaf", "at", "word").alias("slot")).checkpoint())
    sketches = busy.select("line_key", "sketch").distinct()
    constant = recurring(words.select("line_key", "slot").join(sketches, "line_key"), "slot")
    templates = (words.join(constant, "slot").groupBy("line_key", "n")
                 .agg(F.count(F.lit(1)).alias("constants"),
                      F.xxhash64(F.sort_array(F.collect_list("slot"))).alias("template"))
                 .where(F.col("constants") >= constant_share * F.col("n"))
                 .select("line_key", "template"))
    templated = busy.select("text_key", "sketch", "place", "line_key").join(templates, "line_key")
    return (templated.join(recurring(templated, "template"), "template")
            .groupBy("text_key").agg(F.collect_set("place").alias("places")))


def drop_recurring_lines(documents: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents without their boilerplate lines, with all their columns, in any order.

    A document made only of such lines keeps them all, so that no text is emptied.  Null and
    empty texts stay as they are, and equal texts lose the same lines.
    """
    return (_with_places(documents, text_column, options)
            .select("row", _kept_text(F.col(f"row.`{text_column}`")).alias("text"))
            .select(*[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`")
                      for c in documents.columns]))


def count_recurring_lines(documents: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", **options) -> DataFrame:
    """One row per document: id, n_lines, n_dropped and the text that is left."""
    text = F.col(f"row.`{text_column}`")
    kept = with_computed(_with_places(documents, text_column, options), kept=_kept_text(text))
    n_lines, n_kept = [F.size(F.split(F.coalesce(x, F.lit("")), "\n")) for x in (text, F.col("kept"))]
    return kept.select(F.col(f"row.`{id_column}`").alias(id_column), n_lines.alias("n_lines"),
                       (n_lines - n_kept).alias("n_dropped"),
                       F.col("kept").alias(text_column))


def _with_places(documents: DataFrame, text_column: str, options: dict) -> DataFrame:
    rows = documents.select(packed(documents).alias("row"), text_key(text_column).alias("text_key"))
    return rows.join(recurring_lines(documents, text_column, **options), "text_key", "left")


def _kept_text(text):
    rest = F.array_join(F.filter(F.split(text, "\n"),
                                 lambda line, i: ~F.array_contains(F.col("places"), i)), "\n")
    return F.when(F.col("places").isNull() | (F.length(F.btrim(rest)) == 0), text).otherwise(rest)
