"""Reading corpus tables, and small helpers that every operator shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text, F.lit("")).cast("binary")


def packed(df: DataFrame) -> Column:
    """The whole row as one struct, so that working columns can't clash with its own."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row, however often later steps use them.

    The optimiser copies a plain column's expression to wherever it is used, also into
    functions that run for each element of an array.  It doesn't do so across a generator,
    here one that makes one row of each.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet to the shared folder and read again.

    Cuts lineage like a checkpoint, in far less space when values repeat.
    """
    path = run_folder(df.sparkSession, "table")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
