"""Exact duplicates by sorting the documents' contents.

Normalised texts are range-partitioned at sampled splitters and sorted, so equal
texts are neighbours; comparing each text with the one before it finds the groups,
and the smallest identifier of a group stays. Everything runs in Spark's own
operators: the sort spills to disk, and a lost task is simply run again.

A text with very many copies would fill one range. The most frequent texts (at most
``HOT_TEXTS``, found by counting digests) are therefore sorted in slices, and their
group totals come from the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_TEXTS = 1000  # rows of the only broadcast table
SLICE_ROWS = 100
HEAD = 32  # characters of a text in a range's bounds, which Spark samples to the driver


def normalized(text: Column) -> Column:
    """Text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every document which copy of its text stays.

    Returns one row per input row: the identifier, ``keep_id`` (smallest
    identifier with an equal text), ``group_size``, ``kept`` and ``text_sha256``.
    Null texts equal empty ones. Of rows that repeat an identifier and its text,
    one is kept. A null identifier sorts last, so it stays only where its group has
    no other. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_id"), normalized(F.col(text_col)).alias("_text"))
    texts = texts.withColumn("_digest", F.unhex(F.sha2("_text", 256)))
    hot = (
        texts.groupBy("_digest")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("_id").alias("_first"))
        .filter(F.col("_copies") > SLICE_ROWS)
        .orderBy(F.desc("_copies"), "_digest")
        .limit(HOT_TEXTS)
    )
    slices = F.ceil(F.col("_copies") / SLICE_ROWS)
    sliced = texts.join(F.broadcast(hot), "_digest", "left").withColumn(
        "_slice", F.coalesce(F.pmod(F.xxhash64("_id"), slices), F.lit(0))
    )
    # Head and digest order texts as fully as their whole contents would, at a fixed size.
    sliced = sliced.withColumn("_head", F.left("_text", F.lit(HEAD)))
    equal = Window.partitionBy("_head", "_digest", "_slice", "_text")
    in_order = equal.orderBy(F.col("_id").asc_nulls_last())
    found = sliced.repartitionByRange("_head", "_digest", "_slice").select(
        "_id",
        "_digest",
        F.row_number().over(in_order).alias("_place"),
        F.when(F.col("_copies").isNotNull(), F.col("_first")).otherwise(F.first("_id").over(in_order)).alias("keep_id"),
        F.coalesce("_copies", F.count(F.lit(1)).over(equal)).alias("group_size"),
    )
    return found.select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("_place") == 1) & F.col("_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )
