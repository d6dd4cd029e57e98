"""Words that set one class of postings apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_terms(postings: DataFrame, n: int = 25) -> DataFrame:
    """``(title_class, rank, word, share_in, share_out)``: each class's ``n`` most telling words.

    ``postings`` has ``title_class`` and ``tokens``. ``share_in`` is the share of the
    class's postings that hold the word, ``share_out`` that of all others (0 if there are
    none); words rank by the difference, then by word, and only those above 0 count.

    With P postings in all, A of the class, W with the word and a with both, the difference
    is (a P - W A) / (A (P - A)). Its denominator is the same for all words of a class, so
    words are ranked by the whole number above it and equal fractions stay equal.
    """
    words = postings.select("title_class", F.explode(F.array_distinct("tokens")).alias("word")).where(F.col("word") != "")
    inside = words.groupBy("title_class", "word").agg(F.count(F.lit(1)).alias("_a"))
    everywhere = inside.groupBy("word").agg(F.sum("_a").alias("_w"))
    # One row for each class, of which there are a handful.
    sizes = F.broadcast(postings.groupBy("title_class").agg(F.count(F.lit(1)).alias("_in")))
    total = postings.select(F.count(F.lit(1))).scalar()
    counted = inside.join(everywhere, "word").join(sizes, "title_class").withColumn("_all", total)
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    others = F.col("_all") - F.col("_in")
    ahead = F.when(others > 0, wide("_a") * wide("_all") - wide("_w") * wide("_in")).otherwise(wide("_a"))
    order = Window.partitionBy("title_class").orderBy(F.desc("_ahead"), "word")
    top = counted.withColumn("_ahead", ahead).where(F.col("_ahead") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    share_out = F.when(others > 0, (F.col("_w") - F.col("_a")) / others).otherwise(F.lit(0.0))
    return top.select("title_class", "rank", "word", (F.col("_a") / F.col("_in")).alias("share_in"), share_out.alias("share_out"))
