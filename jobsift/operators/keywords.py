"""Keyword search over postings by an inverted index.

The index has one row for each word of each posting, with how often it occurs there. It is
written in ranges of (word, posting), so a very common word is spread over several files.
Searches need the index alone, never the texts.

Matches are scored by BM25: rare words count more, repeats count less each time, and long
postings need more of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import clean_text, tokenize
from jobsift.operators.numbering import add_quantile_slices, number_by_segments
from jobsift.session import reuse

SATURATION = 1.2  # how soon repeats of a word stop to count
LENGTH_WEIGHT = 0.75  # 0: length doesn't matter, 1: scores are per word


def words(text: Column) -> Column:
    """The lower-case words of a text in order; null has none."""
    return F.filter(tokenize(clean_text(text)), lambda w: w != "")


def word_index(postings: DataFrame) -> DataFrame:
    """``word, job_id, tf, length``: the words of each posting's title and text, and its length in words."""
    whole = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))
    split = postings.select("job_id", words(whole).alias("_words"))
    # A posting's words come from one row, so they are counted before the shuffle.
    each = split.select("job_id", F.size("_words").alias("length"), F.explode("_words").alias("word"))
    counted = each.groupBy("word", "job_id", "length").agg(F.count(F.lit(1)).alias("tf"))
    return counted.select("word", "job_id", "tf", "length").repartitionByRange("word", "job_id").sortWithinPartitions("word", "job_id")


def index_totals(postings: DataFrame, index: DataFrame) -> DataFrame:
    """One row: how many ``postings`` there are, those without words included, and their ``mean_length``."""
    total = index.select(F.sum("tf")).scalar()
    return postings.agg(F.count(F.lit(1)).alias("postings")).select("postings", (total / F.col("postings")).alias("mean_length"))


def search(index: DataFrame, totals: DataFrame, queries: DataFrame, query_col: str = "query") -> DataFrame:
    """``query_col, rank, job_id, score``: every posting that has all words of a query, best first.

    Repeated queries are answered once; one without words matches nothing. Scores are
    ranked by six decimals and then by ``job_id``.
    """
    asked = queries.select(query_col).distinct().withColumn("_words", F.array_distinct(words(F.col(query_col))))
    asked = asked.select(query_col, F.size("_words").alias("_asked"), F.explode("_words").alias("word"))
    found = reuse(index.join(asked.select("word").distinct(), "word", "left_semi"))
    frequencies = found.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n, mean = totals.select("postings").scalar(), totals.select("mean_length").scalar()
    rarity = F.log(1 + (n - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    weighted = asked.join(frequencies, "word").select(query_col, "_asked", "word", rarity.alias("_rarity"))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
    part = F.col("_rarity") * (SATURATION + 1) * F.col("tf") / (F.col("tf") + damping)
    matches = (
        found.join(weighted, "word")
        .groupBy(query_col, "job_id", "_asked")
        .agg(F.count(F.lit(1)).alias("_has"), F.sum(part).alias("score"))
        .where(F.col("_has") == F.col("_asked"))
    )
    scored = reuse(matches.select(query_col, "job_id", "score", F.round("score", 6).alias("_score")))
    # A query can match most postings: its matches are numbered in slices of their scores.
    sliced = add_quantile_slices(scored, query_col, -F.col("_score"))
    ranked = number_by_segments(sliced, "rank", ["_slice"], [F.col("_slice")], [F.desc("_score"), F.col("job_id")], [query_col])
    return ranked.select(query_col, F.col("rank").cast("int").alias("rank"), "job_id", "score")
