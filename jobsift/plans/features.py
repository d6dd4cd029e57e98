"""Feature jobs: the hashed bigram TF-IDF representation of posting texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions.text import clean_text
from jobsift.operators import features as FT
from jobsift.operators import keywords as K
from jobsift.operators import postings as P
from jobsift.session import reuse
from jobsift.sources import tables
from jobsift.sources.runs import Run


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dedup_postings(tables.sightings(spark, data_dir))


def _shared_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings materialized once, for jobs that read them twice (texts and N)."""
    return reuse(_postings(spark, data_dir))


def clean_posting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting's text as lower-case ASCII words separated by single spaces."""
    return _postings(spark, data_dir).select("job_id", clean_text(F.col("text")).alias("clean_text"))


def posting_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens (stop words removed) and ordered bigrams of each posting."""
    return FT.with_terms(_postings(spark, data_dir).select("job_id", "text")).select("job_id", "tokens", "bigrams")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.term_counts(_postings(spark, data_dir))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = _shared_postings(spark, data_dir)
    return FT.fit_idf(FT.term_counts(postings), FT.posting_count(postings))


def featurize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = FT.featurize(_shared_postings(spark, data_dir))
    return features


def frequent_bigrams(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` bigrams present in the most postings, ties by bigram (UTF-8 byte order).

    The top-n is taken with ``row_number() <= n``, which Spark plans as a
    per-task limit before the single final ranking, so only n rows per task
    travel.
    """
    postings = _shared_postings(spark, data_dir)
    df = FT.bigram_document_frequency(postings)
    order = Window.orderBy(F.col("df").desc(), F.col("bigram").cast("binary"))
    top = df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "bigram",
        "df",
        (F.col("df") / FT.posting_count(postings)).alias("share"),
    )


def keyword_search(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Index the words of all postings and look up the roles of the configured searches, best matches first.

    The index stays under ``index_dir`` (by default in the warehouse). For further queries,
    pass its tables ``words`` and ``totals`` (``jobsift.sources.runs.read_current``) to
    ``jobsift.operators.keywords.search``.
    """
    run = Run(spark, index_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/jobsift/keywords", settings=data_dir)
    postings = _shared_postings(spark, data_dir)
    index = run.write("words", lambda: K.word_index(postings))
    totals = run.write("totals", lambda: K.index_totals(postings, index))
    run.finish()
    return K.search(index, totals, tables.searches(spark, data_dir), "role")
