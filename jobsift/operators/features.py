"""Hashed bigram TF-IDF features of posting texts.

Vectors are kept sparse, as rows ``(job_id, bucket, tf, weight)`` with one row
per posting and non-empty bucket. The IDF table has one row per bucket, so it
is bounded by ``num_buckets`` and always broadcast.

``idf = ln((N + 1) / (df + 1))`` where N counts *all* postings, those without
a single bigram included, and df counts postings having the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.session import reuse
from jobsift.functions.text import bigrams, clean_text, md5_bucket, remove_stop_words, tokenize

NUM_BUCKETS = 350


def _filtered_tokens(postings: DataFrame, text_col: str, stop_words) -> DataFrame:
    raw = postings.withColumn("_raw_tokens", tokenize(clean_text(F.col(text_col))))
    return raw.withColumn("tokens", remove_stop_words(F.col("_raw_tokens"), stop_words)).drop("_raw_tokens")


def with_terms(postings: DataFrame, text_col: str = "text", stop_words=None) -> DataFrame:
    """Add ``tokens`` (stop words removed) and ``bigrams``."""
    return _filtered_tokens(postings, text_col, stop_words).withColumn("bigrams", bigrams(F.col("tokens")))


def _exploded_bigrams(postings: DataFrame, stop_words, distinct: bool = False) -> DataFrame:
    """``(job_id, bigram)`` rows; the pair array is built inside the generator."""
    tokens = _filtered_tokens(spread_by_key(postings.select("job_id", "text"), "job_id"), "text", stop_words)
    pairs = bigrams(F.col("tokens"))
    if distinct:
        pairs = F.array_distinct(pairs)
    return tokens.select("job_id", F.explode(pairs).alias("bigram"))


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on a unique key over the session's shuffle partitions.

    Text featurization costs CPU per byte far above what adaptive execution
    assumes when it merges small shuffle outputs, so the postings are spread
    explicitly: every core gets a share of the texts, and a unique key cannot
    skew.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key)


def term_counts(postings: DataFrame, num_buckets: int = NUM_BUCKETS, stop_words=None) -> DataFrame:
    """``(job_id, bucket, tf)``: bigram occurrences per posting and bucket.

    Each ``job_id`` comes in one row, so its counts are finished there: equal buckets stand
    together in the sorted array, and a run's length is the count. Nothing is grouped over
    rows, so a task needs memory for one text, however many it reads.
    """
    tokens = _filtered_tokens(spread_by_key(postings.select("job_id", "text"), "job_id"), "text", stop_words)
    buckets = F.transform(bigrams(F.col("tokens")), lambda b: md5_bucket(b, num_buckets))
    rows = tokens.select("job_id", F.sort_array(buckets).alias("_buckets"))
    at = F.col("_buckets")
    # The last place of each run; the one before it ends the run before.
    ends = F.filter(F.transform(at, lambda b, i: F.when(~b.eqNullSafe(F.get(at, i + 1)), i)), lambda i: i.isNotNull())
    runs = rows.withColumn("_ends", ends)
    counts = F.transform(
        "_ends",
        lambda end, k: F.struct(
            F.get(at, end).alias("bucket"), (end - F.coalesce(F.get("_ends", k - 1), F.lit(-1))).cast("bigint").alias("tf")
        ),
    )
    return runs.select("job_id", F.inline(counts))


def posting_count(postings: DataFrame) -> Column:
    """Scalar subquery: the number of postings (N of the IDF)."""
    return postings.select(F.count(F.lit(1))).scalar()


def fit_idf(tf: DataFrame, n_docs: Column) -> DataFrame:
    """``(bucket, df, idf, n_docs)`` for every bucket present in some posting."""
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    n = n_docs.cast("bigint")
    return df.select(
        "bucket",
        "df",
        F.log((n + F.lit(1)) / (F.col("df") + F.lit(1))).alias("idf"),
        n.alias("n_docs"),
    )


def apply_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(job_id, bucket, tf, weight)`` with weight = tf * idf."""
    # One row per hash bucket: bounded by the feature width.
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "job_id", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def featurize(postings: DataFrame, num_buckets: int = NUM_BUCKETS, stop_words=None):
    """Fit IDF on all ``postings`` and return ``(features, idf)``.

    The term counts feed both the IDF and the weights, so they are
    materialized once.
    """
    tf = reuse(term_counts(postings, num_buckets, stop_words))
    idf = fit_idf(tf, posting_count(postings))
    return apply_idf(tf, idf), idf


def bigram_document_frequency(postings: DataFrame, stop_words=None) -> DataFrame:
    """``(bigram, df)``: postings containing each bigram at least once."""
    distinct_grams = _exploded_bigrams(postings, stop_words, distinct=True)
    return distinct_grams.groupBy("bigram").agg(F.count(F.lit(1)).alias("df"))


def to_ml_vectors(features: DataFrame, num_buckets: int = NUM_BUCKETS, weight: str = "weight") -> DataFrame:
    """``(job_id, features)`` with MLlib dense vectors, for use with ``pyspark.ml``
    estimators (for example ``BucketedRandomProjectionLSH``)."""
    from pyspark.ml.functions import array_to_vector

    per_job = features.groupBy("job_id").agg(F.map_from_entries(F.collect_list(F.struct("bucket", weight))).alias("_m"))
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(num_buckets - 1)),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i).cast("double"), F.lit(0.0)),
    )
    return per_job.select("job_id", array_to_vector(dense).alias("features"))
