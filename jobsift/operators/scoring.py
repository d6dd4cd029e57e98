"""Similarity of postings to hand-picked exemplar postings.

Exemplars are looked up by exact title, company and state (the city is not
part of the lookup); of several matching postings the lowest job_id wins. A
posting's score against one exemplar is ``floor(100 * cosine + 1e-9)``, the
cosine of their TF-IDF vectors (null, scoring 0, when either is all zero). Its
overall score is the unweighted mean of those integer scores over the distinct
exemplar postings; truncating each pair before averaging is deliberate.

The exemplar side is bounded by the exemplar table (a handful of rows) times
the feature width, so it is broadcast and every posting is scored where it
lies: the dot products are a broadcast join on ``bucket`` followed by a
per-posting aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = 1e-9


def exemplar_matches(postings: DataFrame, exemplars: DataFrame) -> DataFrame:
    """``(exemplar_id, job_id, matches)`` for each active exemplar.

    The job fails with an error naming the exemplar when an active one matches
    no posting.
    """
    active = exemplars.where(F.col("active")).select(
        "exemplar_id",
        F.col("title").alias("_e_title"),
        F.col("company").alias("_e_company"),
        F.col("state").alias("_e_state"),
    )
    p = postings.select("job_id", "title", "company", "state")
    cond = (
        (p["title"] == active["_e_title"])
        & (p["company"] == active["_e_company"])
        & (p["state"] == active["_e_state"])
    )
    # The exemplar table is a short, hand-kept list.
    found = (
        p.join(F.broadcast(active), cond)
        .groupBy("exemplar_id")
        .agg(F.min("job_id").alias("job_id"), F.count(F.lit(1)).alias("matches"))
    )
    checked = active.select("exemplar_id", "_e_title", "_e_company", "_e_state").join(found, "exemplar_id", "left")
    message = F.format_string(
        "active exemplar %s (%s, %s, %s) matches no posting",
        F.col("exemplar_id").cast("string"),
        F.col("_e_title"),
        F.col("_e_company"),
        F.col("_e_state"),
    )
    job_id = F.when(F.col("job_id").isNull(), F.raise_error(message).cast("bigint")).otherwise(F.col("job_id"))
    return checked.select("exemplar_id", job_id.alias("job_id"), F.col("matches").cast("bigint").alias("matches"))


def confirmed_matches(postings: DataFrame, exemplars: DataFrame) -> DataFrame:
    """``exemplar_matches``, looked up at once.

    A job over these rows fails before it ranks anything, also if it reads no score. There
    is one row for each exemplar of a short, hand-kept list.
    """
    found = exemplar_matches(postings, exemplars)
    return postings.sparkSession.createDataFrame(found.collect(), found.schema)


def exemplar_vectors(features: DataFrame, matches: DataFrame) -> DataFrame:
    """``(job_id, bucket, weight)`` of the exemplar postings, each posting once."""
    ids = matches.select("job_id").distinct()
    return features.join(F.broadcast(ids), "job_id", "left_semi").select("job_id", "bucket", "weight")


def vector_norms(features: DataFrame) -> DataFrame:
    return features.groupBy("job_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def exemplar_id_array(matches: DataFrame) -> Column:
    """Scalar subquery: sorted distinct exemplar job_ids."""
    return matches.select(F.array_sort(F.collect_set("job_id"))).scalar()


def pair_scores(postings: DataFrame, features: DataFrame, matches: DataFrame) -> DataFrame:
    """``(job_id, exemplar_job_id, cosine, pct)`` for every posting and exemplar posting."""
    ex_vec = exemplar_vectors(features, matches).select(
        F.col("job_id").alias("exemplar_job_id"), "bucket", F.col("weight").alias("_w_e")
    )
    ex_norm = vector_norms(ex_vec.withColumnRenamed("exemplar_job_id", "job_id").withColumnRenamed("_w_e", "weight"))
    ex_norm = ex_norm.select(F.col("job_id").alias("exemplar_job_id"), F.col("norm").alias("_n_e"))
    ids = postings.select("job_id")
    feats = features.join(ids, "job_id", "left_semi")
    # Exemplar vectors: at most (active exemplars x feature width) rows.
    dots = (
        feats.join(F.broadcast(ex_vec), "bucket")
        .groupBy("job_id", "exemplar_job_id")
        .agg(F.sum(F.col("weight") * F.col("_w_e")).alias("_dot"))
    )
    norms = vector_norms(feats).withColumnRenamed("norm", "_n_p")
    pairs = ids.select("job_id", F.explode(exemplar_id_array(matches)).alias("exemplar_job_id"))
    scored = (
        pairs.join(norms, "job_id", "left")
        .join(F.broadcast(ex_norm), "exemplar_job_id", "left")
        .join(dots, ["job_id", "exemplar_job_id"], "left")
    )
    cosine = _cosine(F.coalesce(F.col("_dot"), F.lit(0.0)), F.col("_n_p") * F.col("_n_e"))
    return scored.select(
        "job_id",
        "exemplar_job_id",
        cosine.alias("cosine"),
    ).withColumn("pct", percent(F.col("cosine")))


def _cosine(dot: Column, norm_product: Column) -> Column:
    """dot / norm product; null when either vector is all zero (or absent)."""
    return F.when(norm_product > 0, dot / norm_product)


def percent(cosine: Column) -> Column:
    """Integer percent of a cosine, truncated; 0 for null."""
    return F.coalesce(F.floor(F.lit(100.0) * cosine + F.lit(_EPS)).cast("int"), F.lit(0))


def mean_scores(postings: DataFrame, features: DataFrame, matches: DataFrame) -> DataFrame:
    """``(job_id, score)``: mean integer percent over the distinct exemplar postings.

    Pairs that share no bucket contribute 0, so only overlapping pairs are
    formed: sum of their percents over the exemplar count.
    """
    ex_vec = exemplar_vectors(features, matches).select(
        F.col("job_id").alias("exemplar_job_id"), "bucket", F.col("weight").alias("_w_e")
    )
    ex_norm = (
        ex_vec.groupBy("exemplar_job_id")
        .agg(F.sqrt(F.sum(F.col("_w_e") * F.col("_w_e"))).alias("_n_e"))
    )
    ids = postings.select("job_id")
    feats = features.join(ids, "job_id", "left_semi")
    per_posting = feats.join(F.broadcast(ex_vec), "bucket").groupBy("job_id", "exemplar_job_id").agg(
        F.sum(F.col("weight") * F.col("_w_e")).alias("_dot")
    )
    norms = vector_norms(feats).withColumnRenamed("norm", "_n_p")
    pct = (
        per_posting.join(norms, "job_id")
        .join(F.broadcast(ex_norm), "exemplar_job_id")
        .select("job_id", percent(_cosine(F.col("_dot"), F.col("_n_p") * F.col("_n_e"))).alias("pct"))
    )
    n_ex = matches.select(F.countDistinct("job_id")).scalar()
    sums = pct.groupBy("job_id").agg(F.sum("pct").alias("_sum"))
    return ids.join(sums, "job_id", "left").select(
        "job_id", (F.coalesce(F.col("_sum"), F.lit(0)).cast("double") / n_ex).alias("score")
    )
