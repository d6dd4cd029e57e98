"""Sentences that many companies share, such as notices on equal chances.

They say nothing about a job, but make unlike postings look alike. A text is cut into
sentences after each ``.``, ``!``, ``?`` or ``;`` that a space follows; what many distinct
companies use word for word counts as boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sentences(text: Column) -> Column:
    """Sentences of a text in order, trimmed of spaces, without empty ones; null for null."""
    pieces = F.split(text, r"(?<=[.!?;])(?= )")
    return F.filter(F.transform(pieces, lambda s: F.trim(s)), lambda s: s != "")


def shared_sentences(postings: DataFrame, min_companies: int = 5) -> DataFrame:
    """``(sentence, companies)``: sentences in postings of at least ``min_companies`` distinct companies.

    Postings without a company don't count.
    """
    used = postings.where(F.col("company").isNotNull()).select("company", F.explode(F.array_distinct(sentences(F.col("text")))).alias("sentence"))
    # Each company once per sentence before the count, so a common sentence makes no large group.
    counts = used.distinct().groupBy("sentence").agg(F.count(F.lit(1)).alias("companies"))
    return counts.where(F.col("companies") >= min_companies)


def without_sentences(postings: DataFrame, shared: DataFrame) -> DataFrame:
    """Postings with the ``shared`` sentences cut out of ``text``, and ``removed``, how many went.

    Only the places of shared sentences are shuffled, not the texts around them.
    """
    placed = postings.select("job_id", F.posexplode(sentences(F.col("text"))).alias("_at", "sentence"))
    hits = placed.join(shared.select("sentence"), "sentence", "left_semi").groupBy("job_id").agg(F.collect_list("_at").alias("_hits"))
    marked = postings.join(hits, "job_id", "left").withColumn("_hits", F.coalesce("_hits", F.array().cast("array<int>")))
    # A text that loses nothing is joined anew as well, so that all texts are compared in one form.
    kept = F.filter(sentences(F.col("text")), lambda _, i: ~F.array_contains("_hits", i))
    return marked.withColumns({"removed": F.size("_hits").cast("long"), "text": F.array_join(kept, " ")}).drop("_hits")
