"""Ranked region lists for every day of a past range, in one pass.

The list for day A must be computed from the valid sightings dated on or
before A alone: postings, job_ids, the IDF and the exemplar lookups as they
were that day. Recomputing the daily job once per day repeats all work; this
job instead gives every intermediate an ``as_of`` column.

* Numbering sightings in (date, delivered_at, record_id) order and keeping
  those dated <= A keeps a prefix of the numbers, so a posting's job_id on day
  A is the global number of its latest sighting dated <= A.
* A posting's *version* on day d is its last sighting of that day; it holds
  from d until the posting's next sighting day. Day A uses the version holding
  on A.
* Document frequencies per day come from interval events: each version adds
  its buckets on the first day it holds and removes them after the last, and a
  running sum over days gives df(A, bucket). The event table has one row per
  version and bucket, and the running sums run over a (bucket x day) table.
  N(A), the postings first seen by A, is a running count the same way.
* Only the candidates of each day (first seen within the horizon) and the
  exemplar postings are expanded per day, so the per-day rows are bounded by
  the lists themselves.
* Each distinct text is featurized once, whichever versions share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.titles import COVERED_STATES, is_relevant_title, region_of_state
from jobsift.operators import features as FT
from jobsift.operators import scoring as S
from jobsift.operators.numbering import number_by_segments
from jobsift.operators.postings import (
    POSTING_KEY,
    number_sightings,
    valid_sightings,
    with_posting_key,
)
from jobsift.session import reuse

BACKFILL_COLUMNS = ("as_of", "region", "rank", "job_id", "date", "score")


def _days(start: Column, end: Column) -> Column:
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def _text_key(text: Column) -> Column:
    """A digest that stands for a text; no text is not the same as an empty one."""
    return F.when(text.isNull(), F.lit("null")).otherwise(F.sha2(text, 256))


def posting_versions(sightings: DataFrame, end: Column) -> DataFrame:
    """One row per posting and sighting day up to ``end``: the day's last sighting.

    Columns: posting key, ``date`` (the day), ``job_id`` (that sighting's
    number), ``text_key``, ``first_date``, ``valid_to`` (the day before the
    posting's next sighting day, or ``end``). The texts themselves are too wide
    to be joined and sorted with the versions.
    """
    valid = valid_sightings(sightings, distinct_records=False).where(F.col("date") <= end)
    numbers = number_sightings(valid).select("record_id", "job_number")
    keyed = with_posting_key(valid).withColumn("text_key", _text_key(F.col("text")))
    per_day = keyed.groupBy(*POSTING_KEY, "date").agg(
        F.max_by(F.struct("record_id", "text_key"), F.struct("delivered_at", "record_id")).alias("_last")
    )
    by_posting = Window.partitionBy(*POSTING_KEY).orderBy("date")
    everything = Window.partitionBy(*POSTING_KEY)
    versions = per_day.join(numbers, F.col("_last.record_id") == numbers["record_id"]).select(
        *POSTING_KEY,
        "date",
        F.col("job_number").alias("job_id"),
        F.col("_last.text_key").alias("text_key"),
    )
    return (
        versions.withColumn("first_date", F.min("date").over(everything))
        .withColumn("_next", F.lead("date").over(by_posting))
        .withColumn("valid_to", F.coalesce(F.date_sub(F.col("_next"), 1), end))
        .drop("_next")
    )


def _text_counts(versions: DataFrame, sightings: DataFrame) -> DataFrame:
    """``(text_key, bucket, tf)`` for each distinct version text."""
    texts = sightings.select(_text_key(F.col("text")).alias("text_key"), "text").dropDuplicates(["text_key"])
    keyed = texts.join(versions, "text_key", "left_semi").withColumn("job_id", F.col("text_key"))
    return FT.term_counts(keyed).withColumnRenamed("job_id", "text_key")


def _holding_days(versions: DataFrame, start: Column, end: Column) -> DataFrame:
    """Versions with ``lo``/``hi``: the days of [start, end] on which each holds."""
    lo = F.greatest(F.col("date"), start)
    hi = F.least(F.col("valid_to"), end)
    return versions.withColumn("lo", lo).withColumn("hi", hi).where(F.col("lo") <= F.col("hi"))


def daily_idf(versions: DataFrame, text_tf: DataFrame, start: Column, end: Column) -> DataFrame:
    """``(as_of, bucket, idf)`` for every day of the range and bucket present that day."""
    held = _holding_days(versions, start, end).select("text_key", "lo", "hi")
    presence = held.join(text_tf.select("text_key", "bucket"), "text_key")
    events = presence.select("bucket", F.col("lo").alias("day"), F.lit(1).alias("delta")).unionByName(
        presence.select("bucket", F.date_add(F.col("hi"), 1).alias("day"), F.lit(-1).alias("delta"))
    )
    deltas = events.where(F.col("day") <= end).groupBy("bucket", "day").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    df_by_change = deltas.withColumn("df", F.sum("delta").over(running)).select("bucket", "day", "df")
    # Spread each change forward to the next change (one row per bucket and day).
    next_change = Window.partitionBy("bucket").orderBy("day")
    spans = df_by_change.withColumn(
        "_until", F.coalesce(F.date_sub(F.lead("day").over(next_change), 1), end)
    ).select("bucket", "df", F.explode(_days(F.col("day"), F.col("_until"))).alias("as_of"))
    firsts = versions.select(*POSTING_KEY, "first_date").dropDuplicates(list(POSTING_KEY))
    per_first = firsts.groupBy("first_date").agg(F.count(F.lit(1)).alias("_n"))
    # A posting counts from its first day on: N(A) is a running count over the
    # days of the range (postings first seen before it count from its start).
    arrivals = per_first.where(F.col("first_date") <= end).select(
        F.greatest(F.col("first_date"), start).alias("as_of"), "_n"
    )
    calendar = versions.sparkSession.range(1).select(F.explode(_days(start, end)).alias("as_of"), F.lit(0).alias("_n"))
    by_day = arrivals.unionByName(calendar).groupBy("as_of").agg(F.sum("_n").alias("_n"))
    # One row per day of the range.
    n_by_day = by_day.select(
        "as_of", F.sum("_n").over(Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)).alias("n_docs")
    )
    return (
        spans.where(F.col("df") > 0)
        .join(F.broadcast(n_by_day), "as_of")
        .select(
            "as_of",
            "bucket",
            F.log((F.col("n_docs") + F.lit(1)) / (F.col("df") + F.lit(1))).alias("idf"),
        )
    )


def _versions_on_days(versions: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row per version and day of [start, end] it holds on."""
    held = _holding_days(versions, start, end)
    return held.withColumn("as_of", F.explode(_days(F.col("lo"), F.col("hi")))).drop("lo", "hi")


def daily_exemplar_matches(versions: DataFrame, exemplars: DataFrame, start: Column, end: Column) -> DataFrame:
    """``(as_of, exemplar_id, job_id, text_key)``: each active exemplar's posting per day.

    Fails with an error naming the exemplar and day when an active exemplar
    matches no posting that day.
    """
    active = exemplars.where(F.col("active")).select(
        "exemplar_id", F.col("title").alias("_e_t"), F.col("company").alias("_e_c"), F.col("state").alias("_e_s")
    )
    cond = (
        (versions["title"] == active["_e_t"])
        & (versions["company"] == active["_e_c"])
        & (versions["state"] == active["_e_s"])
    )
    # The exemplar table is a short, hand-kept list.
    matched = _versions_on_days(versions.join(F.broadcast(active), cond), start, end)
    best = matched.groupBy("as_of", "exemplar_id").agg(
        F.min_by(F.struct("job_id", "text_key"), F.col("job_id")).alias("_m")
    )
    expected = active.select("exemplar_id", "_e_t", "_e_c", "_e_s", F.explode(_days(start, end)).alias("as_of"))
    checked = expected.join(best, ["as_of", "exemplar_id"], "left")
    message = F.format_string(
        "active exemplar %s (%s, %s, %s) matches no posting as of %s",
        F.col("exemplar_id").cast("string"),
        F.col("_e_t"),
        F.col("_e_c"),
        F.col("_e_s"),
        F.col("as_of").cast("string"),
    )
    job_id = F.when(F.col("_m").isNull(), F.raise_error(message).cast("bigint")).otherwise(F.col("_m.job_id"))
    return checked.select("as_of", "exemplar_id", job_id.alias("job_id"), F.col("_m.text_key").alias("text_key"))


def ranked_history(
    sightings: DataFrame,
    exemplars: DataFrame,
    start: Column,
    end: Column,
    horizon_days: int = 14,
) -> DataFrame:
    """``(as_of, region, rank, job_id, date, score)`` for every day of [start, end]."""
    versions = reuse(posting_versions(sightings, end))
    text_tf = reuse(_text_counts(versions, sightings))
    idf = reuse(daily_idf(versions, text_tf, start, end))

    candidates_v = versions.where(
        is_relevant_title(F.col("title")) & F.col("state").isin(*COVERED_STATES)
    ).withColumn("region", region_of_state(F.col("state")))
    on_days = _versions_on_days(candidates_v, start, end).where(
        F.col("first_date") >= F.date_sub(F.col("as_of"), horizon_days)
    )
    cands = on_days.select("as_of", "region", "job_id", F.col("first_date").alias("date"), "text_key")

    ex = daily_exemplar_matches(versions, exemplars, start, end)
    ex_jobs = ex.select("as_of", F.col("job_id").alias("ex_job"), "text_key").distinct()
    n_ex = ex_jobs.groupBy("as_of").agg(F.count(F.lit(1)).alias("_n_ex"))

    def weights(rows: DataFrame, id_col: str) -> DataFrame:
        tf = rows.select("as_of", id_col, "text_key").join(text_tf, "text_key")
        return tf.join(idf, ["as_of", "bucket"]).select(
            "as_of", id_col, "bucket", (F.col("tf") * F.col("idf")).alias("w")
        )

    cw = weights(cands, "job_id")
    # Exemplar vectors: at most (days x active exemplars x feature width) rows.
    ew = F.broadcast(weights(ex_jobs, "ex_job").withColumnRenamed("w", "w_e"))
    c_norm = cw.groupBy("as_of", "job_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_n_c"))
    e_norm = ew.groupBy("as_of", "ex_job").agg(F.sqrt(F.sum(F.col("w_e") * F.col("w_e"))).alias("_n_e"))
    dots = cw.join(ew, ["as_of", "bucket"]).groupBy("as_of", "job_id", "ex_job").agg(
        F.sum(F.col("w") * F.col("w_e")).alias("_dot")
    )
    pct = (
        dots.join(c_norm, ["as_of", "job_id"])
        .join(F.broadcast(e_norm), ["as_of", "ex_job"])
        .select(
            "as_of",
            "job_id",
            S.percent(F.when(F.col("_n_c") * F.col("_n_e") > 0, F.col("_dot") / (F.col("_n_c") * F.col("_n_e")))).alias(
                "pct"
            ),
        )
    )
    sums = pct.groupBy("as_of", "job_id").agg(F.sum("pct").alias("_sum"))
    scored = (
        cands.join(sums, ["as_of", "job_id"], "left")
        .join(F.broadcast(n_ex), "as_of")
        .withColumn("score", F.coalesce(F.col("_sum"), F.lit(0)).cast("double") / F.col("_n_ex"))
    )
    ranked = number_by_segments(
        scored,
        "rank",
        segment_cols=["date"],
        segment_order=[F.col("date").desc()],
        row_order=[F.col("score").desc(), F.col("job_id").asc()],
        group_cols=["as_of", "region"],
    )
    return ranked.select(
        "as_of", "region", F.col("rank").cast("int").alias("rank"), "job_id", "date", "score"
    )
