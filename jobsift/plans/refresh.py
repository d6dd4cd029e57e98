"""The scheduled daily run.

Rebuilds, from the whole sighting log, the postings table, the feature and IDF
tables, the two trend tables and the ranked region lists, publishes one HTML
page per region and returns the ranked rows. Every output is replaced whole
(tables) or per region (pages), so a rerun or a retry after a failure leaves
the same state as one clean run.

Outputs are Parquet datasets under one output folder (by default
``<spark.sql.warehouse.dir>/jobsift``, the shared warehouse on a cluster).
Later steps read the written postings, term-count and feature tables back
instead of recomputing them, which also cuts lineage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.titles import REGIONS, TITLE_CLASSES
from jobsift.operators import features as FT
from jobsift.operators import postings as P
from jobsift.operators import ranking as R
from jobsift.operators import reports as RP
from jobsift.operators import scoring as S
from jobsift.operators import trends as T
from jobsift.plans.common import BOARD_URL, date_param
from jobsift.session import reuse
from jobsift.sources import sinks, tables


def publish_region_reports(
    spark: SparkSession, data_dir: str, as_of=None, base_url: str = BOARD_URL, output_dir: str | None = None
) -> DataFrame:
    """Write one HTML page per region and return their lines (region, line_no, line)."""
    from jobsift.plans.ranking import rank_recent_postings

    ranked = rank_recent_postings(spark, data_dir, as_of)
    lines = reuse(RP.report_lines(ranked, base_url, F.current_timestamp()))
    RP.write_reports(lines, os.path.join(output_dir or default_output_dir(spark), "reports"))
    return lines


def default_output_dir(spark: SparkSession) -> str:
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "jobsift")


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    output_dir: str | None = None,
    base_url: str = BOARD_URL,
) -> DataFrame:
    """Run the daily refresh and return the ranked region lists."""
    out = output_dir or default_output_dir(spark)

    def path(name: str) -> str:
        return os.path.join(out, name)

    def write(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        sinks.replace_dataset(make(), path(name))
        return spark.read.parquet(path(name))

    sightings = tables.sightings(spark, data_dir)
    ranked = refresh_tables(sightings, tables.exemplars(spark, data_dir), as_of, write)
    RP.write_reports(RP.report_lines(ranked, base_url, F.current_timestamp()), path("reports"))
    return ranked


def refresh_tables(
    sightings: DataFrame, exemplars: DataFrame, as_of, write: Callable[[str, Callable[[], DataFrame]], DataFrame]
) -> DataFrame:
    """Build all tables of the daily run and return the ranked lists.

    ``write`` stores the table that a function makes under a name, and returns it as stored.
    """
    postings = write("postings", lambda: P.dedup_postings(sightings))
    matches = S.confirmed_matches(postings, exemplars)
    tf = write("term_counts", lambda: FT.term_counts(postings))
    idf = write("idf", lambda: FT.fit_idf(tf, FT.posting_count(postings)))
    features = write("features", lambda: FT.apply_idf(tf, idf))

    def trend(series: str, names) -> DataFrame:
        pop = T.population(postings.select("job_id", "title", "state", "date"))
        return T.ewma(T.daily_counts_long(pop, series, names))

    write("region_trends", lambda: trend("region", REGIONS))
    write("title_class_trends", lambda: trend("title_class", TITLE_CLASSES))

    def ranked() -> DataFrame:
        day = date_param(as_of, P.latest_valid_date(sightings))
        candidates = R.ranking_candidates(postings, day)
        scores = S.mean_scores(candidates, features, matches)
        return R.rank_within_regions(candidates.join(scores, "job_id")).select(*R.RANKED_COLUMNS)

    return write("ranked", ranked)
