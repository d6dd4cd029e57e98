"""The whole daily chain as one run, from stored pages to published region lists.

Job cards of the stored pages that the sighting log lacks become new records. They are
written as JSON lines beside the log, which itself is never changed, and belong to it from
then on. Postings, features, trends and ranked lists are then built from both, and one page
per region is published. ``jobsift.sources.runs`` keeps the steps together: a run that was
stopped goes on where it was, and no record is added twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import extract as X
from jobsift.operators import reports as RP
from jobsift.operators.numbering import add_quantile_slices, number_by_segments
from jobsift.plans.common import BOARD_URL
from jobsift.plans.pages import missing_records
from jobsift.plans.refresh import default_output_dir, refresh_tables
from jobsift.session import intermediates, reuse
from jobsift.sources import tables
from jobsift.sources.runs import Run, read_all


def new_log_records(records: DataFrame, log: DataFrame) -> DataFrame:
    """``records`` as further rows of the log ``log``: after all its own, by page and position.

    They get identifiers above the log's and a delivery time one second after its last.
    """
    sliced = add_quantile_slices(records, "date", F.col("page_id"), 32)
    numbered = number_by_segments(
        sliced, "_number", ["date", "_slice"], [F.col("date"), F.col("_slice")], [F.col("page_id"), F.col("pos")]
    )
    last_id = F.coalesce(log.select(F.max("record_id")).scalar(), F.lit(0))
    last_time = F.coalesce(log.select(F.max("delivered_at")).scalar(), F.lit("1970-01-01").cast("timestamp"))
    return numbered.select(
        (last_id + F.col("_number")).alias("record_id"),
        (last_time + F.expr("INTERVAL 1 SECOND")).alias("delivered_at"),
        "title",
        "company",
        "location",
        "link",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "text",
    )


def crawl_to_region_lists(
    spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None, base_url: str = BOARD_URL
) -> DataFrame:
    """Run the daily chain and return the ranked region lists.

    ``output_dir`` belongs to one log, as it holds the records added to it; by default it
    is a folder of the warehouse named after ``data_dir``. Each run writes the tables log
    (new records), rejected_cards, postings, term_counts, idf, features, region_trends,
    title_class_trends and ranked, and the pages under ``reports``.
    """
    named = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    out = output_dir or f"{default_output_dir(spark)}/crawl-{named}"
    run = Run(spark, out, settings=f"as_of={as_of}")
    pages = tables.raw_pages(spark, data_dir)
    schema = tables.sightings(spark, data_dir).schema

    def log() -> DataFrame:
        return tables.sightings(spark, data_dir).unionByName(read_all(spark, out, "log", schema))

    def add_records() -> None:
        with intermediates():
            outcomes = reuse(X.card_outcomes(pages))
            rejects = outcomes.where(F.col("reason").isNotNull()).select("page_id", "pos", "reason")
            run.write("rejected_cards", lambda: rejects)
            before = log()
            missing = reuse(missing_records(X.sightings_from_outcomes(pages, outcomes), before))
            new_log_records(missing, before).write.mode("overwrite").json(run.path("log"))

    run.do("log", add_records)
    ranked = refresh_tables(log(), tables.exemplars(spark, data_dir), as_of, run.write)
    run.do("reports", lambda: RP.write_reports(RP.report_lines(ranked, base_url, F.current_timestamp()), f"{out}/reports"))
    run.finish()
    return ranked
