"""Jobs over stored crawl pages: search URLs, cards, links, posting text,
ingestion into sighting records and the crawl's error and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.dates import utc_date
from jobsift.operators import crawl_yield as Y
from jobsift.operators import extract as X
from jobsift.operators import search as SR
from jobsift.plans.common import BOARD_URL
from jobsift.sources import tables


def search_urls(spark: SparkSession, data_dir: str, base_url: str = BOARD_URL) -> DataFrame:
    """The search-result request URL of each active configured search."""
    return SR.search_urls(tables.searches(spark, data_dir), base_url)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page with its archive key (crawl hour, role and location folders)."""
    keyed = SR.with_archive_key(tables.raw_pages(spark, data_dir), tables.searches(spark, data_dir))
    return keyed.select("page_id", "kind", "archive_key")


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.listing_cards(tables.raw_pages(spark, data_dir))


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.listing_links(tables.raw_pages(spark, data_dir))


def posting_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_text(tables.raw_pages(spark, data_dir))


def match_cards_to_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.linked_cards(tables.raw_pages(spark, data_dir)).select("page_id", "pos", "title", "link")


def card_posting_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = tables.raw_pages(spark, data_dir)
    looked_up = X.attach_posting_pages(pages, X.linked_cards(pages).where(F.col("link").isNotNull()))
    return looked_up.select("page_id", "pos", "link", "posting_page_id")


def card_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = X.ingest(tables.raw_pages(spark, data_dir))
    return rejects


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.reject_counts(tables.raw_pages(spark, data_dir))


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting records of all accepted cards."""
    records, _ = X.ingest(tables.raw_pages(spark, data_dir))
    return records


def replay_ingest_window(
    spark: SparkSession, data_dir: str, start: str = "2024-03-01 00:00:00", end: str = "2024-03-08 00:00:00"
) -> DataFrame:
    """Ingestion of the listing pages fetched in ``[start, end)`` (UTC); posting
    pages are looked up in the whole table."""
    pages = tables.raw_pages(spark, data_dir)
    return X.ingest_window(pages, start, end)[0]


def missing_records(records: DataFrame, sightings: DataFrame) -> DataFrame:
    """Ingested records whose (title, company, link, date) the log lacks; a null matches nothing."""
    log = sightings.select("title", "company", "link", "date")
    cand = records.withColumn("_date_text", F.date_format("date", "yyyy-MM-dd"))
    cond = (
        (cand["title"] == log["title"])
        & (cand["company"] == log["company"])
        & (cand["link"] == log["link"])
        & (cand["_date_text"] == log["date"])
    )
    return cand.join(log, cond, "left_anti").drop("_date_text")


def recover_missing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records found in stored pages whose (title, company, link, date) never reached the log."""
    records, _ = X.ingest(tables.raw_pages(spark, data_dir))
    return missing_records(records, tables.sightings(spark, data_dir))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search and UTC fetch day: listing pages, failures, cards and posting pages."""
    pages = tables.raw_pages(spark, data_dir)
    meta = pages.select("page_id", "search_id", "kind", "http_status", utc_date("fetched_at").alias("day"))
    counts = meta.groupBy("search_id", "day").agg(
        F.count(F.when(F.col("kind") == "listing", 1)).alias("listings"),
        F.count(F.when((F.col("kind") == "listing") & (F.col("http_status") != 200), 1)).alias("failed_listings"),
        F.count(F.when((F.col("kind") == "posting") & (F.col("http_status") == 200), 1)).alias("postings_ok"),
        F.count(F.when((F.col("kind") == "posting") & (F.col("http_status") != 200), 1)).alias("postings_failed"),
    )
    cards = X.listing_cards(pages).groupBy("page_id").agg(F.count(F.lit(1)).alias("_cards"))
    card_days = (
        cards.join(meta.select("page_id", "search_id", "day"), "page_id")
        .groupBy("search_id", "day")
        .agg(F.sum("_cards").alias("cards"))
    )
    # The configured searches: a short, fixed table.
    s = F.broadcast(tables.searches(spark, data_dir).select("search_id", "role", "location"))
    return (
        counts.join(card_days, ["search_id", "day"], "left")
        .join(s, "search_id", "left")
        .select(
            "search_id",
            "role",
            "location",
            "day",
            "listings",
            "failed_listings",
            F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
            "postings_ok",
            "postings_failed",
        )
    )


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each search's pages yield per day, to tune search terms."""
    return Y.search_yield(tables.raw_pages(spark, data_dir), tables.searches(spark, data_dir))


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card extraction of each crawl day against the days before, to notice changed page markup."""
    return Y.markup_drift(tables.raw_pages(spark, data_dir))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that cards of two or more searches carried on the same UTC day."""
    pages = tables.raw_pages(spark, data_dir)
    cards = X.linked_cards(pages).where(F.col("link").isNotNull())
    carried = cards.select(F.col("date").alias("day"), "link", "search_id").distinct()
    agg = carried.groupBy("day", "link").agg(
        F.count(F.lit(1)).alias("searches"), F.array_sort(F.collect_list("search_id")).alias("search_ids")
    )
    return agg.where(F.col("searches") >= 2)


def _fetch_hour(pages: DataFrame) -> DataFrame:
    """Listing page id -> the UTC hour it was fetched, as ``yyyy-MM-dd-HH``."""
    t = SR.utc_parts(F.col("fetched_at"))
    return X.listing_pages(pages).select(
        F.col("page_id"),
        F.format_string("%04d-%02d-%02d-%02d", t["year"], t["month"], t["day"], t["hour"]).alias("fetch_hour"),
    )


def write_ingest(records: DataFrame, rejects: DataFrame, pages: DataFrame, log_path: str, rejects_path: str) -> None:
    """Append accepted records (JSON, by listing fetch hour) and rejected cards;
    cards already written are skipped, so reruns add no duplicates."""
    from jobsift.sources.sinks import append_new

    hours = _fetch_hour(pages)
    append_new(records.join(hours, "page_id"), log_path, ["page_id", "pos"], fmt="json", partition_by=["fetch_hour"])
    append_new(rejects.join(hours, "page_id"), rejects_path, ["page_id", "pos"], partition_by=["fetch_hour"])


def write_ingested_pages(spark: SparkSession, data_dir: str, log_path: str, rejects_path: str) -> None:
    """Ingest all stored pages into the sighting log and the table of rejected cards."""
    pages = tables.raw_pages(spark, data_dir)
    write_ingest(*X.ingest(pages), pages, log_path, rejects_path)


def write_recovered(spark: SparkSession, data_dir: str, log_path: str) -> None:
    """Append the records that never reached the log to it, each once however often this runs."""
    from jobsift.sources.sinks import append_new

    found = recover_missing_sightings(spark, data_dir).join(_fetch_hour(tables.raw_pages(spark, data_dir)), "page_id")
    append_new(found, log_path, ["page_id", "pos"], fmt="json", partition_by=["fetch_hour"])


def write_replayed_window(records: DataFrame, pages: DataFrame, log_path: str, start: str, end: str) -> None:
    """Replace what the ingest sink holds of the listing pages fetched in ``[start, end)`` (UTC).

    Each fetch hour that the window touches is written anew: records of pages outside
    the window stay, and hours without records become empty. A rerun changes nothing.
    """
    from jobsift.session import reuse
    from jobsift.sources.sinks import read_if_exists

    window = pages.where((F.col("fetched_at") >= X.utc_timestamp(start)) & (F.col("fetched_at") < X.utc_timestamp(end)))
    inside = _fetch_hour(window)
    rows = records.join(inside, "page_id")
    logged = read_if_exists(records.sparkSession, log_path, "json", schema=rows.schema)
    if logged is not None:
        touched = inside.select("fetch_hour").distinct()
        kept = logged.join(touched, "fetch_hour", "left_semi").join(inside.select("page_id"), "page_id", "left_anti")
        rows = rows.unionByName(kept)
    rows = reuse(rows)  # read whole before its source is replaced
    for (hour,) in inside.select("fetch_hour").distinct().collect():  # bounded by the window's hours
        rows.where(F.col("fetch_hour") == hour).drop("fetch_hour").write.mode("overwrite").json(f"{log_path}/fetch_hour={hour}")


def write_archive(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store each page's HTML once under its archive folders; already archived
    pages are skipped."""
    from jobsift.sources.sinks import append_new

    keyed = SR.with_archive_key(tables.raw_pages(spark, data_dir), tables.searches(spark, data_dir))
    cols = ["page_id", "kind", "archive_key", "html", "year", "month", "day", "hour", "role", "location"]
    append_new(
        keyed.select(*cols), path, "page_id", partition_by=["year", "month", "day", "hour", "role", "location"]
    )
