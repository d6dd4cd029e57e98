"""What the crawl's search-result pages yield: per search, and per day against the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.dates import utc_date
from jobsift.operators.extract import card_outcomes, listing_pages, with_cards

DRIFT_DAYS = 7


def search_yield(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Per search and UTC fetch day: ``listings``, ``cards``, those ``accepted``, and both ratios.

    Pages without cards count as listings. A job on several pages counts on each.
    """
    listings = listing_pages(pages).groupBy("search_id", utc_date("fetched_at").alias("day")).agg(F.count(F.lit(1)).alias("listings"))
    cards = card_outcomes(pages).groupBy("search_id", F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("cards"), F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted")
    )
    same = listings["search_id"].eqNullSafe(cards["search_id"]) & (listings["day"] == cards["day"])
    both = listings.join(cards, same, "left").select(listings["search_id"], listings["day"], "listings", "cards", "accepted").fillna(0, ["cards", "accepted"])
    return both.join(searches.select("search_id", "role", "location"), "search_id", "left").select(
        "search_id",
        "role",
        "location",
        "day",
        "listings",
        "cards",
        "accepted",
        (F.col("accepted") / F.col("listings")).alias("accepted_per_listing"),
        F.when(F.col("cards") > 0, (F.col("cards") - F.col("accepted")) / F.col("cards")).alias("rejected_share"),
    )


def markup_drift(pages: DataFrame, days: int = DRIFT_DAYS) -> DataFrame:
    """Per UTC fetch day: cards for each listing page and the share of unreadable ones, beside the ``days`` rows before.

    A card is unreadable without a title, company or link. Cards whose posting page is
    missing are readable, so posting pages are never looked up. Each page is read once and
    counted where it is read.
    """
    read = with_cards(listing_pages(pages).select("kind", "http_status", "fetched_at", "html"))
    unreadable = F.size(F.filter("cards", lambda c: (c["title"] == "") | c["company"].isNull() | c["link"].isNull()))
    daily = read.select(utc_date("fetched_at").alias("day"), F.size("cards").alias("_cards"), unreadable.alias("_bad")).groupBy("day").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("_cards").alias("cards"), F.sum("_bad").alias("_bad")
    )
    # One row per day of the crawl.
    before = Window.orderBy("day").rowsBetween(-days, -1)
    prior = {c: F.sum(c).over(before) for c in ("listings", "cards", "_bad")}
    share = lambda bad, cards: F.when(cards > 0, bad / cards)
    return daily.select(
        "day",
        "listings",
        "cards",
        (F.col("cards") / F.col("listings")).alias("cards_per_listing"),
        share(F.col("_bad"), F.col("cards")).alias("unreadable_share"),
        (prior["cards"] / prior["listings"]).alias("prior_cards_per_listing"),
        share(prior["_bad"], prior["cards"]).alias("prior_unreadable_share"),
    )
