"""Configured searches: request URLs and the raw-page archive layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.dates import utc_date

MAX_KEY_LINK_CHARS = 250


def search_urls(searches: DataFrame, base_url: str) -> DataFrame:
    """``(search_id, url)`` for each active search.

    Role words become ``+``-joined; in the location ``_`` becomes ``+`` and a
    comma ``%2C``.
    """
    role = F.translate(F.col("role"), "_", "+")
    loc = F.replace(F.translate(F.col("location"), "_", "+"), F.lit(","), F.lit("%2C"))
    url = F.concat(
        F.lit(base_url + "/jobs?as_and="),
        role,
        F.lit("&as_phr=&as_any=&as_not=&as_ttl=&as_cmp=&jt=all&st=&salary=&radius="),
        F.col("radius_miles").cast("string"),
        F.lit("&filter=0&l="),
        loc,
        F.lit("&fromage="),
        F.col("max_age_days").cast("string"),
        F.lit("&limit="),
        F.col("result_limit").cast("string"),
        F.lit("&sort=date&psf=advsrch"),
    )
    return searches.where(F.col("active")).select("search_id", url.alias("url"))


def utc_parts(ts: Column) -> dict[str, Column]:
    """UTC calendar and clock fields of a timestamp, independent of the session zone."""
    day = utc_date(ts)
    second_of_day = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": (second_of_day / 3600).cast("int"),
        "minute": ((second_of_day % 3600) / 60).cast("int"),
        "second": (second_of_day % 60).cast("int"),
    }


def with_archive_key(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Add the archive folder parts and ``archive_key`` of each page.

    Folder: ``html/yyyy/MM/dd/HH/<role>/<location>/`` from the UTC fetch time,
    with role and location lower-cased and ``_`` (and ``,``) removed. A listing
    page is stored as ``listing-<yyyy-MM-dd-HH-mm-ss>.html`` there; a posting
    page under a folder named after its URL path (cut to 250 characters, ``/``
    as ``-``) as ``posting-<timestamp>.html``.
    """
    # The configured searches: a short, fixed table.
    s = F.broadcast(searches.select("search_id", "role", "location"))
    joined = pages.join(s, "search_id", "left")
    t = utc_parts(F.col("fetched_at"))
    role_slug = F.lower(F.translate(F.col("role"), "_", ""))
    loc_slug = F.lower(F.translate(F.col("location"), "_,", ""))
    folder = F.format_string(
        "html/%04d/%02d/%02d/%02d/%s/%s/", t["year"], t["month"], t["day"], t["hour"], role_slug, loc_slug
    )
    stamp = F.format_string(
        "%04d-%02d-%02d-%02d-%02d-%02d", t["year"], t["month"], t["day"], t["hour"], t["minute"], t["second"]
    )
    path = F.regexp_replace(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    posting_dir = F.translate(F.substring(path, 1, MAX_KEY_LINK_CHARS), "/", "-")
    key = F.when(
        F.col("kind") == "listing", F.concat(folder, F.lit("listing-"), stamp, F.lit(".html"))
    ).otherwise(F.concat(folder, posting_dir, F.lit("/posting-"), stamp, F.lit(".html")))
    return joined.select(
        *pages.columns,
        key.alias("archive_key"),
        t["year"].alias("year"),
        t["month"].alias("month"),
        t["day"].alias("day"),
        t["hour"].alias("hour"),
        role_slug.alias("role"),
        loc_slug.alias("location"),
    )
