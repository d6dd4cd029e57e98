"""One HTML page per region from the ranked lists.

Each page is a header, one table row per ranked posting in rank order (the
title linked to the posting) and a footer with the last-updated time. Every
cell and attribute is HTML-escaped: scraped text is never trusted as markup.

Pages are built as ordered lines: rows of a region are numbered 0 (header),
1..n (postings) and n+1 (footer), the lines are clustered by region and sorted
within each partition, and written as text partitioned by region, one file per
region. No region's list is gathered into a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.titles import REGIONS

_HEADER = (
    "<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Postings: %s</title></head><body>"
    "<table><thead><tr><th>rank</th><th>title</th><th>company</th><th>date</th><th>city</th>"
    "<th>state</th><th>score</th></tr></thead><tbody>"
)
_FOOTER = "</tbody></table><p>postings last updated %s</p></body></html>"


def escape_html(c: Column) -> Column:
    """Escape ``& < > " '`` for use in element text and attribute values."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), F.coalesce(escape_html(c.cast("string")), F.lit("")), F.lit("</td>"))


def report_lines(ranked: DataFrame, base_url: str, updated_at: Column) -> DataFrame:
    """``(region, line_no, line)``: the lines of each region's page, in order.

    Every region has a page, so that one without postings today replaces its old one.
    """
    link = F.concat(
        F.lit('<a href="'),
        escape_html(F.concat(F.lit(base_url), F.coalesce(F.col("link"), F.lit("")))),
        F.lit('">'),
        F.coalesce(escape_html(F.col("title")), F.lit("")),
        F.lit("</a>"),
    )
    title_cell = F.concat(F.lit("<td>"), link, F.lit("</td>"))
    rows = ranked.select(
        "region",
        F.col("rank").cast("long").alias("line_no"),
        F.concat(
            F.lit("<tr>"),
            _cell(F.col("rank")),
            title_cell,
            _cell(F.col("company")),
            _cell(F.col("date")),
            _cell(F.col("city")),
            _cell(F.col("state")),
            _cell(F.format_number(F.col("score"), 2)),
            F.lit("</tr>"),
        ).alias("line"),
    )
    regions = ranked.sparkSession.createDataFrame([(r,) for r in REGIONS], "region string")
    listed = ranked.groupBy("region").agg(F.max("rank").cast("long").alias("_n"))
    sizes = regions.join(listed, "region", "left").select("region", F.coalesce("_n", F.lit(0)).alias("_n"))
    stamp = F.date_format(updated_at, "yyyy-MM-dd HH:mm")
    header = sizes.select("region", F.lit(0).cast("long").alias("line_no"), F.format_string(_HEADER, escape_html(F.col("region"))).alias("line"))
    footer = sizes.select("region", (F.col("_n") + 1).alias("line_no"), F.format_string(_FOOTER, stamp).alias("line"))
    return header.unionByName(rows).unionByName(footer)


def write_reports(lines: DataFrame, path: str) -> None:
    """Write one page per region under ``path/region=<region>/``, replacing
    only the regions present."""
    ordered = lines.repartition("region").sortWithinPartitions("region", "line_no")
    (
        ordered.select("region", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("region")
        .text(path)
    )
