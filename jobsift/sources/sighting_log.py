"""The sighting log as delivered: newline-delimited JSON objects.

Each delivery line should hold one JSON object with the string fields title,
company, location, link, date and text; other fields are ignored. Lines are
dirty: empty, cut off, followed by a stray ``{``, missing fields, carrying
extra ones, ``\\u`` escapes or raw UTF-8.

A line is a *good record* only when its whole body is one JSON object. Of a key that
the object repeats, the last value counts. The schema is declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.dates import strict_date

FIELDS = ("title", "company", "location", "link", "date", "text")

_PATH_HOUR = r"^json/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/"


_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}


def parsed_record(body: Column) -> Column:
    """The string fields of a body that is one JSON object and nothing else; null for any other.

    Spark's parser passes over text after a complete value. Inside an array such text is
    an error, unless it starts by closing the array; bodies in which that could happen are
    parsed again inside an object.
    """
    fields = ", ".join(f"{f}: string" for f in FIELDS)
    in_array = F.from_json(F.concat(F.lit('{"v":['), body, F.lit("]}")), f"v array<struct<{fields}>>, _bad string", _JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string, _bad string", _JSON)
    whole = F.when(body.rlike(r"\}\s*\]"), in_object["_bad"].isNull()).otherwise(True)
    good = body.rlike(r"^[ \t\n\r]*\{") & in_array["_bad"].isNull() & (F.size(in_array["v"]) == 1) & whole
    return F.when(good, in_array["v"][0])


def delivered_hour(path: Column) -> Column:
    """The UTC hour named by a delivery path ``json/yyyy/MM/dd/HH/<file>``."""
    part = [F.regexp_extract(path, _PATH_HOUR, i).cast("int") for i in (1, 2, 3, 4)]
    ok = path.rlike(_PATH_HOUR)
    return F.when(ok, F.make_timestamp(part[0], part[1], part[2], part[3], F.lit(0), F.lit(0), F.lit("UTC")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per line: line_id, path, delivered_hour, the six fields (date
    typed), reason (``not_json``, ``bad_date`` or null)."""
    parsed = lines.select(
        "line_id",
        "path",
        delivered_hour(F.col("path")).alias("delivered_hour"),
        parsed_record(F.col("body")).alias("_record"),
    ).select("*", "_record.*")
    reason = F.when(F.col("_record").isNull(), F.lit("not_json")).when(strict_date(F.col("date")).isNull(), F.lit("bad_date"))
    return parsed.select(
        "line_id",
        "path",
        "delivered_hour",
        "title",
        "company",
        "location",
        "link",
        strict_date(F.col("date")).alias("date"),
        "text",
        reason.alias("reason"),
    )


def good_lines(lines: DataFrame) -> DataFrame:
    """Lines whose body is a good record, with the six raw string fields."""
    parsed = lines.select("line_id", "path", parsed_record(F.col("body")).alias("_record"))
    return parsed.where(F.col("_record").isNotNull()).select("line_id", "path", "_record.*")


def record_json(cols=FIELDS) -> Column:
    """One JSON object with exactly ``cols`` in order; nulls written as JSON null,
    non-ASCII left as UTF-8."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def sighting_json_lines(sightings: DataFrame) -> DataFrame:
    """``(record_id, date, line)``: one JSON line per record (copies once)."""
    records = sightings.dropDuplicates(["record_id"])
    return records.select("record_id", "date", record_json().alias("line"))


def combine_feeds(sightings: DataFrame, lines: DataFrame) -> DataFrame:
    """The compacted log plus the good raw delivery lines; nothing deduplicated."""
    log = sightings.select(F.lit("log").alias("source"), F.col("record_id").alias("source_id"), *FIELDS)
    fresh = good_lines(lines).select(F.lit("lines").alias("source"), F.col("line_id").alias("source_id"), *FIELDS)
    return log.unionByName(fresh)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty bodies delivered in two or more lines, with their distinct paths."""
    agg = (
        lines.where(F.col("body") != "")
        .groupBy("body")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("path")).alias("paths"),
        )
    )
    return agg.where(F.col("copies") >= 2).select("first_line_id", "copies", "paths")


def write_json_lines(sightings: DataFrame, path: str) -> None:
    """Write the log as newline-terminated JSON, partitioned by crawl date.

    Records with a null or malformed date go to the ``crawl_date=invalid``
    partition. Only the dates present are replaced, so a rerun leaves one
    copy of each record.
    """
    from jobsift.sources.sinks import replace_partitions

    lines = sighting_json_lines(sightings).select(
        F.coalesce(F.date_format(strict_date(F.col("date")), "yyyy-MM-dd"), F.lit("invalid")).alias("crawl_date"),
        "line",
    )
    replace_partitions(lines, path, ["crawl_date"], fmt="text")


def write_parsed_lines(parsed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append good records to the sighting table (by delivery hour) and the
    other lines, with their reason, to the quarantine; reruns add nothing."""
    from jobsift.sources.sinks import append_new

    good = parsed.where(F.col("reason").isNull()).drop("reason", "path")
    append_new(good, table_path, "line_id", partition_by=["delivered_hour"])
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "path", "reason")
    append_new(bad, quarantine_path, "line_id")


def read_json_log(spark, path: str) -> DataFrame:
    """Read stored JSON-lines log files (a folder or glob) with a declared schema.

    Lines that do not parse are kept with their text in ``_corrupt_record``;
    ``_file`` names the file each line came from.
    """
    schema = ", ".join(f"{f} string" for f in FIELDS) + ", _corrupt_record string"
    df = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    return df.select("*", F.col("_metadata.file_path").alias("_file"))
