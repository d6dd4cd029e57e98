"""Writers the jobs use, each safe to rerun.

* ``replace_dataset``: a Parquet dataset replaced whole (the postings,
  feature, IDF and trend tables). A rerun or retry leaves the same state as
  one run.
* ``replace_partitions``: only the partitions present in the new rows are
  replaced (a replayed crawl window, a backfilled day, one report per region).
* ``append_new``: rows whose key is already in the target are skipped, so
  reruns over the same input add nothing (the sighting log, the archive).

No writer deletes anything it did not write in the same run; replacing is
Spark's own overwrite of the target it manages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def replace_dataset(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet") -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # data that cannot be read is not the same as no data
        return None


def append_new(df: DataFrame, path: str, key, fmt: str = "parquet", partition_by=()) -> None:
    """Append the rows of ``df`` whose ``key`` columns are not yet in ``path``."""
    keys = [key] if isinstance(key, str) else list(key)
    existing = read_if_exists(df.sparkSession, path, fmt, schema=df.schema if fmt == "json" else None)
    fresh = df if existing is None else df.join(existing.select(*keys).distinct(), keys, "left_anti")
    writer = fresh.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
