"""Session settings the jobs are designed for.

Jobs never change session settings themselves; ``build_session`` is a
convenience for scripts and tests. On a cluster, pass the same settings with
``spark-submit --conf``.

* Adaptive query execution re-plans joins at run time: a join side measured
  below ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, skewed shuffle
  partitions are split and small ones coalesced.
* All day and hour arithmetic is UTC; the jobs compute it from epoch values,
  and the session zone is set to UTC so displayed values agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
}


def build_session(master: str = "local[8]", app_name: str = "jobsift", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


class Intermediates:
    """What jobs have stored on the way to their results; see ``intermediates``."""

    def __init__(self, store: bool):
        self.store = store
        self._kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        while self._kept:
            self._kept.pop().unpersist()


_owner: ContextVar[Intermediates | None] = ContextVar("intermediates", default=None)


@contextmanager
def intermediates(store: bool = True) -> Iterator[Intermediates]:
    """Own what jobs inside the block persist, and release it at the end.

    Jobs return results that are computed when they are read, so read or write them inside
    the block. With ``store=False`` nothing is stored: each branch of a job then computes
    its inputs itself, which suits small tables and saves memory and disk. Blocks can be
    nested; the innermost one decides.
    """
    owner = Intermediates(store)
    token = _owner.set(owner)
    try:
        yield owner
    finally:
        _owner.reset(token)
        owner.release()


def reuse(df: DataFrame) -> DataFrame:
    """Materialize an intermediate that several branches of one job read.

    With a checkpoint folder (the cluster's shared ``spark.checkpoint.dir``)
    the rows are written there and lineage is cut, so a lost executor costs a
    re-read, not a recomputation; Spark removes the files with the table if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set. Without one they are
    persisted in memory and on disk until the surrounding ``intermediates`` block ends;
    lost blocks are then recomputed from lineage.
    """
    owner = _owner.get()
    if owner is not None and not owner.store:
        return df
    spark = df.sparkSession
    if checkpoint_dir(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK) if owner is None else owner.keep(df)
