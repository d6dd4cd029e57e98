"""Runs that write several tables which belong together.

A folder holds numbered runs. Each table is written to ``<folder>/<table>/run=<number>``,
and a line in ``<folder>/runs`` says when a table, and at last the whole run, is complete.
Readers only see complete ones, so

* tables of one run change together: until all are written, the previous run's are current;
* a run that was stopped goes on at the first table without such a line, with what it had
  written before, and ends as if it had never been stopped;
* a table that was written halfway is written anew.

One run at a time may write to a folder. Old runs stay; remove them when nobody reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.sources.sinks import read_if_exists

_LINE = "run long, step string, settings string"
_END = "(all)"


def _lines(spark: SparkSession, folder: str) -> list:
    """What is complete: a few lines for each run."""
    found = read_if_exists(spark, f"{folder}/runs", "json", schema=_LINE)
    return [] if found is None else found.where(F.col("run").isNotNull()).collect()


class Run:
    """The run that now writes to ``folder``: a stopped one with the same ``settings``, or a new one."""

    def __init__(self, spark: SparkSession, folder: str, settings: str = ""):
        self.spark, self.folder, self.settings = spark, folder, settings
        lines = _lines(spark, folder)
        self.number = max((line.run for line in lines), default=0)
        last = [line for line in lines if line.run == self.number]
        if not last or any(line.step == _END or line.settings != settings for line in last):
            self.number, last = self.number + 1, []
        self._complete = {line.step for line in last}

    def do(self, step: str, action: Callable[[], object]) -> None:
        """Carry out a step, unless an earlier attempt of this run has; it must bear being repeated."""
        if step not in self._complete:
            action()
            line = self.spark.createDataFrame([(self.number, step, self.settings)], _LINE)
            line.coalesce(1).write.mode("append").json(f"{self.folder}/runs")
            self._complete.add(step)

    def write(self, table: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Write a table and return it as written; ``make`` isn't called if it is already complete."""
        path = self.path(table)
        self.do(table, lambda: make().write.mode("overwrite").parquet(path))
        return self.spark.read.parquet(path)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}/run={self.number}"

    def finish(self) -> None:
        """Make this run's tables the current ones."""
        self.do(_END, lambda: None)


def read_current(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the last finished run."""
    last = max(line.run for line in _lines(spark, folder) if line.step == _END)
    return spark.read.parquet(f"{folder}/{table}/run={last}")


def read_all(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """The rows of a JSON table of all runs that completed it, for tables to which each run adds."""
    paths = [f"{folder}/{table}/run={line.run}" for line in _lines(spark, folder) if line.step == table]
    return spark.read.schema(schema).json(paths) if paths else spark.createDataFrame([], schema)
