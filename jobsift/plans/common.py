"""Shared pieces of the runnable jobs: parameter handling and reference SQL."""

from __future__ import annotations

import datetime as _dt
import glob
import os
import zipfile

import pyspark
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SQL_DIR = os.path.dirname(__file__)

# Scheme and host of the job board the crawl reads; links in sightings are
# relative to it.
BOARD_URL = "https://jobs.example.test"


def date_param(value, default: Column) -> Column:
    """A date parameter as a Column: ``None`` means ``default``."""
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)))


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) that states what job ``name`` returns.

    A line ``--@include <file>`` pulls in a shared ``WITH`` prefix. Tables
    are referred to by name (sightings, exemplars, searches,
    sighting_lines, raw_pages), so register them as views first.
    """
    sql = _expand(_read(name))
    if "__STOP_WORDS__" in sql:
        words = ", ".join("'" + w.replace("'", "''") + "'" for w in packaged_stop_words())
        sql = sql.replace("__STOP_WORDS__", f"[{words}]")
    return sql


def packaged_stop_words(language: str = "english") -> list[str]:
    """Spark's default stop-word list.

    The same list ``StopWordsRemover.loadDefaultStopWords`` returns. It is read
    from the MLlib jar of the installation (beside the ``pyspark`` package or under
    ``SPARK_HOME``), or else through the running session.
    """
    homes = [os.path.dirname(pyspark.__file__), os.environ.get("SPARK_HOME", "")]
    for jar in [j for home in homes if home for j in glob.glob(os.path.join(home, "jars", "spark-mllib_*.jar"))]:
        with zipfile.ZipFile(jar) as z:
            text = z.read(f"org/apache/spark/ml/feature/stopwords/{language}.txt").decode("utf-8")
        return [w for w in text.split("\n") if w]
    SparkSession.builder.getOrCreate()
    return StopWordsRemover.loadDefaultStopWords(language)


def _expand(text: str) -> str:
    lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("--@include "):
            lines.append(_expand(_read(stripped.split()[1])))
        else:
            lines.append(line)
    return "\n".join(lines)


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
