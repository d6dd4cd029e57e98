"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, data_dir)``, works on every document that the stage
before it kept, and returns the documents that stay, with their columns (the last one
returns token ids). ``run`` writes each stage's result as Parquet and reads it back, so
that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import decontaminate, line_dedup, quality, similar, tokenize
from jobsift.session import checkpoint_dir
from jobsift.sources.tables import read_table

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    scored = quality.score(docs, model, score_col="_score")
    return scored.filter(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with no other line go.

    Null and empty texts stay. Rows that repeat a document are cleaned alike, and all stay.
    """
    cleaned = line_dedup.remove_repeated_lines(docs, lines_col="_lines_before", removed_col="_removed_lines")
    left = (F.col("_removed_lines") == 0) | (F.trim("text") != "")
    return cleaned.filter(left).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that chains of similar pairs connect, the one with the smallest identifier."""
    groups = similar.similar_groups(docs, n=5, percent=80)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    keyed = docs.withColumn("_key", F.xxhash64("text"))  # documents without an identifier have one too
    found = decontaminate.contaminated_passages(keyed, read_table(spark, data_dir, "benchmark"), id_col="_key")
    return keyed.join(found.select("_key").distinct(), "_key", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids (packed 32-bit integers) and their number."""
    encoded = tokenize.encode(docs, tokenize.tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("lines", without_repeated_lines),
    ("similar", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``.

    Results of the stages are written under the session's checkpoint folder, or under a
    new temporary folder if the session names none (then only local runs can read it).
    """
    folder = f"{checkpoint_dir(spark) or tempfile.mkdtemp(prefix='corpus-')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
