"""The operators over a data folder: each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import class_lm, decontaminate, exact_dedup, line_dedup, quality, sharding, similar, tokenize, toxicity
from jobsift.sources.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.deduplicate(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document (or line) already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    definition = tokenize.tokenizer_file("byte_bpe_50k.json")
    encoded = tokenize.encode(read_table(spark, data_dir, "documents"), definition)
    return tokenize.decode(encoded, definition).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    definition = tokenize.tokenizer_file("word_bpe_49k.json")
    counted = tokenize.count_tokens(read_table(spark, data_dir, "documents"), definition)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _scored(spark: SparkSession, data_dir: str, classifier, folds: int, held_out: int, least: float) -> DataFrame:
    """Score all documents with a model that has seen no label of the held-out fold."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    mine = quality.fold(F.col("doc_id"), folds) == held_out
    model = classifier.fit(docs.filter(~mine), labels.filter(~mine))
    scored = classifier.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", mine.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; one in five labels is held out."""
    return _scored(spark, data_dir, quality, 5, 0, 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; one in three labels is held out."""
    return _scored(spark, data_dir, toxicity, 3, 1, 0.7)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text under a class-based model and a unigram model; one fold in seven is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = quality.fold(F.col("doc_id"), 7) == 2
    model, counts = class_lm.fit(docs.filter(~held_out))
    scored = class_lm.score(docs, model, counts)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 90 % of their three-word sequences in common."""
    return similar.similar_groups(read_table(spark, data_dir, "documents"), n=3, percent=90)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that copy or paraphrase a benchmark item."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.contaminated_passages(docs, items)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place in it, after a uniform shuffle into eight shards of equal row counts."""
    dealt = sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
