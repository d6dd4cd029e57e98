"""Repeated runs of lines, found in a suffix array over lines, and their removal.

Suffixes (a document from some line on) are sorted by prefix doubling: the order by the
first 1, 2, 4, ... lines follows from the places that both halves have in the order
before. Suffixes with a common prefix are an interval of this order. A run of lines is
a copy if its interval holds an earlier suffix.

The order is refined only as deep as it decides what goes. Let a run be *short* if it has
``min_words`` words, but not without its first line or not without its last one. Every
line of a repeated run with enough words lies in a short run inside it, which repeats
too. So the intervals of short runs reveal all copied lines, and copies side by side from
one source join into maximal runs. A short run has at most ``min_words`` lines, so the
number of doublings does not grow with the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import reuse

MIN_WORDS = 4  # shorter runs ("Read more.") also repeat by chance
_BREAK = r"\n(?=[^\S\n]*+\S)"  # before a line with words: blank lines belong to the line above
_SPACE = " \t\n\x0b\f\r"


def _document(id_col: str, text_col: str):
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("_doc")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with words: document, place, digest (128 bits, so that no two lines share one) and number of words."""
    split = docs.select(_document(id_col, text_col), F.posexplode(F.split(text_col, _BREAK)).alias("_at", "_line"))
    line = F.btrim("_line", F.lit(_SPACE))
    return split.filter(line != "").select("_doc", "_at", F.unhex(F.md5(line)).alias("_name"), F.size(F.split(line, r"\s+")).alias("_n"))


def _ranked(prefixes: DataFrame, *keys: str) -> DataFrame:
    """Replace the keys of prefixes that occur again by their place in the order; others have no copy and go."""
    order = prefixes.groupBy(*keys).count().filter("count > 1").drop("count").orderBy(*keys)
    places = reuse(order.withColumn("_rank", F.monotonically_increasing_id()))
    return prefixes.join(places, list(keys)).drop(*keys)


def _short_runs(prefixes: DataFrame, length: int, min_words: int) -> DataFrame:
    """Short runs of ``length`` to twice as many lines, each named by the ranks of its first and last ``length`` lines."""
    here = Window.partitionBy("_doc").orderBy("_at").rangeBetween(0, min(length - 1, min_words - length))
    ends = F.collect_list(F.struct("_at", "_rank", "_last_before", "_after")).over(here)
    words = F.col("_end._after") - F.col("_before")
    without_last, without_first = F.col("_end._last_before") - F.col("_before"), F.col("_end._after") - F.col("_first_after")
    return (
        prefixes.withColumn("_ends", ends)
        .withColumn("_end", F.explode("_ends"))
        .filter((words >= min_words) & (F.least(without_last, without_first) < min_words))
        .select("_doc", "_at", (F.col("_end._at") + length - 1).alias("_last"), "_rank", F.col("_end._rank").alias("_end_rank"))
        .withColumn("_length", F.col("_last") - F.col("_at"))
    )


def _copies(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Short runs that also stand earlier: document, first and last place, and the earliest copy's document and place."""
    # Rows that repeat a document whole would count its lines twice.
    repeated = _ranked(reuse(_lines(docs, id_col, text_col)), "_name").dropDuplicates(["_doc", "_at"])
    in_order = Window.partitionBy("_doc").orderBy("_at")
    after = F.sum("_n").over(in_order)
    prefixes = repeated.withColumn("_after", after).withColumn("_before", F.col("_after") - F.col("_n"))
    prefixes = reuse(prefixes.select("_doc", "_at", "_rank", "_before", "_after", F.col("_after").alias("_first_after"), F.col("_before").alias("_last_before")))
    length, found = 1, [_short_runs(prefixes, 1, min_words)]
    while 2 * length <= min_words:
        ahead = F.first(F.struct("_rank", "_last_before", "_after")).over(in_order.rangeBetween(length, length))
        doubled = (
            prefixes.withColumn("_half", ahead)
            .filter("_half is not null")
            .select("_doc", "_at", F.col("_rank").alias("_first"), F.col("_half._rank").alias("_next"), "_before", "_first_after", "_half._last_before", "_half._after")
            # Only short runs and their parts matter.
            .filter(F.least(F.col("_last_before") - F.col("_before"), F.col("_after") - F.col("_first_after")) < min_words)
        )
        prefixes = reuse(_ranked(reuse(doubled), "_first", "_next"))
        length *= 2
        found.append(_short_runs(prefixes, length, min_words))
    runs = reuse(reduce(DataFrame.unionByName, found))
    name = ["_length", "_rank", "_end_rank"]
    intervals = runs.groupBy(*name).agg(F.min(F.struct("_doc", "_at")).alias("_source"), F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    # Stored first, so that the join is free to split the rows of a run that very many documents share.
    return runs.join(reuse(intervals), name).filter(F.struct("_doc", "_at") != F.col("_source")).select("_doc", "_at", "_last", "_source")


def _joined(runs: DataFrame, *keys: str) -> DataFrame:
    """Number the stretches that runs (``_at`` to ``_last``) make where they overlap or touch."""
    in_order = Window.partitionBy(*keys).orderBy("_at", "_last")
    reached = F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return runs.withColumn("_new", F.when(F.col("_at") <= reached + 1, 0).otherwise(1)).withColumn("_part", F.sum("_new").over(in_order))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines that also stand earlier in the table (by identifier, then place).

    Columns: ``_doc`` (identifier and text hash), ``_at`` and ``_last`` (places of the
    first and last line, blank lines not counted but for those that open a text, which
    count as one), ``source_id`` and ``source_at`` of the copied place. Runs from
    different sources may overlap. Runs of fewer than ``min_words`` words are left out.
    """
    copies = _copies(docs, id_col, text_col, min_words).select("_doc", "_at", "_last", F.col("_source._doc").alias("_from"), F.col("_source._at").alias("source_at"))
    key = ["_doc", "_from", "_shift"]
    return (
        _joined(copies.withColumn("_shift", F.col("source_at") - F.col("_at")), *key)
        .groupBy(*key, "_part")
        .agg(F.min("_at").alias("_at"), F.max("_last").alias("_last"), F.min("source_at").alias("source_at"))
        .select("_doc", "_at", "_last", F.col("_from.id").alias("source_id"), "source_at")
    )


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    lines_col: str = "lines",
    removed_col: str = "removed_lines",
) -> DataFrame:
    """Documents without the later copies of repeated runs of lines.

    Returns all input rows and columns with the new text, plus the number of lines
    before and of removed lines (0 for null and empty texts, which stay as they are);
    columns of these names are replaced. Lines end with newlines and are compared without
    the white space around them. Blank lines go with the line above. A document whose
    lines are all copies becomes empty. A null identifier comes before all others; rows
    that repeat both identifier and text count as one document and get the same text.
    An empty table gives an empty result.
    """
    merged = (
        _joined(repeated_runs(docs, id_col, text_col, min_words).select("_doc", "_at", "_last"), "_doc")
        .groupBy("_doc", "_part")
        .agg(F.min("_at").alias("first"), F.max("_last").alias("last"))
        .groupBy("_doc")
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("_cuts"))
    )
    keyed = docs.withColumn("_doc", _document(id_col, text_col))
    lines, cuts = F.col("_lines"), F.col("_cuts")
    # Stretch i lies between cut i - 1 and cut i.
    stretches = F.transform(
        F.sequence(F.lit(0), F.size(cuts)),
        lambda i: F.struct(
            F.when(i == 0, 0).otherwise(F.try_element_at(cuts, i)["last"] + 1).alias("at"),
            F.when(i == F.size(cuts), F.size(lines)).otherwise(F.try_element_at(cuts, i + 1)["first"]).alias("to"),
        ),
    )
    kept = F.flatten(F.transform(stretches, lambda s: F.slice(lines, s["at"] + 1, s["to"] - s["at"])))
    count = lambda text: F.size(F.split(text, "\n"))
    joined = keyed.join(merged, keyed["_doc"].eqNullSafe(merged["_doc"]), "left").drop("_doc")
    return (
        joined.withColumn(lines_col, F.when(F.col(text_col).isNull(), 0).otherwise(count(text_col)))
        .withColumn("_lines", F.when(cuts.isNotNull(), F.split(text_col, _BREAK)))
        .withColumn("_kept", F.when(cuts.isNotNull(), kept))
        .withColumn(text_col, F.when(cuts.isNull(), F.col(text_col)).otherwise(F.array_join("_kept", "\n")))
        .withColumn(removed_col, F.when(cuts.isNull(), 0).otherwise(F.col(lines_col) - F.when(F.size("_kept") == 0, 0).otherwise(count(text_col))))
        .drop("_lines", "_cuts", "_kept")
    )
