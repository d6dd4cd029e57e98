"""Spelling variants of words: which rare words are misspellings of which frequent ones.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Their letters then differ little: written as a set of (letter, occurrence) pairs, a word
gains or loses at most two elements. All near words are found by equal signatures:

* the possible elements are dealt to ``PARTS`` parts, and two changed elements touch two
  parts at most, so near words agree on all others. Each way to leave out two parts gives
  a signature of the elements in the rest;
* the changed letter also leaves the first three or the last three letters as they are.
  Each signature is therefore made twice, with either end of the word;
* words that share a signature are joined and compared letter by letter.

A pair that shares no signature can't be near, and no pair is sampled or capped. Counting
reduces the corpus to its distinct words first; everything after that grows with these.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.session import reuse

PARTS = 5
END = 3  # letters at either end that a change elsewhere leaves alone
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and all other letters as they are."""
    return F.translate(text, _UPPER, _LOWER)


def count_words(docs: DataFrame, text_col: str, least_letters: int, least_count: int) -> DataFrame:
    """``(word, n)``: how often each word of some length occurs in all texts together."""
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("word"))
    long = words.filter(F.char_length("word") >= least_letters).select(lower_ascii(F.col("word")).alias("word"))
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def _with_signatures(words: DataFrame) -> DataFrame:
    """``(word, n, _signature)``, a row for each choice of parts and end; near words have one in common."""
    letters = F.array_sort(F.split("word", ""))
    # Equal letters are neighbours, so the distance to the first tells which occurrence a letter is.
    elements = F.transform(letters, lambda x, i: F.xxhash64(x, i - F.array_position(letters, x)))

    def part(p: int) -> Column:
        mine = F.filter("_elements", lambda e: F.pmod(e, F.lit(PARTS)) == p)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda all_, e: all_.bitwiseXOR(e))

    ends = enumerate((F.left("word", F.lit(END)), F.right("word", F.lit(END))))
    choices = [
        F.xxhash64(F.lit(side), end, *(F.when(F.lit(p not in left_out), F.col("_parts")[p]) for p in range(PARTS)), F.lit(str(left_out)))
        for side, end in ends
        for left_out in combinations(range(PARTS), 2)
    ]
    split = words.withColumn("_elements", elements).withColumn("_parts", F.array(*(part(p) for p in range(PARTS))))
    return split.select("word", "n", F.explode(F.array(*choices)).alias("_signature"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every word with each word one letter away, in both directions.

    ``words`` has distinct words of ``2 * END`` letters at least, with their counts.
    """
    signed = _with_signatures(words)
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "_signature")
    one_letter = (F.abs(F.char_length("word") - F.char_length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = signed.join(other, "_signature").filter((F.col("word") < F.col("near")) & one_letter)
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned)


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word's forms lead; only words that have a form.

    Each round follows twice as many forms as the one before. Counts grow along a chain of
    forms by a constant factor, so chains are short, and never closed.
    """
    steps = reuse(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = reuse(steps.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if steps.filter("_moved").isEmpty():
            return steps.drop("_moved")
        steps = steps.drop("_moved")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """Group the words of all texts with the more frequent spelling that each is a variant of.

    Words are runs of Latin letters, in lower case as far as A-Z go, that have
    ``least_letters`` letters (6 or more) and occur ``least_count`` times. Returns one row
    per word: ``word``; ``n``, its count; ``n_near``, how many words are one letter away;
    ``form``, the most frequent of these if it occurs at least ``times`` (2 or more) as
    often as the word, and ``form_n``, its count (else both null); ``root``, the last word
    that forms lead to, which is the word itself if it has none. Of equally frequent forms
    the first in code-point order counts.

    Null and empty texts have no words. Repeated rows count each time. An empty table
    gives no rows, and other columns are ignored.
    """
    if least_letters < 2 * END or times < 2:
        raise ValueError(f"least_letters must be {2 * END} or more and times 2 or more")
    words = reuse(count_words(docs, text_col, least_letters, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    is_form = -F.col("_best.n") >= times * F.col("n")
    near = reuse(near.select("word", "n_near", F.when(is_form, F.col("_best.word")).alias("form"), F.when(is_form, -F.col("_best.n")).alias("form_n")))
    roots = _roots(near.filter(F.col("form").isNotNull()))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
