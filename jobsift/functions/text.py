"""Text features as native array expressions.

The feature pipeline is: clean text -> tokens -> stop words removed ->
word bigrams -> hashed bucket. Each step is a built-in Spark expression, so a
posting's whole text is processed inside the JVM without a Python round trip.

* Clean text: every maximal run of characters other than ASCII letters becomes
  one space, then lower case. The result is not trimmed, so it may start or end
  with a space.
* Tokens: the clean text split at each space with trailing empty tokens
  dropped, as Java's ``String.split`` does: ``' a b '`` gives
  ``['', 'a', 'b']``, ``' '`` gives no token and ``''`` gives ``['']``. Null
  text gives no tokens.
* Stop words: Spark's default English list (``StopWordsRemover``); order and
  repeats of the remaining tokens are kept.
* Bigrams: each adjacent pair of remaining tokens joined by one space.
* Bucket: the first eight hex digits of the bigram's md5 as an unsigned
  integer, modulo the number of buckets. Unlike Spark's MurmurHash-based
  ``HashingTF`` this is stable across Spark versions and easy to reproduce
  in any SQL engine.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Lower-case ASCII words separated by single spaces; null stays null."""
    return F.lower(F.regexp_replace(_col(c), "[^A-Za-z]+", " "))


def tokenize(clean: Column | str) -> Column:
    """Split cleaned text at spaces, dropping trailing empty tokens."""
    c = _col(clean)
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(c == " ", F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(c, " $", ""), " "))
    )


@lru_cache(maxsize=None)
def _stop_words(language: str) -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def default_stop_words(language: str = "english") -> tuple[str, ...]:
    """Spark's built-in stop-word list (needs an active SparkContext)."""
    return _stop_words(language)


def remove_stop_words(tokens: Column | str, stop_words=None) -> Column:
    """Tokens without stop words, keeping order and repeats."""
    words = default_stop_words() if stop_words is None else tuple(stop_words)
    # A literal array (built once), not an array expression rebuilt per token.
    stop = F.lit(list(words))
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, t))


def bigrams(tokens: Column | str) -> Column:
    """Adjacent token pairs joined by a space; empty below two tokens."""
    t = _col(tokens)
    n = F.size(t)
    pairs = F.zip_with(
        F.slice(t, 1, n - 1),
        F.slice(t, 2, n - 1),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def md5_bucket(term: Column | str, num_buckets: int = 350) -> Column:
    """Bucket of a term: leading 32 bits of md5(UTF-8 bytes) mod ``num_buckets``."""
    head = F.substring(F.md5(_col(term)), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(num_buckets)).cast("int")
