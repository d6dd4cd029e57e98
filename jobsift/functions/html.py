"""HTML to text without a DOM library.

Stored pages are turned into text with ordered regular-expression passes that
run in the JVM, following the HTML5 tokenizer where it matters:

1. ``script`` and ``style`` elements and comments are removed together, in a
   single left-to-right pass, so markup-like strings inside a script (such as
   ``x = "</p>"``) or a comment never leak. One that is never closed runs to the
   end of the page.
2. Every remaining tag is removed (quoted attribute values may contain ``>``),
   and a tag cut off by the end of a truncated page is dropped.
3. Character references, named and numeric, are decoded last so that decoded
   ``<`` and ``&`` characters are never mistaken for markup.

Pieces are joined with no separator, so ``<p>A</p><p>B</p>`` gives ``AB``.

Reference decoding uses Python's ``html.unescape`` (the full HTML5 table) in an
Arrow-batched pandas UDF. It gets only the references; the text around them stays in the
JVM, so Python needs little memory however long the pages are.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from jobsift.functions.location import WHITESPACE_CLASS

# script/style elements and comments, each closed or running to the end.
_HIDDEN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script\b[^>]*+>.*?(?:</script\b[^>]*+>|\z)"
    r"|<style\b[^>]*+>.*?(?:</style\b[^>]*+>|\z)"
)

# A tag: '<' then a letter, '/', '!' or '?', up to the first '>' outside quotes.
_TAG = r"<[A-Za-z/!?][^'\">]*+(?:(?:\"[^\"]*+\"|'[^']*+')[^'\">]*+)*+>"

# What ``html.unescape`` takes for a reference; some names need no semicolon.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"

# A tag cut off by the end of the text.
_CUT_TAG = r"<[A-Za-z/!?][^>]*+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(ArrayType(StringType()))
def _unescape_each(s: pd.Series) -> pd.Series:
    return s.map(lambda values: [v and _html.unescape(v) for v in values], na_action="ignore")


def references(c: Column | str) -> Column:
    """The references in a text, in order; null if it holds no ``&``."""
    c = _col(c)
    return F.when(c.contains("&"), F.regexp_extract_all(c, F.lit(_REFERENCE), F.lit(0)))


def decode_references(c: Column | str) -> Column:
    """Decode named and numeric character references (HTML5 rules)."""
    c = _col(c)
    # There is one piece more than references.
    pieces = F.zip_with(F.split(c, _REFERENCE, -1), _unescape_each(references(c)), lambda text, r: F.concat(text, F.coalesce(r, F.lit(""))))
    return F.when(c.contains("&"), F.array_join(pieces, "")).otherwise(c)


def decode_each(c: Column | str) -> Column:
    """Decode the references in every string of an array; nulls stay."""
    c = _col(c)
    has_any = F.exists(c, lambda v: F.coalesce(v.contains("&"), F.lit(False)))
    return F.when(has_any, _unescape_each(F.when(has_any, c))).otherwise(c)


def strip_tags(c: Column | str) -> Column:
    """Remove tags (not their content) and any tag cut off at the end."""
    return F.regexp_replace(F.regexp_replace(_col(c), _TAG, ""), _CUT_TAG, "")


def remove_hidden(c: Column | str) -> Column:
    """Remove script and style elements and comments."""
    return F.regexp_replace(_col(c), _HIDDEN, "")


def html_to_text(c: Column | str) -> Column:
    """Readable text of a page: hidden parts, then tags dropped, then references decoded."""
    return decode_references(strip_tags(remove_hidden(c)))


def trim_unicode(c: Column | str) -> Column:
    """Trim Unicode whitespace from both ends (Spark's ``trim`` only trims spaces)."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def fragment_text(c: Column | str) -> Column:
    """Text of a markup fragment: tags removed, references decoded, trimmed."""
    return trim_unicode(decode_references(strip_tags(c)))


def flatten_whitespace(c: Column | str) -> Column:
    """Each newline, carriage return and tab becomes one space; runs are kept."""
    return F.translate(_col(c), "\n\r\t", "   ")

