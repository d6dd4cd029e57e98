"""Location normalisation.

A free-text location such as ``Tacoma, WA 98402`` identifies a posting
together with its title and company. Normalisation deletes every Unicode
decimal digit (full-width digits included), splits on commas and keeps the
result only when there are exactly two parts, each trimmed of Unicode
whitespace: ``Tacoma`` and ``WA``. Anything else, null included, becomes the
sentinel ``NA`` / ``NA``, so all unparseable locations of one title and
company merge into a single posting. Case is kept, and a suffix such as
``CA  (Downtown area)`` stays part of the state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "NA"

# Characters Python's str.strip() treats as whitespace: the Unicode
# White_Space property plus the four ASCII information separators.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_location(c: Column | str) -> Column:
    """Struct ``<city: string, state: string>`` for a raw location."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.regexp_replace(c, r"\p{Nd}", ""), ",", -1)
    two = c.isNotNull() & (F.size(parts) == 2)
    city = F.when(two, _trim(F.get(parts, 0))).otherwise(F.lit(NA))
    state = F.when(two, _trim(F.get(parts, 1))).otherwise(F.lit(NA))
    return F.struct(city.alias("city"), state.alias("state"))
