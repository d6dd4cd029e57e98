"""Date and time expressions.

Crawl dates arrive as text and are only trusted when written exactly as
``yyyy-MM-dd`` with ASCII digits and naming a real calendar day. UTC days and
hours are computed from epoch microseconds so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# ASCII digits only: full-width digits and other Unicode digits are rejected.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """The date named by a ``yyyy-MM-dd`` string, or null.

    Null when the text is null, has another shape (``2024/03/05``,
    ``2024-3-5``, a time part) or names no real day (``2024-02-30``).
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in days, as an int."""
    return F.datediff(_col(later), _col(earlier)).cast("int")
