"""Title classes, relevance and report regions.

A posting is relevant when its title names a data role. One ordered rule list
drives both the relevance filter and the classifier, so a relevant title never
gets the ``NA`` class. Tests are case-sensitive substring tests without word
boundaries: ``HTML Developer`` contains ``ML`` and ``RETAIL Lead`` contains
``AI``, while ``data scientist`` matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered title-class rules: the first class with a matching keyword wins.
TITLE_CLASS_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("ML", ("Machine Learn", "ML")),
    ("AI", ("Artificial Intel", "AI")),
    ("STAT", ("Statist",)),
    ("ANA", ("Analytic",)),
    ("DS", ("Data Scientist",)),
    ("PRG", ("Programmer",)),
    ("DE", ("Data Engin",)),
)

# Every keyword of the rules above: a title is relevant when it holds any.
RELEVANT_KEYWORDS: tuple[str, ...] = tuple(k for _, keys in TITLE_CLASS_RULES for k in keys)

TITLE_CLASSES: tuple[str, ...] = tuple(sorted(name for name, _ in TITLE_CLASS_RULES))

# States the regional reports cover; NJ is reported with NY.
COVERED_STATES: tuple[str, ...] = ("CA", "NY", "NJ", "WA", "OR")
STATE_TO_REGION: dict[str, str] = {"CA": "CA", "NY": "NY", "NJ": "NY", "WA": "WA", "OR": "OR"}
REGIONS: tuple[str, ...] = ("CA", "NY", "OR", "WA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _contains_any(c: Column, keywords) -> Column:
    cond = None
    for k in keywords:
        test = c.contains(k)
        cond = test if cond is None else (cond | test)
    return cond


def classify_title(c: Column | str, rules=TITLE_CLASS_RULES, default: str = "NA") -> Column:
    """Title class of the first matching rule; ``default`` otherwise or for null."""
    c = _col(c)
    expr = None
    for name, keys in rules:
        cond = _contains_any(c, keys)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def is_relevant_title(c: Column | str, keywords=RELEVANT_KEYWORDS) -> Column:
    """True when the title contains any keyword; false for null titles."""
    return F.coalesce(_contains_any(_col(c), keywords), F.lit(False))


def region_of_state(c: Column | str, mapping: dict[str, str] = STATE_TO_REGION) -> Column:
    """Report region of a state, or null when the state is not covered."""
    c = _col(c)
    expr = None
    for state, region in mapping.items():
        expr = F.when(c == state, F.lit(region)) if expr is None else expr.when(c == state, F.lit(region))
    return expr
