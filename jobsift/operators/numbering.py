"""Gap-free row numbers in a global order, without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into
one task. Instead the ordered rows are cut into *segments* that are contiguous
in the order (for example one crawl date, or a slice of one date):

1. each segment is numbered by a window partitioned by the segment;
2. segment sizes are counted (a small table: one row per segment);
3. each segment's offset is the running total of the sizes before it, a
   window over that small table;
4. number = offset + row number within the segment.

The segment table is bounded by the number of segments (days times slices),
not by the rows, so it is broadcast. A day that holds most of the rows is cut
into slices at approximate quantiles of a secondary order key, which keeps
each window partition small however skewed the days are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OFFSET = "_seg_offset"
_SIZE = "_seg_size"
_RN = "_seg_rn"
_SLICE = "_slice"


def number_by_segments(
    df: DataFrame,
    out_col: str,
    segment_cols: Sequence[str],
    segment_order: Sequence[Column],
    row_order: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``out_col`` = 1..n within each ``group_cols`` group.

    Rows are ordered by ``segment_order`` (sort expressions over the segment
    columns) and then, inside a segment, by ``row_order``; the order must be
    total for the numbers to be deterministic.
    """
    keys = [*group_cols, *segment_cols]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.partitionBy(*group_cols).orderBy(*segment_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    in_segment = Window.partitionBy(*keys).orderBy(*row_order)
    numbered = df.withColumn(_RN, F.row_number().over(in_segment))
    # One row per segment: bounded by days x slices (or groups x days), never by row count.
    return (
        numbered.join(F.broadcast(offsets), keys)
        .withColumn(out_col, (F.col(_OFFSET) + F.col(_RN)).cast("bigint"))
        .drop(_OFFSET, _RN)
    )


def add_quantile_slices(
    df: DataFrame,
    segment_col: str,
    value: Column,
    slices: int = 32,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``_slice``: which of ``slices`` approximate quantile ranges of ``value``
    a row falls in, within its ``segment_col`` value.

    Rows with equal ``value`` always share a slice, and slices are ordered like
    ``value``, so (segment, slice, value) sorts like (segment, value).
    """
    if slices <= 1:
        return df.withColumn(_SLICE, F.lit(0))
    probs = [i / slices for i in range(1, slices)]
    bounds = df.groupBy(segment_col).agg(
        F.percentile_approx(value, probs, accuracy).alias("_bounds")
    )
    # One row per segment value (a crawl day): bounded by the calendar.
    return (
        df.join(F.broadcast(bounds), segment_col)
        .withColumn(_SLICE, F.size(F.filter("_bounds", lambda b: b < value)))
        .drop("_bounds")
    )
