"""Uniform shuffle of a table into shards of exact size.

How many rows each input partition sends to each shard is drawn first, as a table of
counts whose rows add up to the partitions' sizes and whose columns add up to the shards'
sizes. Drawn from the hypergeometric distribution, these counts are what a shuffle of the
whole table would give, so that each partition can then deal its own rows by itself:

1. count the rows of each partition, and draw the table of counts on the driver (one
   number for each partition and shard);
2. each task permutes its part of the deal: a row goes where the permuted list of
   destinations says;
3. rows are exchanged once;
4. each shard is permuted again, by random numbers that sort its rows. Ranges of these
   numbers are blocks, which are sorted apart, so no task holds a shard.

Every random number follows from the seed and a row's place in the input: a task that
runs again after a lost executor deals its rows the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1000  # rows of a shard that are sorted together, on average
_PLACE_BITS = 33  # Spark numbers rows as partition * 2^33 + row
_KEY_BITS = 62


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good, drawn without replacement from ``good + bad``.

    Inverts the distribution around its mode, 12 standard deviations and 40 rows each way;
    what lies beyond has less probability than a random double can tell. NumPy's own
    sampler ends at 10^9 rows.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    total = good + bad
    mode = (drawn + 1) * (good + 1) // (total + 2)
    share = good / total
    width = int(12 * np.sqrt(drawn * share * (1 - share) * (total - drawn) / max(total - 1, 1))) + 40
    low, high = max(low, mode - width), min(high, mode + width)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k) / ((k + 1) * (bad - drawn + k + 1)))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, with the given sums of rows and columns."""
    rng = np.random.default_rng([1, seed])
    free = list(shards)
    counts = np.zeros((len(rows), len(shards)), np.int64)
    for i, left in enumerate(rows):
        rest = sum(free)
        for j, room in enumerate(free):
            rest -= room
            counts[i, j] = hypergeometric(rng, room, rest, left)
            free[j] -= int(counts[i, j])
            left -= int(counts[i, j])
    return counts


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Sizes that add up to ``rows`` and differ by one at most."""
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def deal_partition(counts: np.ndarray, seed: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard of each row of a partition, in random order, and the numbers that will sort rows in their shard."""
    rng = np.random.default_rng([2, seed, part])
    shard = rng.permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
    return shard, rng.integers(0, 1 << _KEY_BITS, len(shard))


def _dealer(partitions: dict[int, int], counts: np.ndarray, seed: int):
    """Column function from a row's place in the input to its shard and its random number there."""

    @F.pandas_udf("shard int, key long")
    def deal(places: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        part, shard, key, seen = -1, np.zeros(0, np.int32), np.zeros(0, np.int64), 0
        for place in places:
            at = place.to_numpy()
            if len(at) and at[0] >> _PLACE_BITS != part:
                part = int(at[0] >> _PLACE_BITS)
                row = counts[partitions[part]] if part in partitions else np.zeros(counts.shape[1], np.int64)
                shard, key = deal_partition(row, seed, part)
            at = at & ((1 << _PLACE_BITS) - 1)
            seen += len(at)
            if seen > len(shard):
                raise ValueError(f"partition {part} has more rows than were counted; write the table before dealing it")
            yield pd.DataFrame({"shard": shard[at], "key": key[at]})
        if seen < len(shard):
            raise ValueError(f"partition {part} has fewer rows than were counted; write the table before dealing it")

    return deal


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Deal all rows to ``shards`` shards, every arrangement being equally likely.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard, from 0 without
    gaps; columns of these names in the input are replaced. Shard sizes differ by one at
    most. Only a row's place counts, so nulls, empty texts, repeated rows and repeated
    identifiers are dealt like any others; an empty table gives an empty result.

    The table is read twice and must come in the same partitions and order both times, as
    tables in files do. If a partition's size has changed, the job fails.
    """
    place = F.monotonically_increasing_id()
    sizes = docs.select(F.shiftright(place, _PLACE_BITS).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    found = sorted((r.part, r.rows) for r in sizes.collect())  # one row for each partition
    total = sum(n for _, n in found)
    counts = communication_matrix([n for _, n in found], shard_sizes(total, shards), seed)
    deal = _dealer({part: i for i, (part, _) in enumerate(found)}, counts, seed)

    block_bits = max(0, total // (shards * BLOCK_ROWS)).bit_length()
    plain = docs.drop("shard", "slot")
    dealt = plain.withColumn("_place", place).withColumn("_to", deal("_place"))
    block = F.shiftright("_to.key", _KEY_BITS - block_bits)
    dealt = dealt.select("*", F.col("_to.shard").alias("shard"), block.alias("_block"))

    blocks = dealt.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    in_block = Window.partitionBy("shard", "_block").orderBy("_to.key", "_place")
    placed = dealt.withColumn("_row", F.row_number().over(in_block)).join(starts, ["shard", "_block"])
    return placed.select(*plain.columns, "shard", (F.col("_start") + F.col("_row") - 1).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write one folder for each shard, whose files hold consecutive slots in order."""
    ordered = dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
