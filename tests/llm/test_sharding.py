"""The shuffle into shards: exact sizes, and every arrangement equally likely."""

import math
from collections import Counter

import numpy as np
import pytest

from jobsift.llm import sharding


def test_counts_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    draws = Counter(sharding.hypergeometric(rng, 5, 7, 6) for _ in range(20_000))
    for k in range(6):
        expected = 20_000 * math.comb(5, k) * math.comb(7, 6 - k) / math.comb(12, 6)
        assert abs(draws[k] - expected) < 5 * math.sqrt(expected) + 1
    many = [sharding.hypergeometric(rng, 10**11, 7 * 10**11, 10**6) for _ in range(400)]
    assert abs(np.mean(many) - 125_000) < 5 * math.sqrt(10**6 * 7 / 64 / 400)


def test_matrix_has_the_sizes_of_partitions_and_shards():
    rows, shards = [0, 1, 500, 3, 10_000], sharding.shard_sizes(10_504, 7)
    counts = sharding.communication_matrix(rows, shards, 3)
    assert counts.sum(1).tolist() == rows and counts.sum(0).tolist() == shards
    assert max(shards) - min(shards) <= 1 and (counts >= 0).all()


def test_all_arrangements_are_equally_likely():
    seen = Counter()
    for seed in range(24_000):
        counts = sharding.communication_matrix([3, 1], [2, 2], seed)
        dealt = [zip(*sharding.deal_partition(counts[i], seed, i), strict=True) for i in range(2)]
        rows = [(*to, (i, row)) for i, part in enumerate(dealt) for row, to in enumerate(part)]
        seen[tuple(r[-1] for r in sorted(rows))] += 1
    assert len(seen) == math.factorial(4)
    # Chi-squared with 23 degrees of freedom: above 50 in 1 of 1,000 series.
    assert sum((n - 1000) ** 2 / 1000 for n in seen.values()) < 50


@pytest.mark.parametrize("block_rows", [10, 1000])
def test_rows_stay_whole_and_slots_have_no_gaps(spark, monkeypatch, block_rows, tmp_path):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    rows = [(i % 50 if i % 7 else None, "same" if i % 3 else None, -1, -2) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot int").repartition(5).checkpoint()
    dealt = sharding.shuffle_into_shards(docs, 8, 1)
    found = dealt.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) and len(v) in (125, 126) for v in slots.values())
    assert sorted(map(repr, sharding.shuffle_into_shards(docs, 8, 1).collect())) == sorted(map(repr, found))
    sharding.write_shards(dealt, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "shard=3")).count() == len(slots[3])


def test_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [r.slot for r in sharding.shuffle_into_shards(docs).collect()] == [0]
    assert sharding.shuffle_into_shards(docs.limit(0)).collect() == []
