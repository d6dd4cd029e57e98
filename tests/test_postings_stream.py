"""Postings merged batch by batch equal a rebuild, and most batches write only their own postings."""

import datetime
import random

import pytest

from jobsift.operators.postings import dedup_postings
from jobsift.sources.tables import SIGHTINGS_SCHEMA
from jobsift.streaming import postings as SP


def test_segments_cover_every_batch_once():
    for n in range(1, 70):
        covered = [m for end in SP.current_segments(n) for m in range((end & (end - 1)) + 1, end + 1)]
        assert sorted(covered) == list(range(1, n + 1))
        assert len(SP.current_segments(n)) <= n.bit_length()


def test_each_batch_equals_a_rebuild(spark, tmp_path):
    """The sightings are made up: late, repeated, undated, and some without a title."""
    rng = random.Random(4)
    out, seen, written = str(tmp_path), [], []
    with pytest.raises(ValueError, match="no batch"):
        SP.read_postings(spark, out)
    for n in range(1, 8):
        rows = []
        for i in range(rng.choice([0, 5, 12])):
            day = rng.randint(1, 9)
            date = rng.choice([f"2024-01-{day:02}"] * 8 + ["2024/01/03", None])
            when = datetime.datetime(2024, 1, 10, n, rng.randrange(60))
            rows.append((100 * n + i, when, rng.choice(["AI Lead", "ML", None]), rng.choice("AB"), "Salem, OR", f"/{n}/{i}", date, rng.choice(["t", None])))
        rows += rng.sample(seen, min(3, len(seen)))
        seen += rows
        batch = spark.createDataFrame(rows, SIGHTINGS_SCHEMA)
        for _ in range(2 if n in (4, 5) else 1):  # a batch that is repeated after a failure
            SP.add_batch(batch, out, n)
        found = SP.read_postings(spark, out)
        expected = dedup_postings(spark.createDataFrame(seen, SIGHTINGS_SCHEMA))
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.select(*found.columns).collect()))
        if n % 2:
            own = dedup_postings(batch).count()
            assert spark.read.parquet(f"{out}/segments/batch={n}").count() == own
