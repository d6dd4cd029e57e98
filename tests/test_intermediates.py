"""Who owns stored intermediates: released after the block, or never stored."""

import pytest
from pyspark.sql import functions as F

from jobsift import session


@pytest.fixture
def without_checkpoints(monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: None)


def held(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_nothing_stays_after_the_block(spark, without_checkpoints):
    before = held(spark)
    with session.intermediates():
        kept = session.reuse(spark.range(5).withColumn("r", F.rand()))
        assert sorted(kept.collect()) == sorted(kept.collect()) and held(spark) == before + 1
        with session.intermediates(store=False):
            plain = spark.range(5)
            assert session.reuse(plain) is plain
    assert held(spark) == before
    with pytest.raises(KeyError), session.intermediates():
        session.reuse(spark.range(3)).count()
        raise KeyError("made up for the test")
    assert held(spark) == before


def test_a_job_without_storage_gives_the_same(spark, sf0001):
    from jobsift.plans.features import featurize_postings

    with session.intermediates(store=False):
        plain = sorted(map(repr, featurize_postings(spark, sf0001).collect()))
    assert plain == sorted(map(repr, featurize_postings(spark, sf0001).collect()))
