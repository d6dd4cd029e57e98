"""The daily chain from pages to lists: equal to ranking an enlarged log, also after a stop."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from jobsift.plans import crawl, pages, ranking
from jobsift.sources import runs, tables

DAY = "2024-03-31"


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    """Lists over the log with the missing records put in by hand."""
    missing = sorted(pages.recover_missing_sightings(spark, sf0001).collect(), key=lambda r: (r.page_id, r.pos))
    log = tables.sightings(spark, sf0001)
    last = log.agg(F.max("record_id"), F.max("delivered_at")).first()
    rows = [(last[0] + 1 + i, last[1], r.title, r.company, r.location, r.link, str(r.date), r.text) for i, r in enumerate(missing)]
    full = log.unionByName(spark.createDataFrame(rows, log.schema))
    lists = ranking.ranked_lists(ranking.ranking_inputs(full, tables.exemplars(spark, sf0001), DAY))
    assert missing
    return len(missing), sorted(map(repr, lists.collect()))


def test_a_second_run_adds_nothing(spark, sf0001, tmp_path, expected):
    out = str(tmp_path)
    schema = tables.sightings(spark, sf0001).schema
    for number in (1, 2):
        found = crawl.crawl_to_region_lists(spark, sf0001, DAY, out)
        assert sorted(map(repr, found.collect())) == expected[1]
        assert runs.read_all(spark, out, "log", schema).count() == expected[0]
        assert f"run={number}" in found.inputFiles()[0]
    rejected = runs.read_current(spark, out, "rejected_cards")
    assert sorted(rejected.collect()) == sorted(pages.card_rejects(spark, sf0001).collect())


def test_a_stopped_run_goes_on(spark, sf0001, tmp_path, expected, monkeypatch):
    out = str(tmp_path)
    write, written = DataFrameWriter.parquet, []

    def failing(self, path, *args, **kwargs):
        written.append(path.split("/")[-2])
        if len(written) in (2, 5):
            raise OSError("stopped for the test")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    for _ in range(2):
        with pytest.raises(OSError, match="stopped"):
            crawl.crawl_to_region_lists(spark, sf0001, DAY, out)
    found = crawl.crawl_to_region_lists(spark, sf0001, DAY, out)
    assert sorted(map(repr, found.collect())) == expected[1]
    repeated = {t for t in written if written.count(t) > 1}
    assert len(repeated) == 2 and all("run=1" in f for f in found.inputFiles())
