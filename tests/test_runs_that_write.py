"""Runs that append to stored tables: a second run adds nothing."""

from jobsift.plans import log, pages


def test_ingest_and_recovery_append_each_record_once(spark, sf0001, tmp_path):
    path, rejects, recovered = (str(tmp_path / name) for name in ("log", "rejects", "recovered"))
    expected = pages.ingest_pages(spark, sf0001)
    keys = lambda df: sorted(map(tuple, df.select("page_id", "pos").collect()))
    for _ in range(2):
        pages.write_ingested_pages(spark, sf0001, path, rejects)
        assert keys(spark.read.json(path)) == keys(expected)
        assert keys(spark.read.parquet(rejects)) == keys(pages.card_rejects(spark, sf0001))
    missing = keys(pages.recover_missing_sightings(spark, sf0001))
    for _ in range(2):
        pages.write_recovered(spark, sf0001, recovered)
        assert keys(spark.read.schema("page_id long, pos int").json(recovered)) == missing
    pages.write_recovered(spark, sf0001, path)  # all of them are in this log already
    assert keys(spark.read.json(path)) == keys(expected)


def test_archive_and_quarantine_hold_each_row_once(spark, sf0001, tmp_path):
    archive, quarantine = str(tmp_path / "archive"), str(tmp_path / "quarantine")
    bad = log.validate_sightings(spark, sf0001).where("reason IS NOT NULL")
    for _ in range(2):
        pages.write_archive(spark, sf0001, archive)
        log.write_quarantine(spark, sf0001, quarantine)
        stored = spark.read.parquet(archive).select("page_id", "archive_key")
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, pages.archive_pages(spark, sf0001).select("page_id", "archive_key").collect()))
        assert spark.read.parquet(quarantine).count() == bad.count()
