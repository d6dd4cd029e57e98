"""Scores without shared sentences against plain Python, and normalized tables that change together."""

import re
from collections import defaultdict

import pytest

from jobsift.operators import boilerplate, dimensions
from jobsift.operators import terms as TM
from jobsift.plans import postings, ranking
from jobsift.sources import runs, tables

DAY = "2024-03-31"


def cut(text):
    """Sentences by scanning the text letter by letter."""
    pieces, start = [], 0
    for i in range(1, len(text)):
        if text[i] == " " and text[i - 1] in ".!?;":
            pieces.append(text[start:i])
            start = i
    return [p.strip(" ") for p in [*pieces, text[start:]] if p.strip(" ")]


def test_sentences(spark):
    texts = ["Sr. Analyst. Apply now", " a.b; c!  d ? e.", "", "   ", "x. ", "...  . y\t. z", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", boilerplate.sentences("text").alias("s")).collect()
    assert {r.text: r.s for r in found} == {t: None if t is None else cut(t) for t in texts}


def test_rescored_postings(spark, sf0001, tmp_path):
    found = ranking.rescore_without_boilerplate(spark, sf0001, DAY, sentences_path=str(tmp_path / "shared")).collect()
    inputs = ranking.ranking_inputs(tables.sightings(spark, sf0001), tables.exemplars(spark, sf0001), DAY)
    rows = inputs.postings.collect()
    companies = defaultdict(set)
    for r in rows:
        for s in cut(r.text or ""):
            companies[s].add(r.company)
    shared = {s: len(c - {None}) for s, c in companies.items() if len(c - {None}) >= 5}
    assert {r.sentence: r.companies for r in spark.read.parquet(str(tmp_path / "shared")).collect()} == shared and shared
    clean = [r.asDict() | {"text": r.text if r.text is None else " ".join(s for s in cut(r.text) if s not in shared)} for r in rows]
    log = spark.createDataFrame([tuple(r[c] for c in inputs.postings.columns) for r in clean], inputs.postings.schema)
    counts = ranking.FT.term_counts(log)
    idf = ranking.FT.fit_idf(counts, ranking.FT.posting_count(log))
    expected = {r.job_id: r.score for r in ranking.ranked_lists(ranking.RankingInputs(log, counts, idf, inputs.matches, inputs.as_of)).collect()}
    scores = {r.job_id: (r.region, r.score) for r in ranking.ranked_lists(inputs).collect()}
    removed = {r.job_id: sum(s in shared for s in cut(r.text or "")) for r in rows}
    assert {r.job_id: (r.region, r.score, r.clean_score, r.removed) for r in found} == {j: (*scores[j], expected[j], removed[j]) for j in scores}
    assert any(r.removed and r.score != r.clean_score for r in found)


def test_equal_differences_rank_by_word(spark):
    """Made up so that shares with unlike denominators differ by the same fraction."""
    rows = [("A", ["b", "a", "a", ""]), ("A", ["b", "a"]), ("A", None), ("B", ["c"]), ("B", ["c", "b"]), ("B", []), ("B", ["a"])]
    found = TM.class_terms(spark.createDataFrame(rows, "title_class string, tokens array<string>"), 2).collect()
    assert [(r.title_class, r.rank, r.word) for r in sorted(found)] == [("A", 1, "a"), ("A", 2, "b"), ("B", 1, "c")]
    alone = TM.class_terms(spark.createDataFrame(rows[:3], "title_class string, tokens array<string>"), 5).collect()
    assert [(r.word, r.share_out) for r in sorted(alone)] == [("a", 0.0), ("b", 0.0)]


def test_tables_change_together(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path)
    first = postings.normalize_postings(spark, sf0001, out).count()
    with monkeypatch.context() as m:
        m.setattr(dimensions, "location_dimension", lambda p: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError, match="stopped"):
            postings.normalize_postings(spark, sf0001, out)
        m.undo()
        m.setattr(dimensions, "title_dimension", lambda p: p.limit(0).selectExpr("job_id AS title_id", "title", "title AS title_class"))
        m.setattr(dimensions, "link_dimensions", lambda p, *_: p.selectExpr("job_id", "job_id AS title_id", "1L AS company_id", "1L AS location_id"))
        with pytest.raises(ValueError, match="title_id"):
            postings.normalize_postings(spark, sf0001 + "/", out)
    assert runs.read_current(spark, out, "postings").count() == first
    back = runs.read_current(spark, out, "postings")
    for table, key in (("titles", "title_id"), ("companies", "company_id"), ("locations", "location_id")):
        back = back.join(runs.read_current(spark, out, table).drop("postings", "first_date", "title_class"), key, "left")
    whole = postings.dedup_postings(spark, sf0001)
    assert sorted(map(repr, back.select(whole.columns).collect())) == sorted(map(repr, whole.collect()))
