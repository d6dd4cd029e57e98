"""Near-duplicate pairs against brute force, and the backfill against per-day runs."""

import datetime
import random

import numpy as np
from pyspark.sql import functions as F

from jobsift.operators import backfill
from jobsift.operators import postings as P
from jobsift.operators import similarity as SIM
from jobsift.plans import ranking
from jobsift.sources import tables


def random_features(spark, n=120, seed=3):
    """Sparse non-negative vectors with planted near-duplicates."""
    rng = random.Random(seed)
    base = {}
    rows = []
    for j in range(n):
        if j % 10 == 1 and j - 1 in base:
            vec = {b: w * (1 + rng.uniform(-0.05, 0.05)) for b, w in base[j - 1].items()}
        else:
            vec = {rng.randrange(40): rng.uniform(0.1, 3.0) for _ in range(rng.randrange(0, 12))}
        base[j] = vec
        rows += [(j, b, float(w)) for b, w in vec.items()]
    return spark.createDataFrame(rows, "job_id long, bucket int, weight double"), base


def brute_pairs(vectors, threshold):
    ids = sorted(vectors)
    mat = np.zeros((len(ids), 40))
    for i, j in enumerate(ids):
        for b, w in vectors[j].items():
            mat[i, b] = w
    norms = np.linalg.norm(mat, axis=1)
    out = {}
    for a in range(len(ids)):
        for b in range(a + 1, len(ids)):
            if norms[a] > 0 and norms[b] > 0:
                c = mat[a] @ mat[b] / (norms[a] * norms[b])
                if c >= threshold:
                    out[(ids[a], ids[b])] = c
    return out


def test_exact_pairs_equal_brute_force(spark):
    feats, vectors = random_features(spark)
    for threshold in (0.9, 0.5):
        got = {(r["job_id_a"], r["job_id_b"]): r["cosine"] for r in SIM.similar_pairs(feats, threshold).collect()}
        expected = brute_pairs(vectors, threshold)
        assert set(got) == set(expected)
        assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_pairs_within_groups_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(SIM, "BLOCK_VECTORS", 7)
    feats, vectors = random_features(spark, n=150, seed=8)
    group = lambda j: "big" if j % 10 < 6 else f"g{j % 10}"  # splits some of the planted pairs
    groups = spark.createDataFrame([(j, group(j)) for j in vectors], "job_id long, group string")
    expected = {p for p in brute_pairs(vectors, 0.7) if group(p[0]) == group(p[1])}
    got = [(r["job_id_a"], r["job_id_b"]) for r in SIM.similar_pairs(feats, 0.7, groups).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 10
    partners = [r[0] for r in SIM.postings_with_partner(feats, 0.7, groups).collect()]
    assert sorted(partners) == sorted({j for p in expected for j in p})


def test_company_repost_rates(spark, sf0001):
    rates = {r.company: (r.postings, r.reposted, r.share) for r in ranking.company_repost_rates(spark, sf0001).collect()}
    postings = P.dedup_postings(tables.sightings(spark, sf0001))
    company = {r.job_id: r.company for r in postings.select("job_id", "company").collect()}
    features = ranking.FT.featurize(postings)[0].collect()
    vectors = {}
    for r in features:
        vectors.setdefault(r.job_id, np.zeros(350))[r.bucket] = r.weight
    ids = [j for j, v in vectors.items() if v.any()]
    units = np.array([vectors[j] / np.linalg.norm(vectors[j]) for j in ids])
    near = units @ units.T >= 0.9
    reposted = {ids[i] for i in range(len(ids)) if any(near[i, k] and k != i and company[ids[i]] == company[ids[k]] for k in range(len(ids)))}
    expected = {}
    for j, c in company.items():
        n, m, _ = expected.get(c, (0, 0, 0))
        expected[c] = (n + 1, m + (j in reposted), (m + (j in reposted)) / (n + 1))
    assert rates == expected and reposted


def test_approx_pairs_are_exact_and_recall_most(spark):
    feats, vectors = random_features(spark, n=200, seed=5)
    expected = brute_pairs(vectors, 0.9)
    got = {(r["job_id_a"], r["job_id_b"]): r["cosine"] for r in SIM.approx_similar_pairs(feats, 0.9).collect()}
    assert all(a < b for a, b in got)
    assert set(got) <= set(expected)
    assert len(set(got) & set(expected)) >= 0.9 * len(expected)


def test_only_similar_postings_leave_the_approximate_search(spark):
    rng = np.random.default_rng(4)
    weights = rng.uniform(0.3, 2.5, (400, 350)) * (rng.random((400, 350)) < 0.33)
    weights[1::20] = weights[::20] * rng.uniform(0.9, 1.1, (20, 350))
    rows = [(j, int(b), float(weights[j, b])) for j in range(400) for b in np.flatnonzero(weights[j])]
    vectors = SIM._vectors(SIM.unit_vectors(spark.createDataFrame(rows, "job_id long, bucket int, weight double")))
    close = [tuple(r) for r in SIM._close_sketches(SIM._sketches(vectors, 24, 12, 350, 17), 24, 12, 0.9).collect()]
    # Some 3,000 of the 79,800 pairs share a band.
    assert set(close) >= {(j, j + 1) for j in range(0, 400, 20)} and len(close) == len(set(close)) <= 25


def test_backfill_days_equal_runs_on_the_log_of_that_day(spark, sf0001):
    days = ranking.ranking_backfill(spark, sf0001, start="2024-03-25", end="2024-03-31").toPandas()
    for day in ("2024-03-25", "2024-03-31"):
        s = tables.sightings(spark, sf0001)
        upto = P.with_crawl_date(s).where(F.col("date") <= F.lit(day).cast("date"))
        upto = upto.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
        inputs = ranking.ranking_inputs(upto, tables.exemplars(spark, sf0001), day)
        expected = ranking.ranked_lists(inputs).select("region", "rank", "job_id", "date", "score").toPandas()
        got = days[days.as_of == datetime.date.fromisoformat(day)][["region", "rank", "job_id", "date", "score"]]
        assert sorted(map(tuple, got.astype(str).values.tolist())) == sorted(
            map(tuple, expected.astype(str).values.tolist())
        )


def test_backfill_sorts_versions_without_their_texts(spark, sf0001):
    versions = backfill.posting_versions(tables.sightings(spark, sf0001), F.lit("2024-03-31").cast("date"))
    assert "text_key" in versions.columns and not {"text", "link"} & set(versions.columns)
