"""Term counts equal a plain count, and are finished within each text."""

from collections import Counter

from pyspark.sql import functions as F

from jobsift.functions.text import md5_bucket
from jobsift.operators import features as FT


def test_counts_need_no_grouping_over_rows(spark):
    texts = [(1, "red fox red fox red fox blue"), (2, "alone"), (3, None), (4, ""), (5, " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)))]
    postings = spark.createDataFrame(texts, "job_id long, text string")
    counts = FT.term_counts(postings, num_buckets=7)
    assert counts.dtypes == [("job_id", "bigint"), ("bucket", "int"), ("tf", "bigint")]
    terms = FT.with_terms(postings).select("job_id", F.explode("bigrams").alias("term"))
    expected = Counter((r.job_id, r.bucket) for r in terms.select("job_id", md5_bucket("term", 7).alias("bucket")).collect())
    assert sorted(map(tuple, counts.collect())) == sorted((*key, n) for key, n in expected.items())
    # A map of all (text, bucket) pairs of a task would grow with its texts.
    assert "Aggregate" not in counts._jdf.queryExecution().optimizedPlan().toString()
