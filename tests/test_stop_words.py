"""The stop-word list must not depend on where Spark's jars lie."""

from pyspark.ml.feature import StopWordsRemover

from jobsift.plans import common


def test_same_list_with_and_without_jars(spark, monkeypatch, tmp_path):
    expected = StopWordsRemover.loadDefaultStopWords("english")
    assert common.packaged_stop_words() == expected
    monkeypatch.setattr(common.pyspark, "__file__", str(tmp_path / "pyspark" / "__init__.py"))
    monkeypatch.delenv("SPARK_HOME", raising=False)
    assert common.packaged_stop_words() == expected
