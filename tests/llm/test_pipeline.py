"""The corpus stages on a small folder with odd rows."""

import corpus_pipeline


def test_stages_on_odd_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        after = docs.count()
        assert docs.columns == columns, name
        assert before * 0.5 < after <= before, (name, before, after)
        before = after
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == before


def test_run(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "n_tokens", "ids"]
    assert found.count() == found.select("doc_id").distinct().count() > 100


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.collect() == []


def test_line_counts_do_not_replace_columns(spark):
    line = "One line with enough words"
    docs = spark.createDataFrame([(1, line, 26, "a", 7), (2, f"{line}\nown", 30, "b", 8)], "doc_id long, text string, n_chars long, lines string, removed_lines int")
    found = corpus_pipeline.without_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, line, 26, "a", 7), (2, "own", 3, "b", 8)]
