"""Column functions: golden cases and differential checks."""

import datetime
import html
from html.parser import HTMLParser

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsift.functions import html as html_functions
from jobsift.functions import (
    bigrams,
    classify_title,
    clean_text,
    html_to_text,
    is_relevant_title,
    md5_bucket,
    normalize_location,
    remove_stop_words,
    strict_date,
    tokenize,
)
from jobsift.operators.trends import ewma
from jobsift.operators.scoring import percent


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, city, state",
    [
        ("Seattle, WA 98101", "Seattle", "WA"),
        ("Tacoma, WA 98402", "Tacoma", "WA"),
        (" Tacoma ,\tWA ", "Tacoma", "WA"),
        ("29 Palms, CA", "Palms", "CA"),
        ("Redmond, WA ９８０５２", "Redmond", "WA"),
        ("Remote", "NA", "NA"),
        ("Brooklyn, New York, NY", "NA", "NA"),
        ("", "NA", "NA"),
        (None, "NA", "NA"),
        ("Oakland, CA 94607 (Downtown area)", "Oakland", "CA  (Downtown area)"),
    ],
)
def test_normalize_location(spark, raw, city, state):
    r = one(spark, raw, normalize_location)
    assert (r["city"], r["state"]) == (city, state)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("C++ & SQL, 5+ yrs!", "c sql yrs "),
        (" Résumé", " r sum "),
        (None, None),
    ],
)
def test_clean_text(spark, raw, expected):
    assert one(spark, raw, clean_text) == expected


@pytest.mark.parametrize(
    "clean, tokens",
    [(" a b ", ["", "a", "b"]), ("", [""]), (" ", []), ("red fox", ["red", "fox"]), (None, [])],
)
def test_tokenize(spark, clean, tokens):
    assert one(spark, clean, tokenize) == tokens


def test_stop_words_and_bigrams(spark):
    df = spark.createDataFrame([(["red", "the", "fox", "runs"],), (["", "a", "b"],), (["solo"],)], "t array<string>")
    rows = df.select(remove_stop_words(F.col("t")).alias("f")).select("f", bigrams(F.col("f")).alias("b")).collect()
    assert rows[0]["b"] == ["red fox", "fox runs"]
    assert rows[1]["f"] == ["", "b"] and rows[1]["b"] == [" b"]
    assert rows[2]["b"] == []


def test_md5_bucket(spark):
    df = spark.createDataFrame([("data science",), ("red fox",)], "g string")
    assert [r[0] for r in df.select(md5_bucket(F.col("g"))).collect()] == [331, 91]


@pytest.mark.parametrize(
    "title, cls",
    [
        ("Machine Learning Data Scientist", "ML"),
        ("HTML Developer", "ML"),
        ("RETAIL Lead", "AI"),
        ("Statistical Programmer", "STAT"),
        ("Data Scientist, Analytics", "ANA"),
        ("Data Scientist", "DS"),
        ("SAS Programmer", "PRG"),
        ("Data Engineer", "DE"),
        ("data scientist", "NA"),
        ("Data Analyst", "NA"),
        (None, "NA"),
    ],
)
def test_classify_title(spark, title, cls):
    assert one(spark, title, classify_title) == cls
    assert one(spark, title, is_relevant_title) == (cls != "NA")


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-03-05", datetime.date(2024, 3, 5)),
        ("2024-02-30", None),
        ("2024-3-5", None),
        ("2024/03/05", None),
        ("2024-03-22T00:00:00", None),
        ("２０２４-03-05", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_date(spark, raw, expected):
    assert one(spark, raw, strict_date) == expected


def test_percent_truncates_before_averaging(spark):
    import numpy as np

    def cos(a, b):
        a, b = np.array(a, float), np.array(b, float)
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))

    df = spark.createDataFrame([(cos([1, 0, 1], [1, 0, 0]),), (cos([1, 0, 1], [1, 1, 1]),), (None,)], "c double")
    pcts = [r[0] for r in df.select(percent(F.col("c"))).collect()]
    assert pcts == [70, 81, 0]
    assert sum(pcts[:2]) / 2 == 75.5


def test_ewma_matches_pandas(spark):
    golden = spark.createDataFrame([("s", datetime.date(2024, 1, d + 1), n) for d, n in enumerate([4, 0, 2, 6])], "series string, date date, n long")
    got = [round(r["ewma"], 6) for r in ewma(golden).orderBy("date").collect()]
    assert got == [4.0, 1.714286, 1.837838, 3.36]
    values = [(i * 7919) % 13 for i in range(400)]
    long_series = spark.createDataFrame(
        [("s", datetime.date(2000, 1, 1) + datetime.timedelta(days=i), v) for i, v in enumerate(values)],
        "series string, date date, n long",
    )
    ours = [r["ewma"] for r in ewma(long_series).orderBy("date").collect()]
    theirs = pd.Series(values, dtype=float).ewm(span=7).mean().tolist()
    assert max(abs(a - b) for a, b in zip(ours, theirs)) < 1e-9


class _TextOnly(HTMLParser):
    """Text of a document with script and style contents dropped."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def reference_text(page):
    p = _TextOnly()
    p.feed(page)
    p.close()
    return "".join(p.parts)


def test_only_references_leave_the_jvm(spark):
    """Decoding agrees with ``html.unescape`` and hands Python no text around the references."""
    texts = ["&amp;x&lt", "a &amp; b &notit; &#x41 &#65;&#0; && & &;", "&nope; tail", "&#128;é&copy2", "none", "", None, "&" + "y" * 40, "\U0001f600&hearts;\n&amp"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.d for r in frame.select(html_functions.decode_references("t").alias("d")).collect()] == [t and html.unescape(t) for t in texts]
    sent = html_functions.references("t")
    assert [r.s for r in frame.select(sent.alias("s")).collect()][2:6] == [["&nope;"], ["&#128;", "&copy2"], None, None]


def test_html_to_text_golden(spark):
    assert one(spark, '<p>A</p><script>x="</p>"</script><p>B &amp; C</p>', html_to_text) == "AB & C"
    assert one(spark, "a<!-- never closed <p>x</p>", html_to_text) == "a"
    assert one(spark, "<ul><li>x</li></u", html_to_text) == "x"
    assert one(spark, '<a title="a>b">t</a> &copy; &#39;&#x41;', html_to_text) == "t © 'A"


@pytest.mark.parametrize("table", ["pages", "raw_pages"])
def test_html_to_text_agrees_with_html_parser(spark, sf001, table):
    pages = spark.read.parquet(f"{sf001}/{table}.parquet")
    if table == "raw_pages":
        # Complete pages only: the standard parser keeps a tag cut off at the end as text.
        pages = pages.where("http_status = 200 AND html LIKE '%</html>'")
    rows = pages.select("html", html_to_text(F.col("html")).alias("t")).collect()
    assert rows
    bad = [r for r in rows if reference_text(r["html"]) != r["t"]]
    assert not bad, bad[0]["t"][:200]
