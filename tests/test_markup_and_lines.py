"""Values that look like markup or structure inside cards and delivery lines (made up for the tests)."""

from pyspark.sql import functions as F

from jobsift.operators import extract
from jobsift.operators.trends import ewma
from jobsift.sources.sighting_log import parse_lines, parsed_record

CARD = (
    '<p>a > b</p><a class="x" data-tn-element="jobTitle" href="/job?a=1" title="Data Scientist (salary > 100k)">Data</a>'
    '<span class="company">Acme</span><span class="location">Salem, OR</span><a href="/next" title="no > marker">next</a>'
)


def test_greater_than_inside_quoted_attributes(spark):
    pages = spark.createDataFrame([(1, "listing", 200, CARD)], "page_id long, kind string, http_status int, html string")
    card = extract.listing_cards(pages).collect()
    assert [(r.title, r.company, r.location) for r in card] == [("Data Scientist (salary > 100k)", "Acme", "Salem, OR")]
    links = extract.listing_links(pages).collect()
    assert [(r.title, r.href) for r in links] == [("Data Scientist (salary > 100k)", "/job?a=1")]


def test_one_json_object_and_nothing_else(spark):
    good = ['{"title":"a","tags":["x",{"y":[1]}]}', " {} ", '{"a":{"b":null}}\n', '{"a":"}]{"}', '{"a":[{"b":{}} ]}']
    bad = ['{"a":1}{', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1},2', '{"a":1},"b":2', "[1]", '"a"', "", "{", '{"a":1} x', None]
    bad += ['{"a":1}]}', '{"a":1}],"v":[{"a":2}', '{"title":"\\u12"}', "{'a':1}", '{"a":1,}', '{"a":1 ', "{}{}", "{} []"]
    lines = spark.createDataFrame([(b,) for b in good + bad], "body string")
    found = lines.select("body", parsed_record(F.col("body")).isNotNull().alias("ok")).collect()
    assert [r.body for r in found if r.ok] == good


def test_a_repeated_key_keeps_its_last_value(spark):
    body = '{"title":"a","date":"2024-03-01","title":"b"}'
    lines = spark.createDataFrame([(1, "json/2024/03/01/05/x", body)], "line_id long, path string, body string")
    row = parse_lines(lines).first()
    assert (row.title, str(row.date), row.reason) == ("b", "2024-03-01", None)


def test_average_counts_the_whole_history(spark):
    days = spark.range(400).select(F.lit("s").alias("series"), F.col("id").alias("date"), F.when(F.col("id") == 0, 1e60).otherwise(0).alias("n"))
    last = ewma(days).orderBy(F.desc("date")).first()
    assert last.ewma > 0
