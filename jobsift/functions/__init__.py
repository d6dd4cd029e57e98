"""Column expressions. Every function here maps Columns to a Column and stays
inside the JVM (built-in Spark SQL functions), except the HTML character
reference decoder, which is an Arrow-batched pandas UDF."""

from jobsift.functions.dates import strict_date, utc_date, utc_hour_start, days_between
from jobsift.functions.location import (
    normalize_location,
    NA,
)
from jobsift.functions.titles import (
    TITLE_CLASS_RULES,
    RELEVANT_KEYWORDS,
    classify_title,
    is_relevant_title,
    region_of_state,
    COVERED_STATES,
    REGIONS,
)
from jobsift.functions.text import (
    clean_text,
    tokenize,
    remove_stop_words,
    bigrams,
    md5_bucket,
    default_stop_words,
)
from jobsift.functions.html import (
    html_to_text,
    strip_tags,
    decode_references,
    flatten_whitespace,
    trim_unicode,
)

__all__ = [
    "strict_date",
    "utc_date",
    "utc_hour_start",
    "days_between",
    "normalize_location",
    "NA",
    "TITLE_CLASS_RULES",
    "RELEVANT_KEYWORDS",
    "classify_title",
    "is_relevant_title",
    "region_of_state",
    "COVERED_STATES",
    "REGIONS",
    "clean_text",
    "tokenize",
    "remove_stop_words",
    "bigrams",
    "md5_bucket",
    "default_stop_words",
    "html_to_text",
    "strip_tags",
    "decode_references",
    "flatten_whitespace",
    "trim_unicode",
]
