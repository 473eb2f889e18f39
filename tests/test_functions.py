"""Column functions against plain-Python statements of the same rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leafline.functions.text import clean_email, clean_phone, title_case
from leafline.functions.times import parse_iso_utc

# Latin letters (some accented), digits, spaces and word-breaking punctuation.
ALPHABET = "abcxyzABCXYZéüÇñ019 '-.,/()"


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40))
def test_title_case_matches_python_title(spark, values):
    assert _apply(spark, title_case, values) == [v.title() for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40))
def test_title_case_laws(spark, values):
    once = _apply(spark, title_case, values)
    assert _apply(spark, title_case, once) == once
    assert _apply(spark, title_case, [v.swapcase() for v in values]) == once


def test_title_case_examples(spark):
    values = ["stoke-on-trent", "bird's nest", "3rd st.john", "Very fAKE TREE", "  padded  ", None]
    assert _apply(spark, title_case, values) == [
        "Stoke-On-Trent", "Bird'S Nest", "3Rd St.John", "Very Fake Tree", "  Padded  ", None,
    ]


def test_phone_examples(spark):
    # Made-up phone numbers for the test.
    values = ["+44 123-456-7890", "+1 (628) 688-6908X23", "(415) 867-3157", "555 ext. 9", "n/a", "07700 900005", None]
    assert _apply(spark, clean_phone, values) == [
        "441234567890", "16286886908 x23", "4158673157", "555 x9", "", "07700900005", None,
    ]


def test_email_examples(spark):
    # Made-up addresses for the test.
    values = ["a..b", "a...b", "x@site..com", "A..B@X", "a....b", None]
    assert _apply(spark, clean_email, values) == [v.replace("..", ".") if v else None for v in values]


def test_iso_times(spark):
    values = [
        "2025-11-13 10:00:00.123456+01:00", "2025-11-13T10:00:00Z", "2025-11-13T10:00:00",
        "2025-11-13 10:00:00.5", "2025-02-30T10:00:00", "13/11/2025 10:00", "", None,
        "2025-11-13T10:00:00-02:30",
    ]
    got = _apply(spark, parse_iso_utc, values)
    assert got == [
        dt.datetime(2025, 11, 13, 9, 0, 0, 123456), dt.datetime(2025, 11, 13, 10), dt.datetime(2025, 11, 13, 10),
        dt.datetime(2025, 11, 13, 10, 0, 0, 500000), None, None, None, None,
        dt.datetime(2025, 11, 13, 12, 30),
    ]
