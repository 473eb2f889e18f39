"""Values and results at the edge of what the jobs meet. All of them are made up for the tests."""

import datetime as dt
import http.client
import urllib.request

import pytest
from pyspark.sql import functions as F
from leafline.functions.text import title_case
from leafline.functions.times import parse_iso_utc
from leafline.schemas import CLEAN_ROW
from leafline.sources.clean_csv import read_clean_csv, write_clean_csv
from leafline.sources.http import fetch


def test_a_time_followed_by_a_line_break_is_not_a_time(spark):
    row = spark.range(1).select(parse_iso_utc(F.lit("2026-03-02T01:02:03Z\n")), parse_iso_utc(F.lit("2026-03-02T01:02:03Z"))).first()
    assert row[0] is None and row[1] is not None


def test_title_case_twice_equals_once(spark):
    once = title_case(F.lit("ßeta o'neil STOKE-on-trent"))
    row = spark.range(1).select(once.alias("a"), title_case(once).alias("b")).first()
    assert row.a == row.b and row.a.endswith("O'Neil Stoke-On-Trent")


def test_csv_keeps_null_empty_and_marker_text_apart(spark, tmp_path):
    name = next(f.name for f in CLEAN_ROW.fields if f.dataType.typeName() == "string")
    values = [None, "", '""', "\\", "\\\\N", "NA", ' "x", y\n']
    rows = spark.createDataFrame([tuple(v if f.name == name else None for f in CLEAN_ROW.fields) for v in values], CLEAN_ROW)
    write_clean_csv(rows, str(tmp_path / "csv"))
    found = [r[0] for r in read_clean_csv(spark, str(tmp_path / "csv")).select(name).collect()]
    assert sorted(found, key=repr) == sorted(values, key=repr)


def test_a_reply_cut_short_is_a_failed_request(monkeypatch):
    def broken(*args, **kwargs):
        raise http.client.IncompleteRead(b"")

    monkeypatch.setattr(urllib.request, "urlopen", broken)
    assert fetch("http://unused.invalid/1", 1.0) == (None, None)
