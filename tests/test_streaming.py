"""Streams whose records land late or out of order end like one batch over all of them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from leafline.plans.load import load_polls
from leafline.plans.transform import clean_rows
from leafline.schemas import SENSOR_POLL
from leafline.sources.store import ParquetStore

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _record(poll, endpoint, temperature, hours_late=0, taken=True):
    """A made-up reading of one plant; polls start an hour apart."""
    at = START + dt.timedelta(hours=poll)
    row = dict.fromkeys(SENSOR_POLL.fieldNames()) | {
        "poll_id": poll, "endpoint_id": endpoint, "polled_at": at, "received_at": at + dt.timedelta(hours=hours_late, seconds=5),
        "plant_id": endpoint, "temperature": temperature, "soil_moisture": 30.0,
        "recording_taken": f"2026-03-02T{poll:02d}:00:{endpoint:02d}" if taken else None,
        "botanist": {"name": "Ada Moss", "email": "ada@example.org", "phone": "123"},
    }
    return tuple(row[name] for name in SENSOR_POLL.fieldNames())


@pytest.fixture
def deliveries():
    """Poll 1 lacks two records until eight hours later; one of them makes another record of that poll an outlier."""
    on_time = [_record(1, e, 20.0 + e) for e in range(1, 6)] + [_record(1, 6, 20.0, taken=False)]
    later = [_record(p, e, 20.0 + e % 3) for p in (2, 3, 9) for e in range(1, 6)]
    late = [_record(1, 7, 90.0, hours_late=8), _record(1, 8, 21.0, hours_late=8, taken=False), on_time[0]]
    return [on_time, later, late]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SENSOR_POLL).coalesce(1).write.mode("append").parquet(folder)


def _batch_rows(spark, deliveries):
    return clean_rows(spark.createDataFrame([r for rows in deliveries for r in rows], SENSOR_POLL).distinct())


def test_a_named_load_runs_once(spark, tmp_path, deliveries):
    store = ParquetStore(spark, str(tmp_path / "store"))
    rows = _batch_rows(spark, deliveries[:1])
    load_polls(spark, rows, store, once="late records")
    before = store.table("reading").count()
    assert before == 6
    assert load_polls(spark, rows, store, once="late records") == {}
    assert store.table("reading").count() == before


def _sparse_records(spark, rows, columns):
    given = spark.createDataFrame(rows, columns)
    return given.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in SENSOR_POLL.fields if f.name not in given.columns])
