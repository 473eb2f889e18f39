"""Rewrites of the store: joining small runs, and removing archived readings. All readings are made up for the tests."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark import TaskContext

from leafline.plans.store_reports import close_day
from leafline.schemas import STORE_SCHEMAS
from leafline.sources.store import ParquetStore


def readings(spark, times, first_id=0, plant=1):
    rows = [(first_id + i, None, time and dt.datetime.fromisoformat(time), 40.0, 20.0, False, False, 1, plant) for i, time in enumerate(times)]
    return spark.createDataFrame(rows, STORE_SCHEMAS["reading"])


def load(store, run, rows):
    store.stage(run, "reading", rows)
    store.commit(run, store.spark.range(int(run[3:]), int(run[3:]) + 1).withColumnRenamed("id", "poll_id"))


def ids(rows):
    return sorted(r.reading_id for r in rows.select("reading_id").collect())


@pytest.fixture
def store(spark, tmp_path):
    readings(spark, ["2026-02-27 05:00:00", "2026-03-01 05:00:00", None], first_id=100).write.parquet(str(tmp_path / "seed" / "reading.parquet"))
    return ParquetStore(spark, str(tmp_path / "store"), seed_dir=str(tmp_path / "seed"))


def test_small_runs_are_joined_in_one_visible_step(spark, store):
    for i in range(6):
        load(store, f"run{i}", readings(spark, ["2026-03-01 07:00:00"], first_id=i))
    store.stage("run9", "reading", readings(spark, ["2026-03-01 08:00:00"], first_id=9))  # never committed
    before, expected = store.table("reading"), [*range(6), 100, 101, 102]
    assert store.compact(most_runs=6) == []
    assert len(store.appended("reading").inputFiles()) == 6
    assert "reading" in store.compact(most_runs=5)
    assert ids(store.table("reading")) == ids(before) == expected  # a reader that began earlier goes on with the old files
    assert len(store.appended("reading").inputFiles()) == 1
    load(store, "run7", readings(spark, ["2026-03-01 09:00:00"], first_id=7))
    assert ids(store.table("reading")) == sorted([*expected, 7])
    assert ids(store.table("reading", ["run0", "run1"])) == [0, 1, 100, 101, 102]  # as it was after these loads
    assert store.loaded_polls().count() == 7


def test_archived_readings_leave_the_store_and_do_not_return(spark, store, tmp_path):
    archive = str(tmp_path / "archive")
    load(store, "run1", readings(spark, ["2026-03-01 05:59:00", "2026-03-01 06:01:00", "2026-03-02 05:00:00", "2026-03-02 06:00:00"], first_id=1))
    close_day(store, archive, "2026-03-01 06:00:00")
    # The summary of 06:00 covers the day before it; nothing of that is older than a day yet.
    assert ids(store.table("reading")) == [1, 2, 3, 4, 100, 101, 102]
    before = store.table("reading")
    close_day(store, archive, "2026-03-02 06:00:00")
    # What no summary covers stays, however old, and so does a reading without a time.
    assert ids(store.table("reading")) == [2, 3, 4, 100, 102]
    assert ids(before) == [1, 2, 3, 4, 100, 101, 102]
    day = [int(dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc).timestamp() * 1e6) for hour in (0, 23)]
    assert ids(store.readings_between(*day, store.committed_runs())) == [1, 2, 101]  # loads still know the removed times
    load(store, "run2", readings(spark, ["2026-03-02 07:00:00"], first_id=5))
    assert ids(store.table("reading")) == [2, 3, 4, 5, 100, 102]


def test_commit_leaves_the_work_behind_its_polls_in_separate_tasks(spark, tmp_path):
    def own_task(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"poll_id": [TaskContext.get().partitionId()] * len(batch)})

    store = ParquetStore(spark, str(tmp_path))
    store.commit("run", spark.range(0, 8, 1, 4).mapInArrow(own_task, "poll_id long"))
    assert sorted(r.poll_id for r in store.loaded_polls().collect()) == [0, 1, 2, 3]
