import datetime as dt

import pytest

from leafline.plans import store_reports as R
from tests.oracle import assert_same_rows, duck

CASES = [
    ("recent_readings", R.recent_readings, R.RECENT_READINGS_SQL),
    ("plant_summary", R.plant_summary, R.PLANT_SUMMARY_SQL),
    ("daily_summary_archive", R.daily_summary_archive, R.DAILY_SUMMARY_ARCHIVE_SQL),
    ("summary_history", R.summary_history, R.SUMMARY_HISTORY_SQL),
    ("retain_recent", R.retain_recent, R.RETAIN_RECENT_SQL),
    ("short_term_readings", R.short_term_readings, R.SHORT_TERM_READINGS_SQL),
    ("latest_readings", R.latest_readings, R.LATEST_READINGS_SQL),
    ("alerts_by_plant", R.alerts_by_plant, R.ALERTS_BY_PLANT_SQL),
    ("readings_by_botanist", R.readings_by_botanist, R.READINGS_BY_BOTANIST_SQL),
    ("alert_feed", R.alert_feed, R.ALERT_FEED_SQL),
    ("plant_baseline_alerts", R.plant_baseline_alerts, R.PLANT_BASELINE_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, rel=1e-7)


def test_archive_rerun_replaces_only_its_day(spark, small_dir, tmp_path):
    path = str(tmp_path / "archive")
    R.summary_history(spark, small_dir, archive_path=path)
    before = {r.summary_date for r in R.S.read_summary_archive(spark, path).select("summary_date").distinct().collect()}
    R.daily_summary_archive(spark, small_dir, as_of="2026-03-01 12:00:00", archive_path=path)
    rows = R.S.read_summary_archive(spark, path, dt.date(2026, 3, 1), dt.date(2026, 3, 1)).collect()
    again = R.daily_summary_archive(spark, small_dir, as_of="2026-03-01 12:00:00", archive_path=path).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    after = {r.summary_date for r in R.S.read_summary_archive(spark, path).select("summary_date").distinct().collect()}
    assert after == before


def test_history_reads_only_requested_partitions(spark, small_dir, tmp_path):
    path = str(tmp_path / "archive")
    df = R.summary_history(spark, small_dir, start=dt.date(2026, 3, 1), end=dt.date(2026, 3, 1), archive_path=path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "summary_date" in plan
    assert {r.summary_date for r in df.collect()} == {dt.date(2026, 3, 1)}


def test_top_k_alerts_by_plant(spark, small_dir):
    full = {r.plant_id: r.position for r in R.alerts_by_plant(spark, small_dir).collect()}
    top = {r.plant_id: r.position for r in R.alerts_by_plant(spark, small_dir, top=3).collect()}
    assert top == {p: pos for p, pos in full.items() if pos <= 3}


def test_expire_keeps_unarchived_days(spark, small_dir, tmp_path):
    archive = str(tmp_path / "archive")
    readings = R._readings(spark, small_dir)
    R.S.write_summary_archive(R.S.daily_summary(readings, "2026-03-01 00:00:00"), archive)
    kept = R.S.without_archived(readings, archive, "2026-03-02 00:00:00")
    split = {r.reading_id: r.retained for r in R.retain_recent(spark, small_dir).collect()}
    kept_ids = {r.reading_id for r in kept.select("reading_id").collect()}
    # Only readings of 2026-02-28 (covered by the 2026-03-01 run) may go.
    dated = {r.reading_id: r.reading_time_taken for r in readings.select("reading_id", "reading_time_taken").collect()}
    for rid, retained in split.items():
        gone = rid not in kept_ids
        if gone:
            assert not retained
        assert gone == (dated[rid] is not None and dated[rid].date() == dt.date(2026, 2, 28))
