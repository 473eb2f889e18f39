import math

import pytest
from leafline.plans import poll_reports as R
from leafline.plans.transform import transform_rows
from tests.oracle import assert_same_rows, duck

CASES = [
    ("errors_over_time", R.errors_over_time, R.ERRORS_OVER_TIME_SQL),
    ("resample_readings", R.resample_readings, R.RESAMPLE_READINGS_SQL),
    ("species_daily_summary", R.species_daily_summary, R.SPECIES_DAILY_SUMMARY_SQL),
    ("botanist_workload", R.botanist_workload, R.BOTANIST_WORKLOAD_SQL),
    ("plant_health_scorecard", R.plant_health_scorecard, R.PLANT_HEALTH_SCORECARD_SQL),
    ("days_since_watered", R.days_since_watered, R.DAYS_SINCE_WATERED_SQL),
    ("watering_forecast", R.watering_forecast, R.WATERING_FORECAST_SQL),
    ("watering_events", R.watering_events, R.WATERING_EVENTS_SQL),
    ("alert_episodes", R.alert_episodes, R.ALERT_EPISODES_SQL),
    ("error_streak_alerts", R.error_streak_alerts, R.ERROR_STREAK_ALERTS_SQL),
    ("stale_sensors", R.stale_sensors, R.STALE_SENSORS_SQL),
    ("late_arrivals", R.late_arrivals, R.LATE_ARRIVALS_SQL),
    ("quarantine_bad_records", R.quarantine_bad_records, R.QUARANTINE_BAD_RECORDS_SQL),
    ("reading_key_collisions", R.reading_key_collisions, R.READING_KEY_COLLISIONS_SQL),
    ("sensor_gaps", R.sensor_gaps, R.SENSOR_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, rel=1e-7)


def test_small_blocks_give_same_late_flags(spark, odd_dir):
    from leafline.operators.poll_reports import late_arrivals
    from leafline.sources.tables import read_sensor_polls
    polls = read_sensor_polls(spark, odd_dir)
    a = {r.poll_id: r.late for r in late_arrivals(polls, block=7).collect()}
    b = {r.poll_id: r.late for r in late_arrivals(polls).collect()}
    assert a == b and any(a.values())


def test_percentiles_within_rank_error(spark, small_dir):
    got = {r.plant_id: r for r in R.approx_reading_percentiles(spark, small_dir).collect()}
    rows = (
        transform_rows(spark, small_dir)
        .where("plant_id IS NOT NULL AND NOT reading_error")
        .select("plant_id", "reading_temperature", "reading_soil_moisture").collect()
    )
    by_plant = {}
    for r in rows:
        by_plant.setdefault(r.plant_id, []).append(r)
    assert set(got) == set(by_plant)
    for pid, rs in by_plant.items():
        for measure, prefix in (("reading_temperature", "temperature"), ("reading_soil_moisture", "moisture")):
            values = sorted(v for v in (getattr(r, measure) for r in rs) if v is not None and not math.isnan(v))
            n = len(values)
            assert getattr(got[pid], f"n_{prefix}") == n
            for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
                est = getattr(got[pid], f"{prefix}_{name}")
                if n == 0:
                    assert est is None
                    continue
                ranks = [i + 1 for i, v in enumerate(values) if v == est]
                assert ranks, (pid, measure, q)
                assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (pid, measure, q, est)


def test_live_plants_within_five_percent(spark, medium_dir):
    con = duck(medium_dir)
    exact = dict(con.sql(
        "SELECT date_trunc('hour', polled_at), count(DISTINCT plant_id) FROM sensor_polls GROUP BY 1"
    ).fetchall())
    records = dict(con.sql(
        "SELECT date_trunc('hour', polled_at), count(DISTINCT (poll_id, endpoint_id)) FROM sensor_polls GROUP BY 1"
    ).fetchall())
    got = R.approx_live_plants_per_hour(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        key = next(k for k in exact if k.replace(tzinfo=None) == r.hour_start)
        assert abs(r.live_plants - exact[key]) <= 0.05 * exact[key]
        assert r.records == records[key]
