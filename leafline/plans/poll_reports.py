"""Jobs over the raw polls: time buckets, plant histories and sensor health.

Most jobs start from the transform's clean, flagged rows of every poll
(``transform.transform_rows``), so their statistics see exactly what the
loader would store. The ``*_SQL`` constants state the same results in plain
SQL over the same tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.operators import poll_reports as P
from leafline.operators.cleaning import RECORD_KEY
from leafline.plans.transform import (
    DISTINCT_POLLS_SQL, MEASURES, TRANSFORM_POLL_SQL, distinct_polls, sql_iso, transform_rows,
)
from leafline.session import scratch_dir, use_utc
from leafline.sources.tables import read_sensor_polls

DEFAULT_WATERING_AS_OF = "2026-03-30 00:00:00"


def _rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The record key and ``columns`` of every clean row."""
    return transform_rows(spark, data_dir, columns=(*RECORD_KEY, *columns))


def errors_over_time(spark: SparkSession, data_dir: str, grain: str = "hour") -> DataFrame:
    """Sensor error counts per UTC bucket of reading time."""
    return P.errors_over_time(_rows(spark, data_dir, "plant_id", "reading_time_taken", "reading_error"), grain)


def resample_readings(spark: SparkSession, data_dir: str, grain: str = "hour") -> DataFrame:
    """Per plant and UTC bucket: mean measures and error and alert counts."""
    rows = _rows(spark, data_dir, "plant_id", "reading_time_taken", *MEASURES, "reading_error", "reading_alert")
    return P.resample_readings(rows, grain)


def species_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species and UTC day: plants, readings, mean measures, errors and alerts."""
    rows = _rows(spark, data_dir, "species_name", "plant_id", "reading_time_taken", *MEASURES, "reading_error", "reading_alert")
    return P.species_daily_summary(rows)


def botanist_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per botanist and UTC day: plants, readings, errors and alerts on duty, to balance rosters."""
    rows = _rows(spark, data_dir, "botanist_email", "plant_id", "reading_time_taken", "reading_error", "reading_alert")
    return P.botanist_workload(rows)


def plant_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health row per plant from the raw polls."""
    rows = _rows(spark, data_dir, "plant_id", "reading_time_taken", "reading_last_watered", *MEASURES, "reading_error", "reading_alert")
    return P.plant_health_scorecard(rows)


def days_since_watered(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_WATERING_AS_OF) -> DataFrame:
    """Per plant, days since its last watering as of ``as_of``."""
    return P.days_since_watered(_rows(spark, data_dir, "plant_id", "reading_time_taken", "reading_last_watered"), as_of)


def watering_forecast(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_WATERING_AS_OF, dry: float = 20) -> DataFrame:
    """When each plant's soil runs dry, from how it dried after past waterings, so that it is watered in time."""
    columns = ("plant_id", "reading_time_taken", "reading_last_watered", "reading_soil_moisture", "reading_error")
    return P.watering_forecast(_rows(spark, data_dir, *columns), as_of, dry)


def watering_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watering events per plant, from changes in the reported last-watered time."""
    return P.watering_events(_rows(spark, data_dir, "plant_id", "reading_last_watered"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alert readings per plant."""
    return P.alert_episodes(_rows(spark, data_dir, "plant_id", "reading_time_taken", "reading_alert"))


def error_streak_alerts(spark: SparkSession, data_dir: str, n: int = 3, within_seconds: int = 600) -> DataFrame:
    """One alert per run of repeated sensor errors with ``n`` errors inside ``within``."""
    rows = _rows(spark, data_dir, "plant_id", "reading_time_taken", "reading_error")
    return P.error_streak_alerts(rows, n, within_seconds)


def stale_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stuck sensors: runs of polls serving the same reading again."""
    return P.stale_sensors(distinct_polls(spark, data_dir, "plant_id", "recording_taken"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls whose records landed after records of later polls."""
    use_utc(spark)
    return P.late_arrivals(read_sensor_polls(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Raw records failing validation, one row per failed rule, written to a quarantine table.

    The quarantine table keeps the whole record next to its reason so it
    can be inspected or replayed; the returned rows are read back from it.
    """
    path = quarantine_path or scratch_dir(spark, "quarantine")
    records = distinct_polls(spark, data_dir)
    P.quarantine_reasons(records, with_record=True).write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema("poll_id bigint, endpoint_id bigint, reason string").parquet(path)


def reading_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times shared by different plants."""
    return P.reading_key_collisions(_rows(spark, data_dir, "plant_id", "reading_time_taken"))


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-plant percentiles of both measures."""
    return P.approx_reading_percentiles(_rows(spark, data_dir, "plant_id", *MEASURES, "reading_error"))


def approx_live_plants_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting plants per polling hour."""
    return P.approx_live_plants_per_hour(distinct_polls(spark, data_dir, "polled_at", "plant_id"))


# --- Equivalent SQL ------------------------------------------------------

_ROWS = f"({TRANSFORM_POLL_SQL})"

ERRORS_OVER_TIME_SQL = f"""
SELECT date_trunc('hour', reading_time_taken) AS bucket_start, count(*) AS readings,
  CAST(count(*) FILTER (WHERE reading_error) AS BIGINT) AS errors,
  count(DISTINCT plant_id) FILTER (WHERE reading_error) AS plants_with_errors
FROM {_ROWS} WHERE reading_time_taken IS NOT NULL GROUP BY 1
"""

RESAMPLE_READINGS_SQL = f"""
SELECT plant_id, date_trunc('hour', reading_time_taken) AS bucket_start, count(*) AS readings,
  avg(reading_temperature) AS avg_temperature, avg(reading_soil_moisture) AS avg_moisture,
  CAST(count(*) FILTER (WHERE reading_error) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alerts
FROM {_ROWS} WHERE plant_id IS NOT NULL AND reading_time_taken IS NOT NULL GROUP BY 1, 2
"""

SPECIES_DAILY_SUMMARY_SQL = f"""
SELECT species_name, CAST(reading_time_taken AS DATE) AS day, count(DISTINCT plant_id) AS plants,
  count(*) AS readings, avg(reading_temperature) AS avg_temperature, avg(reading_soil_moisture) AS avg_moisture,
  CAST(count(*) FILTER (WHERE reading_error) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alerts
FROM {_ROWS} WHERE species_name IS NOT NULL AND reading_time_taken IS NOT NULL GROUP BY 1, 2
"""

BOTANIST_WORKLOAD_SQL = f"""
SELECT botanist_email, CAST(reading_time_taken AS DATE) AS day, count(DISTINCT plant_id) AS plants, count(*) AS readings,
  CAST(count(*) FILTER (WHERE reading_error) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alerts
FROM {_ROWS} WHERE botanist_email IS NOT NULL AND reading_time_taken IS NOT NULL GROUP BY 1, 2
"""

PLANT_HEALTH_SCORECARD_SQL = f"""
WITH r AS (SELECT * FROM {_ROWS} WHERE plant_id IS NOT NULL),
agg AS (
  SELECT plant_id, count(*) AS readings,
    count(*) FILTER (WHERE reading_error) / count(*) AS error_rate,
    count(*) FILTER (WHERE reading_alert) / count(*) AS alert_rate,
    avg(reading_temperature) FILTER (WHERE NOT reading_error) AS avg_temperature,
    avg(reading_soil_moisture) FILTER (WHERE NOT reading_error) AS avg_moisture,
    count(DISTINCT reading_last_watered) AS waterings
  FROM r GROUP BY plant_id
), latest AS (
  SELECT plant_id, reading_time_taken AS last_reading_at, reading_temperature AS last_temperature,
    reading_soil_moisture AS last_moisture
  FROM r WHERE reading_time_taken IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY reading_time_taken DESC, poll_id DESC, endpoint_id DESC) = 1
)
SELECT agg.plant_id, readings, error_rate, alert_rate, avg_temperature, avg_moisture,
  last_reading_at, last_temperature, last_moisture, waterings
FROM agg LEFT JOIN latest USING (plant_id)
"""

DAYS_SINCE_WATERED_SQL = f"""
SELECT plant_id, reading_last_watered AS last_watered,
  (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(reading_last_watered)) / 86400e6 AS days_since_watered
FROM {_ROWS}
WHERE plant_id IS NOT NULL AND reading_time_taken IS NOT NULL
  AND reading_time_taken <= TIMESTAMPTZ '2026-03-30 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY reading_time_taken DESC, poll_id DESC, endpoint_id DESC) = 1
"""

WATERING_FORECAST_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (plant_id, reading_time_taken) plant_id, reading_time_taken, reading_last_watered,
    reading_soil_moisture AS moisture, (epoch_us(reading_time_taken) - epoch_us(reading_last_watered)) / 3600e6 AS hours
  FROM {_ROWS}
  WHERE NOT reading_error AND plant_id IS NOT NULL AND reading_soil_moisture BETWEEN 0 AND 100
    AND reading_last_watered <= reading_time_taken AND reading_time_taken <= TIMESTAMPTZ '2026-03-30 00:00:00+00'
  ORDER BY plant_id, reading_time_taken, poll_id, endpoint_id
), lines AS (
  SELECT plant_id, max(reading_time_taken) AS last_seen, max(reading_last_watered) AS last_watered,
    (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(max(reading_last_watered))) / 3600e6 AS hours_since_watered,
    CASE WHEN min(hours) < max(hours) THEN -regr_slope(moisture, hours) END AS slope, regr_intercept(moisture, hours) AS start
  FROM r GROUP BY plant_id
), rates AS (SELECT *, CASE WHEN slope < 0.01 THEN 0 ELSE slope END AS drying_rate FROM lines),
dry AS (SELECT *, CASE WHEN drying_rate > 0 THEN greatest(0, (start - 20) / drying_rate) END AS dry_after_hours FROM rates)
SELECT plant_id, last_seen, last_watered, hours_since_watered, drying_rate, dry_after_hours,
  coalesce(hours_since_watered >= dry_after_hours, false) AS due
FROM dry
"""

WATERING_EVENTS_SQL = f"""
SELECT plant_id, watered_at, first_seen_poll,
  (epoch_us(watered_at) - epoch_us(lag(watered_at) OVER (PARTITION BY plant_id ORDER BY watered_at))) / 3600e6
    AS hours_since_previous
FROM (
  SELECT plant_id, reading_last_watered AS watered_at, min(poll_id) AS first_seen_poll
  FROM {_ROWS} WHERE plant_id IS NOT NULL AND reading_last_watered IS NOT NULL GROUP BY 1, 2
)
"""

_ORDERED = f"""
SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY reading_time_taken, poll_id, endpoint_id) AS rn
FROM {_ROWS} WHERE plant_id IS NOT NULL AND reading_time_taken IS NOT NULL
"""

ALERT_EPISODES_SQL = f"""
SELECT plant_id, min(reading_time_taken) AS started_at, max(reading_time_taken) AS ended_at, count(*) AS alerts
FROM (
  SELECT *, rn - row_number() OVER (PARTITION BY plant_id ORDER BY reading_time_taken, poll_id, endpoint_id) AS grp
  FROM ({_ORDERED}) WHERE reading_alert
) GROUP BY plant_id, grp
"""

ERROR_STREAK_ALERTS_SQL = f"""
WITH e AS (
  SELECT *, rn - row_number() OVER (PARTITION BY plant_id ORDER BY reading_time_taken, poll_id, endpoint_id) AS grp
  FROM ({_ORDERED}) WHERE reading_error
), w AS (
  SELECT *,
    row_number() OVER (PARTITION BY plant_id, grp ORDER BY rn) AS idx,
    lag(reading_time_taken, 2) OVER (PARTITION BY plant_id, grp ORDER BY rn) AS earlier,
    count(*) OVER (PARTITION BY plant_id, grp) AS run_errors,
    first_value(reading_time_taken) OVER (PARTITION BY plant_id, grp ORDER BY rn) AS run_start
  FROM e
)
SELECT plant_id, run_start, min_by(reading_time_taken, rn) AS alert_time, any_value(run_errors) AS run_errors
FROM w WHERE idx >= 3 AND epoch_us(reading_time_taken) - epoch_us(earlier) <= 600e6
GROUP BY plant_id, grp, run_start
"""

STALE_SENSORS_SQL = f"""
WITH r AS (
  SELECT plant_id, poll_id, endpoint_id, recording_taken,
    row_number() OVER (PARTITION BY plant_id ORDER BY poll_id, endpoint_id)
    - row_number() OVER (PARTITION BY plant_id, recording_taken ORDER BY poll_id, endpoint_id) AS grp
  FROM ({DISTINCT_POLLS_SQL}) WHERE plant_id IS NOT NULL AND recording_taken IS NOT NULL
)
SELECT plant_id, min(poll_id) AS first_poll, max(poll_id) AS last_poll, count(*) AS polls, recording_taken
FROM r GROUP BY plant_id, recording_taken, grp HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH p AS (
  SELECT poll_id, min(polled_at) AS polled_at, min(received_at) AS first_received, max(received_at) AS last_received
  FROM sensor_polls GROUP BY poll_id
)
SELECT poll_id, polled_at, first_received, last_received,
  (epoch_us(last_received) - epoch_us(polled_at)) / 1e6 AS delay_seconds,
  coalesce(min(first_received) OVER (ORDER BY poll_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           < last_received, false) AS late
FROM p
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
WITH d AS ({DISTINCT_POLLS_SQL})
SELECT poll_id, endpoint_id, 'missing_plant' AS reason FROM d WHERE plant_id IS NULL
UNION ALL SELECT poll_id, endpoint_id, 'bad_time' FROM d WHERE ({sql_iso('recording_taken')}) IS NULL
UNION ALL SELECT poll_id, endpoint_id, 'missing_measure' FROM d
  WHERE temperature IS NULL OR isnan(temperature) OR soil_moisture IS NULL OR isnan(soil_moisture)
UNION ALL SELECT poll_id, endpoint_id, 'moisture_range' FROM d
  WHERE soil_moisture IS NOT NULL AND NOT isnan(soil_moisture) AND (soil_moisture < 0 OR soil_moisture > 100)
"""

READING_KEY_COLLISIONS_SQL = f"""
SELECT reading_time_taken, count(DISTINCT plant_id) AS plants, count(*) AS rows,
  arg_min(plant_id, (poll_id, endpoint_id)) AS first_plant_id
FROM {_ROWS} WHERE reading_time_taken IS NOT NULL AND plant_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT plant_id) >= 2
"""


def sensor_gaps(spark: SparkSession, data_dir: str, limit_seconds: int = 600) -> DataFrame:
    """Per plant, stretches longer than ``limit_seconds`` without a timed reading."""
    return P.sensor_gaps(_rows(spark, data_dir, "plant_id", "reading_time_taken"), limit_seconds)


SENSOR_GAPS_SQL = f"""
WITH q AS (
  SELECT plant_id,
    lag(reading_time_taken) OVER (PARTITION BY plant_id ORDER BY reading_time_taken, poll_id, endpoint_id) AS gap_start,
    reading_time_taken AS gap_end
  FROM {_ROWS} WHERE plant_id IS NOT NULL AND reading_time_taken IS NOT NULL
)
SELECT plant_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM q WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 10
"""
