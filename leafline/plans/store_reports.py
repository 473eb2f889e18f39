"""Jobs over the stored readings: summaries, the daily archive and plant reports.

Each job reads the store tables of ``data_dir``. Times default to the start
of the polling period, 2026-03-02 00:00 UTC, the moment the stored history
ends. The ``*_SQL`` constants state the same results in plain SQL over the
same tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.operators import plant_reports as P
from leafline.operators import summaries as S
from leafline.operators.alerts import baseline_alerts
from leafline.session import scratch_dir, use_utc
from leafline.sources.store import ParquetStore
from leafline.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-02 00:00:00"
HISTORY_START = dt.date(2026, 2, 24)
HISTORY_END = dt.date(2026, 3, 2)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "reading")


def recent_readings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored readings of the 24 hours before ``as_of``, and any later ones."""
    return S.recent_readings(_readings(spark, data_dir), as_of)


def plant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant over all stored readings: mean measures, error and alert counts."""
    return S.plant_summary(_readings(spark, data_dir))


def daily_summary_archive(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          archive_path: str | None = None) -> DataFrame:
    """The daily summary job: summarise the last 24 hours and archive it under the run date.

    Returns the archived rows of the run date, read back from the archive.
    ``archive_path`` defaults to a new folder below the checkpoint root.
    """
    path = archive_path or scratch_dir(spark, "summary_archive")
    summary = S.daily_summary(_readings(spark, data_dir), as_of)
    run_date = dt.datetime.fromisoformat(as_of).date()
    S.write_summary_day(summary, path, run_date)
    return S.read_summary_archive(spark, path, run_date, run_date)


def summary_history(spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START,
                    end: dt.date = HISTORY_END, archive_path: str | None = None) -> DataFrame:
    """Browse archived summaries between ``start`` and ``end``.

    The archive is first back-filled with the midnight runs of every date
    from 2026-02-24 to 2026-03-02 (one pass over the readings), then read
    with a filter on the partition column.
    """
    path = archive_path or scratch_dir(spark, "summary_archive")
    days = (HISTORY_END - HISTORY_START).days + 1
    run_dates = [HISTORY_START + dt.timedelta(days=i) for i in range(days)]
    S.write_summary_archive(S.backfill_daily_summaries(spark, _readings(spark, data_dir), run_dates), path)
    return S.read_summary_archive(spark, path, start, end)


def retain_recent(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                  keep: str = "24 hours") -> DataFrame:
    """Which stored readings the 24-hour short-term store keeps."""
    return S.retention_split(_readings(spark, data_dir), as_of, keep)


def close_day(store: ParquetStore, archive_path: str, as_of: str, keep: str = "24 hours") -> None:
    """The daily job of the short-term store: archive the summary of the last 24 hours, then remove what is older.

    A reading is removed only if a summary covers it. A reader of the store sees it before or after the removal.
    """
    use_utc(store.spark)
    S.write_summary_day(S.daily_summary(store.table("reading"), as_of), archive_path, dt.datetime.fromisoformat(as_of).date())
    store.rewrite(["reading"], lambda rows: S.without_archived(rows, archive_path, as_of, keep), seed=True)


def short_term_readings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the short-term store holds after its daily job, with the summaries of all earlier days in the archive."""
    archive = scratch_dir(spark, "summary_archive")
    run_dates = [HISTORY_START + dt.timedelta(days=i) for i in range((HISTORY_END - HISTORY_START).days)]
    S.write_summary_archive(S.backfill_daily_summaries(spark, _readings(spark, data_dir), run_dates), archive)
    store = ParquetStore(spark, scratch_dir(spark, "store"), seed_dir=data_dir)
    close_day(store, archive, as_of)
    return store.table("reading")


def latest_readings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each plant's latest reading at or before ``as_of``, with its age."""
    return P.latest_readings(_readings(spark, data_dir), as_of)


def alerts_by_plant(spark: SparkSession, data_dir: str, top: int | None = None) -> DataFrame:
    """Plants ranked by alert count over the stored readings."""
    return P.alerts_by_plant(_readings(spark, data_dir), top)


def readings_by_botanist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Botanists ranked by the number of readings they recorded."""
    return P.readings_by_botanist(_readings(spark, data_dir), read_table(spark, data_dir, "botanist"))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert readings with the responsible botanist's contact details."""
    return P.alert_feed(_readings(spark, data_dir), read_table(spark, data_dir, "botanist"))


def plant_baseline_alerts(spark: SparkSession, data_dir: str, k: float = 2.0,
                          lookback_seconds: int = 24 * 3600) -> DataFrame:
    """Stored readings far from their plant's own prior 24-hour mean."""
    flagged = baseline_alerts(_readings(spark, data_dir), k=k, lookback_seconds=lookback_seconds)
    return flagged.select(
        "reading_id", "plant_id", "reading_time_taken", "temperature_mean", "temperature_sd",
        "moisture_mean", "moisture_sd", "baseline_alert",
    )


# --- Equivalent SQL ------------------------------------------------------

# Every day of the stored history has a summary, but readings before its first day have none.
SHORT_TERM_READINGS_SQL = """
SELECT * FROM reading
WHERE reading_time_taken IS NULL OR reading_time_taken >= TIMESTAMP '2026-03-01 00:00:00' OR reading_time_taken < TIMESTAMP '2026-02-23 00:00:00'
"""

RECENT_READINGS_SQL = """
SELECT * FROM reading
WHERE reading_time_taken >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 24 HOURS
"""

PLANT_SUMMARY_SQL = """
SELECT plant_id, avg(reading_temperature) AS reading_temperature,
  avg(reading_soil_moisture) AS reading_soil_moisture,
  CAST(count(*) FILTER (WHERE reading_error) AS BIGINT) AS reading_error,
  CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS reading_alert
FROM reading WHERE plant_id IS NOT NULL GROUP BY plant_id
"""

DAILY_SUMMARY_ARCHIVE_SQL = f"""
SELECT *, DATE '2026-03-02' AS summary_date FROM (
  {PLANT_SUMMARY_SQL.replace("WHERE plant_id IS NOT NULL",
                             "WHERE plant_id IS NOT NULL AND reading_time_taken >= "
                             "TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 24 HOURS")}
)
"""

SUMMARY_HISTORY_SQL = """
SELECT r.plant_id, avg(reading_temperature) AS reading_temperature,
  avg(reading_soil_moisture) AS reading_soil_moisture,
  CAST(count(*) FILTER (WHERE reading_error) AS BIGINT) AS reading_error,
  CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS reading_alert,
  CAST(d.summary_date AS DATE) AS summary_date
FROM reading r
JOIN (SELECT unnest(generate_series(DATE '2026-02-24', DATE '2026-03-02', INTERVAL 1 DAY)) AS summary_date) d
  ON r.reading_time_taken >= CAST(d.summary_date AS TIMESTAMP) AT TIME ZONE 'UTC' - INTERVAL 24 HOURS
WHERE r.plant_id IS NOT NULL
GROUP BY d.summary_date, r.plant_id
"""

RETAIN_RECENT_SQL = """
SELECT reading_id,
  reading_time_taken IS NULL OR reading_time_taken >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 24 HOURS AS retained
FROM reading
"""

LATEST_READINGS_SQL = """
SELECT plant_id, reading_id, reading_time_taken, reading_temperature, reading_soil_moisture, reading_error,
  (epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') - epoch_us(reading_time_taken)) / 1e6 AS age_seconds
FROM reading
WHERE plant_id IS NOT NULL AND reading_time_taken IS NOT NULL
  AND reading_time_taken <= TIMESTAMPTZ '2026-03-02 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY reading_time_taken DESC, reading_id DESC) = 1
"""

ALERTS_BY_PLANT_SQL = """
SELECT plant_id, readings, alerts, alerts / readings AS alert_rate,
  CAST(row_number() OVER (ORDER BY alerts DESC, plant_id) AS INTEGER) AS position
FROM (
  SELECT plant_id, count(*) AS readings, CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alerts
  FROM reading WHERE plant_id IS NOT NULL GROUP BY plant_id
)
"""

READINGS_BY_BOTANIST_SQL = """
SELECT r.botanist_id, b.botanist_name, b.botanist_email, r.readings,
  r.readings / sum(r.readings) OVER () AS share,
  CAST(row_number() OVER (ORDER BY r.readings DESC, r.botanist_id) AS INTEGER) AS position
FROM (SELECT botanist_id, count(*) AS readings FROM reading WHERE botanist_id IS NOT NULL GROUP BY botanist_id) r
LEFT JOIN botanist b USING (botanist_id)
"""

ALERT_FEED_SQL = """
SELECT r.reading_id, r.plant_id, r.reading_time_taken, r.reading_temperature, r.reading_soil_moisture,
  b.botanist_name, b.botanist_email, b.botanist_phone
FROM reading r LEFT JOIN botanist b USING (botanist_id)
WHERE r.reading_alert
"""

PLANT_BASELINE_ALERTS_SQL = """
WITH base AS (
  SELECT reading_id, plant_id, reading_time_taken,
    CASE WHEN isnan(reading_temperature) THEN NULL ELSE reading_temperature END AS t,
    CASE WHEN isnan(reading_soil_moisture) THEN NULL ELSE reading_soil_moisture END AS m
  FROM reading
  WHERE plant_id IS NOT NULL AND reading_time_taken IS NOT NULL AND reading_error IS NOT TRUE
), stats AS (
  SELECT a.reading_id, a.plant_id, a.reading_time_taken, a.t, a.m,
    avg(b.t) AS temperature_mean, stddev_samp(b.t) AS temperature_sd,
    avg(b.m) AS moisture_mean, stddev_samp(b.m) AS moisture_sd
  FROM base a LEFT JOIN base b
    ON a.plant_id = b.plant_id
   AND b.reading_time_taken >= a.reading_time_taken - INTERVAL 24 HOURS
   AND b.reading_time_taken < a.reading_time_taken
  GROUP BY ALL
)
SELECT reading_id, plant_id, reading_time_taken, temperature_mean, temperature_sd, moisture_mean, moisture_sd,
  coalesce(abs(t - temperature_mean) > 2.0 * temperature_sd, false)
  OR coalesce(abs(m - moisture_mean) > 2.0 * moisture_sd, false) AS baseline_alert
FROM stats
"""
