"""Dashboard jobs: the joined reading view and the data behind each panel.

Each panel job builds the view from the store tables in ``data_dir``;
``dashboard_datasets`` builds it once, keeps it, and derives every panel
from the kept copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from leafline.operators import reports as R
from leafline.session import use_utc
from leafline.sources.tables import read_store


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return R.wide_view(read_store(spark, data_dir))


def wide_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored reading joined to its botanist, plant, origin, species, city and country."""
    return _view(spark, data_dir)


def total_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_alerts(_view(spark, data_dir))


def species_alert_ranking(spark: SparkSession, data_dir: str, species: Sequence[str] | None = None) -> DataFrame:
    return R.species_alert_ranking(_view(spark, data_dir), species)


def botanist_alert_ranking(spark: SparkSession, data_dir: str, botanists: Sequence[str] | None = None) -> DataFrame:
    return R.botanist_alert_ranking(_view(spark, data_dir), botanists)


def distinct_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_species(_view(spark, data_dir))


def distinct_botanists(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_botanists(_view(spark, data_dir))


def alert_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alert_series(_view(spark, data_dir))


def alerts_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alerts_by_time_of_day(_view(spark, data_dir))


def temperature_series(spark: SparkSession, data_dir: str, species: Sequence[str] | None = None) -> DataFrame:
    return R.temperature_series(_view(spark, data_dir), species)


def moisture_series(spark: SparkSession, data_dir: str, species: Sequence[str] | None = None) -> DataFrame:
    return R.moisture_series(_view(spark, data_dir), species)


def alerts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alerts_by_country(_view(spark, data_dir))


def dashboard_missing_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants with stored readings that the dashboard never shows, and why."""
    use_utc(spark)
    return R.missing_plants(read_store(spark, data_dir))


def dashboard_panels(view: DataFrame) -> dict[str, DataFrame]:
    """Every panel's data set at its defaults, derived from one view."""
    return {
        "total_alerts": R.total_alerts(view),
        "distinct_species": R.distinct_species(view),
        "distinct_botanists": R.distinct_botanists(view),
        "species_alert_ranking": R.species_alert_ranking(view),
        "botanist_alert_ranking": R.botanist_alert_ranking(view),
        "temperature_series": R.temperature_series(view),
        "moisture_series": R.moisture_series(view),
        "alert_series": R.alert_series(view),
    }


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dashboard job: join once, keep the view, derive and count every panel."""
    view = _view(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = [(name, panel.count()) for name, panel in dashboard_panels(view).items()]
    finally:
        view.unpersist()
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


# --- Equivalent SQL ------------------------------------------------------

WIDE_READINGS_SQL = """
SELECT r.reading_id, r.reading_last_watered, r.reading_time_taken, r.reading_soil_moisture,
  r.reading_temperature, r.reading_error, r.reading_alert, r.botanist_id, r.plant_id,
  b.botanist_name, b.botanist_email, b.botanist_phone,
  s.species_id, s.species_name, s.species_scientific_name,
  o.origin_id, o.origin_longitude, o.origin_latitude,
  c.city_id, c.city_name, co.country_id, co.country_name
FROM reading r
JOIN botanist b ON r.botanist_id = b.botanist_id
JOIN plant p ON r.plant_id = p.plant_id
JOIN origin o ON p.origin_id = o.origin_id
JOIN species s ON p.species_id = s.species_id
JOIN city c ON o.city_id = c.city_id
JOIN country co ON c.country_id = co.country_id
"""

TOTAL_ALERTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alert_count FROM ({WIDE_READINGS_SQL})
"""

SPECIES_ALERT_RANKING_SQL = f"""
SELECT species_name, alert_count,
  CAST(row_number() OVER (ORDER BY alert_count DESC, species_name ASC NULLS LAST) AS INTEGER) AS position
FROM (
  SELECT species_name, CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alert_count
  FROM ({WIDE_READINGS_SQL}) GROUP BY species_name
)
"""

BOTANIST_ALERT_RANKING_SQL = f"""
SELECT botanist_name, alert_count,
  CAST(row_number() OVER (ORDER BY alert_count DESC, botanist_name ASC NULLS LAST) AS INTEGER) AS position
FROM (
  SELECT botanist_name, CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alert_count
  FROM ({WIDE_READINGS_SQL}) GROUP BY botanist_name
)
"""

DISTINCT_SPECIES_SQL = f"SELECT DISTINCT species_name FROM ({WIDE_READINGS_SQL})"

DISTINCT_BOTANISTS_SQL = f"SELECT DISTINCT botanist_name FROM ({WIDE_READINGS_SQL})"

ALERT_SERIES_SQL = f"""
SELECT reading_id, reading_alert, species_name,
  CAST(reading_time_taken AS DATE) AS reading_date,
  strftime(reading_time_taken, '%H:%M:%S.%f') AS reading_time
FROM ({WIDE_READINGS_SQL})
"""

ALERTS_BY_TIME_OF_DAY_SQL = f"""
SELECT strftime(reading_time_taken, '%H:%M:%S.%f') AS reading_time, species_name,
  CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alert_count
FROM ({WIDE_READINGS_SQL})
GROUP BY 1, 2
"""

TEMPERATURE_SERIES_SQL = f"""
SELECT reading_id, species_name, reading_time_taken,
  CAST(reading_time_taken AS DATE) AS reading_date,
  strftime(reading_time_taken, '%H:%M:%S.%f') AS reading_time,
  reading_temperature,
  row_number() OVER (ORDER BY species_name ASC NULLS LAST, reading_time_taken ASC NULLS LAST, reading_id) AS position
FROM ({WIDE_READINGS_SQL})
"""

MOISTURE_SERIES_SQL = f"""
SELECT reading_id, species_name, reading_time_taken,
  CAST(reading_time_taken AS DATE) AS reading_date,
  strftime(reading_time_taken, '%H:%M:%S.%f') AS reading_time,
  reading_soil_moisture,
  row_number() OVER (ORDER BY species_name ASC NULLS LAST, reading_time_taken ASC NULLS LAST, reading_id) AS position
FROM ({WIDE_READINGS_SQL})
WHERE reading_soil_moisture BETWEEN 0 AND 100
"""

ALERTS_BY_COUNTRY_SQL = f"""
SELECT country_id, country_name, count(*) AS readings,
  CAST(count(*) FILTER (WHERE reading_alert) AS BIGINT) AS alerts,
  CAST(count(*) FILTER (WHERE reading_error) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE reading_alert) AS DOUBLE) / count(*) AS alert_rate
FROM ({WIDE_READINGS_SQL})
GROUP BY country_id, country_name
"""

DASHBOARD_DATASETS_SQL = f"""
SELECT 'total_alerts' AS dataset, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'distinct_species', count(*) FROM ({DISTINCT_SPECIES_SQL})
UNION ALL SELECT 'distinct_botanists', count(*) FROM ({DISTINCT_BOTANISTS_SQL})
UNION ALL SELECT 'species_alert_ranking', count(*) FROM ({SPECIES_ALERT_RANKING_SQL})
UNION ALL SELECT 'botanist_alert_ranking', count(*) FROM ({BOTANIST_ALERT_RANKING_SQL})
UNION ALL SELECT 'temperature_series', count(*) FROM ({TEMPERATURE_SERIES_SQL})
UNION ALL SELECT 'moisture_series', count(*) FROM ({MOISTURE_SERIES_SQL})
UNION ALL SELECT 'alert_series', count(*) FROM ({ALERT_SERIES_SQL})
"""

DASHBOARD_MISSING_PLANTS_SQL = """
WITH per_plant AS (
  SELECT r.plant_id, count(*) AS readings, count(b.botanist_id) AS with_botanist
  FROM reading r LEFT JOIN botanist b ON r.botanist_id = b.botanist_id
  WHERE r.plant_id IS NOT NULL
  GROUP BY r.plant_id
), chain AS (
  SELECT p.plant_id, s.species_id AS s_ok, o.origin_id AS o_ok, c.city_id AS c_ok, co.country_id AS co_ok
  FROM plant p
  LEFT JOIN species s ON p.species_id = s.species_id
  LEFT JOIN origin o ON p.origin_id = o.origin_id
  LEFT JOIN city c ON o.city_id = c.city_id
  LEFT JOIN country co ON c.country_id = co.country_id
)
SELECT * FROM (
  SELECT pp.plant_id,
    CASE WHEN ch.plant_id IS NULL THEN 'plant_not_stored'
         WHEN ch.s_ok IS NULL THEN 'no_species'
         WHEN ch.o_ok IS NULL THEN 'no_origin'
         WHEN ch.c_ok IS NULL THEN 'no_city'
         WHEN ch.co_ok IS NULL THEN 'no_country'
         WHEN pp.with_botanist = 0 THEN 'no_botanist' END AS reason,
    pp.readings
  FROM per_plant pp LEFT JOIN chain ch ON pp.plant_id = ch.plant_id
) WHERE reason IS NOT NULL
"""
