"""Transform jobs: raw poll records to clean, error- and alert-flagged rows.

Each job reads ``sensor_polls`` from a data folder and returns one row per
``(poll_id, endpoint_id)``. Records landed twice are exact copies, so each job
first takes the columns it needs and then drops the copies: only those columns
are read and shuffled.
The ``*_SQL`` constants state the same results in plain SQL over the same
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.operators.alerts import batch_stats as batch_stats_op
from leafline.operators.alerts import flag_alerts as flag_alerts_op
from leafline.operators.cleaning import RECORD_KEY, clean_flat, distinct_records, distinct_wide_records, flatten_records
from leafline.operators.descriptions import described, describing, gathered, without_descriptions
from leafline.functions.text import clean_email, clean_phone, title_case
from leafline.functions.times import parse_iso_utc
from leafline.schemas import CLEAN_ROW
from leafline.session import scratch_dir, stored, use_utc
from leafline.sources.clean_csv import read_clean_csv, write_clean_csv
from leafline.sources.tables import read_sensor_polls


#: The measures that alert statistics are taken over.
MEASURES = ("reading_temperature", "reading_soil_moisture")


def landed_polls(spark: SparkSession, data_dir: str, poll_ids: Sequence[int] | None = None) -> DataFrame:
    """Landed records of the chosen polls (all by default), copies included."""
    use_utc(spark)
    polls = read_sensor_polls(spark, data_dir)
    if poll_ids is not None:
        polls = polls.where(F.col("poll_id").isin(list(poll_ids)))
    return polls


def distinct_polls(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """The record key and ``columns`` of all landed records, one row per record; every column if none is named."""
    polls = landed_polls(spark, data_dir)
    return distinct_records(polls.select(*RECORD_KEY, *columns)) if columns else distinct_wide_records(polls)


def clean_rows(records: DataFrame) -> DataFrame:
    """Distinct raw records to clean rows with ``reading_alert``: the transform itself."""
    return flag_alerts_op(clean_flat(flatten_records(records)))


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested poll records as the 23 flat reading columns, text untouched."""
    return distinct_wide_records(flatten_records(landed_polls(spark, data_dir)))


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species, accepted scientific and city names, title-cased."""
    return distinct_polls(
        spark,
        data_dir,
        title_case(F.col("name")).alias("species_name"),
        title_case(F.get(F.col("scientific_name"), 0)).alias("species_scientific_name"),
        title_case(F.col("origin_location.city")).alias("city_name"),
    )


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Botanist phone numbers as digits with an optional `` x`` extension."""
    return distinct_polls(
        spark,
        data_dir,
        F.col("botanist.phone").alias("raw_phone"),
        clean_phone(F.col("botanist.phone")).alias("botanist_phone"),
    )


def clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Botanist emails with doubled dots repaired."""
    return distinct_polls(
        spark,
        data_dir,
        F.col("botanist.email").alias("raw_email"),
        clean_email(F.col("botanist.email")).alias("botanist_email"),
    )


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recording and watering times parsed from ISO-8601 text to UTC."""
    return distinct_polls(
        spark,
        data_dir,
        parse_iso_utc(F.col("recording_taken")).alias("reading_time_taken"),
        parse_iso_utc(F.col("last_watered")).alias("reading_last_watered"),
    )


def flag_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error payload reduced to a flag: any non-null value is an error."""
    return distinct_polls(spark, data_dir, F.col("error").isNotNull().alias("reading_error"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened and cleaned records, before alert flagging."""
    return transform_rows(spark, data_dir, columns=[c for c in CLEAN_ROW.fieldNames() if c != "reading_alert"])


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: mean and sample deviation of temperature and moisture, errors included."""
    return batch_stats_op(distinct_records(flatten_records(landed_polls(spark, data_dir)).select(*RECORD_KEY, *MEASURES)))


def flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: the error flag and the batch outlier alert."""
    return transform_rows(spark, data_dir, columns=[*RECORD_KEY, "reading_error", "reading_alert"])


def transform_rows(spark: SparkSession, data_dir: str, poll_ids: Sequence[int] | None = None,
                   columns: Sequence[str] = tuple(CLEAN_ROW.fieldNames())) -> DataFrame:
    """``columns`` of the clean, flagged rows of the chosen polls, as a lazy plan.

    Alert statistics come from a second read of the record key and the two
    measures alone, and only if ``reading_alert`` is asked for. Where many
    columns describe the plant, these are neither shuffled nor cleaned with the
    rows: the distinct descriptions are kept as a table of their own.
    """
    flat = flatten_records(landed_polls(spark, data_dir, poll_ids))
    needed = dict.fromkeys([*RECORD_KEY, *columns])
    alerts = "reading_alert" in needed
    if alerts:
        needed = dict.fromkeys([c for c in needed if c != "reading_alert"] + [*MEASURES, "reading_error"])
    texts = describing(list(needed))
    if texts:
        rows, descriptions = without_descriptions(flat.select(*needed), texts)
        rows = clean_flat(distinct_wide_records(rows))
    else:
        rows = distinct_records(clean_flat(flat.select(*needed)))
    if alerts:
        rows = flag_alerts_op(rows, population=distinct_records(flat.select(*RECORD_KEY, *MEASURES)))
    if texts:
        rows = described(rows, clean_flat(descriptions))
    return rows.select(*columns)


def write_clean_table(rows: DataFrame, path: str) -> None:
    """Write clean rows partitioned by poll; a poll written again replaces its partition."""
    (
        gathered(rows, "poll_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("poll_id")
        .parquet(path, compression="zstd")
    )


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_ROW).parquet(path).select(*CLEAN_ROW.fieldNames())


def transform_poll(spark: SparkSession, data_dir: str, poll_ids: Sequence[int] | None = None,
                   clean_path: str | None = None) -> DataFrame:
    """The transform job: clean rows of the chosen polls written as the clean table.

    The rows are materialised once (as one table in the shared folder),
    written partitioned by poll (a poll written again replaces its
    partition), and returned from there, so the caller does not
    pay for listing one folder per poll. ``clean_path`` defaults to a new
    folder below the session's checkpoint root.
    """
    path = clean_path or scratch_dir(spark, "clean")
    # Writing straight from the transform plan re-evaluates it inside the
    # partitioned sort and was over ten times slower than writing the
    # materialised rows.
    rows = stored(transform_rows(spark, data_dir, poll_ids), "transformed")
    write_clean_table(rows, path)
    return rows


def clean_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows written as headered CSV and read back with the explicit schema."""
    path = scratch_dir(spark, "clean_csv")
    write_clean_csv(transform_rows(spark, data_dir), path, compression="gzip")
    return read_clean_csv(spark, path)


# --- Equivalent SQL ------------------------------------------------------

# One row per distinct landed record.
DISTINCT_POLLS_SQL = """
SELECT * FROM sensor_polls
QUALIFY row_number() OVER (PARTITION BY poll_id, endpoint_id ORDER BY received_at) = 1
"""

# Title case: letter runs get an upper-case first character, the rest lower.
_TITLE = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
    "regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), lambda w: CASE WHEN regexp_matches(w, '^\\p{{L}}') "
    "THEN upper(substr(w, 1, 1)) || lower(substr(w, 2)) ELSE w END), '') END"
)

_PHONE = "trim(regexp_replace(regexp_replace({c}, '[^0-9xX]', '', 'g'), '[xX]', ' x', 'g'))"

# ISO-8601 text to a UTC timestamp: exact shape check, then date-time, fraction and offset.
_ISO = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
    "THEN try_strptime(replace(substr({c}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') "
    "+ to_microseconds(CAST(rpad(regexp_extract({c}, '\\.([0-9]{{1,6}})', 1), 6, '0') AS BIGINT)) "
    "- to_minutes(CASE WHEN regexp_matches({c}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
    "(CASE WHEN substr({c}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
    "(CAST(substr({c}, -5, 2) AS BIGINT) * 60 + CAST(substr({c}, -2, 2) AS BIGINT)) ELSE 0 END) END"
)


def sql_title(c: str) -> str:
    return _TITLE.format(c=c)


def sql_phone(c: str) -> str:
    return _PHONE.format(c=c)


def sql_iso(c: str) -> str:
    return _ISO.format(c=c)


FLATTEN_READINGS_SQL = f"""
SELECT poll_id, endpoint_id, plant_id,
  name AS species_name,
  scientific_name[1] AS species_scientific_name,
  origin_location.country AS country_name,
  origin_location.city AS city_name,
  origin_location.latitude AS origin_latitude,
  origin_location.longitude AS origin_longitude,
  images.original_url AS image_original_url,
  images.regular_url AS image_regular_url,
  images.medium_url AS image_medium_url,
  images.small_url AS image_small_url,
  images.thumbnail AS image_thumbnail_url,
  CAST(images.license AS INTEGER) AS license_number,
  images.license_name AS license_name,
  images.license_url AS license_url,
  botanist.name AS botanist_name,
  botanist.email AS botanist_email,
  botanist.phone AS botanist_phone,
  last_watered AS reading_last_watered,
  recording_taken AS reading_time_taken,
  CASE WHEN isnan(soil_moisture) THEN NULL ELSE soil_moisture END AS reading_soil_moisture,
  temperature AS reading_temperature,
  error AS reading_error
FROM ({DISTINCT_POLLS_SQL})
"""

TITLE_CASE_NAMES_SQL = f"""
SELECT poll_id, endpoint_id,
  {sql_title('name')} AS species_name,
  {sql_title('scientific_name[1]')} AS species_scientific_name,
  {sql_title('origin_location.city')} AS city_name
FROM ({DISTINCT_POLLS_SQL})
"""

CLEAN_PHONES_SQL = f"""
SELECT poll_id, endpoint_id, botanist.phone AS raw_phone, {sql_phone('botanist.phone')} AS botanist_phone
FROM ({DISTINCT_POLLS_SQL})
"""

CLEAN_EMAILS_SQL = f"""
SELECT poll_id, endpoint_id, botanist.email AS raw_email, replace(botanist.email, '..', '.') AS botanist_email
FROM ({DISTINCT_POLLS_SQL})
"""

PARSE_READING_TIMES_SQL = f"""
SELECT poll_id, endpoint_id,
  {sql_iso('recording_taken')} AS reading_time_taken,
  {sql_iso('last_watered')} AS reading_last_watered
FROM ({DISTINCT_POLLS_SQL})
"""

FLAG_ERRORS_SQL = f"""
SELECT poll_id, endpoint_id, error IS NOT NULL AS reading_error
FROM ({DISTINCT_POLLS_SQL})
"""

CLEAN_READINGS_SQL = f"""
SELECT poll_id, endpoint_id, plant_id,
  {sql_title('species_name')} AS species_name,
  {sql_title('species_scientific_name')} AS species_scientific_name,
  country_name,
  {sql_title('city_name')} AS city_name,
  origin_latitude, origin_longitude,
  image_original_url, image_regular_url, image_medium_url, image_small_url, image_thumbnail_url,
  license_number, license_name, license_url,
  botanist_name,
  replace(botanist_email, '..', '.') AS botanist_email,
  {sql_phone('botanist_phone')} AS botanist_phone,
  {sql_iso('reading_last_watered')} AS reading_last_watered,
  {sql_iso('reading_time_taken')} AS reading_time_taken,
  reading_soil_moisture, reading_temperature,
  reading_error IS NOT NULL AS reading_error
FROM ({FLATTEN_READINGS_SQL})
"""

BATCH_STATS_SQL = f"""
SELECT poll_id,
  avg(t) AS temperature_mean, stddev_samp(t) AS temperature_sd,
  avg(m) AS moisture_mean, stddev_samp(m) AS moisture_sd,
  count(t) AS n_temperature, count(m) AS n_moisture
FROM (
  SELECT poll_id,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
    CASE WHEN isnan(soil_moisture) THEN NULL ELSE soil_moisture END AS m
  FROM ({DISTINCT_POLLS_SQL})
)
GROUP BY poll_id
"""

TRANSFORM_POLL_SQL = f"""
SELECT c.*,
  (NOT c.reading_error) AND (
    coalesce(nullif(c.reading_temperature, 'NaN'::DOUBLE) > s.temperature_mean + s.temperature_sd
             OR nullif(c.reading_temperature, 'NaN'::DOUBLE) < s.temperature_mean - s.temperature_sd, false)
    OR coalesce(c.reading_soil_moisture > s.moisture_mean + s.moisture_sd
             OR c.reading_soil_moisture < s.moisture_mean - s.moisture_sd, false)
  ) AS reading_alert
FROM ({CLEAN_READINGS_SQL}) c
LEFT JOIN ({BATCH_STATS_SQL}) s USING (poll_id)
"""

FLAG_ALERTS_SQL = f"""
SELECT poll_id, endpoint_id, reading_error, reading_alert FROM ({TRANSFORM_POLL_SQL})
"""

CLEAN_CSV_ROUNDTRIP_SQL = TRANSFORM_POLL_SQL
