"""Flatten raw poll records and clean their values.

A raw record is one plant's reading from one poll, nested as the sensor API
sends it. Cleaning drops no row: bad values become nulls so that a single
faulty sensor never aborts a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.text import clean_email, clean_phone, title_case
from leafline.functions.times import parse_iso_utc
from leafline.operators.descriptions import described, describing, without_descriptions
from leafline.session import stored

RECORD_KEY = ["poll_id", "endpoint_id"]

#: Bits of the map that finds records landed more than once; it is sent to every task, at most 6 MB.
MAP_BITS = 1 << 24


def distinct_records(records: DataFrame) -> DataFrame:
    """Collapse records landed more than once.

    Rows sharing ``(poll_id, endpoint_id)`` are exact copies, so de-duplicating
    on the whole row is the same as on the key; it plans as a hash
    aggregate with a map-side partial step, so copies are dropped before the
    shuffle and no hot poll or endpoint lands in one sort. (Keeping one row
    per key with ``dropDuplicates`` instead aggregates the nested columns
    with ``first`` in an object hash aggregate, which falls back to sorting
    and measured about a fifth slower.) Every column of ``records`` is read
    and shuffled, so select the key and the columns in use first.
    """
    return records.distinct()


def distinct_wide_records(records: DataFrame) -> DataFrame:
    """The same rows as ``distinct_records``, for records with many columns: few of these are shuffled.

    A record whose key landed once has no copy, so it stays where it is. Only the
    keys are shuffled, to mark those that landed more often in a bit map of fixed
    size, and then the records that the map marks, without the texts that describe
    their plant. So little is moved also where most records landed more than once.
    """
    slot = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(MAP_BITS))
    again = records.groupBy(*RECORD_KEY).count().where("count > 1").select(slot.alias("_slot"))
    marks = stored(again.groupBy(F.expr("_slot div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 as int))")).alias("_mask")), "landed-again")
    rows = records.withColumn("_slot", slot).join(F.broadcast(marks), F.expr("_slot div 64 = _word"), "left")
    marked = F.expr("coalesce(getbit(_mask, cast(_slot % 64 as int)), 0) = 1")
    copied, names = rows.where(marked).select(*records.columns), describing(records.columns)
    if names:
        moved, descriptions = without_descriptions(copied, names)
        copied = described(moved.distinct(), descriptions).select(*records.columns)
    else:
        copied = copied.distinct()
    return rows.where(~marked).select(*records.columns).union(copied)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def flatten_columns(include_poll_time: bool = False) -> list[Column]:
    """The projection from a nested record to the flat reading columns."""
    cols = [F.col("poll_id"), F.col("endpoint_id")]
    if include_poll_time:
        cols += [F.col("polled_at"), F.col("received_at")]
    cols += [
        F.col("plant_id"),
        F.col("name").alias("species_name"),
        F.get(F.col("scientific_name"), 0).alias("species_scientific_name"),
        F.col("origin_location.country").alias("country_name"),
        F.col("origin_location.city").alias("city_name"),
        F.col("origin_location.latitude").alias("origin_latitude"),
        F.col("origin_location.longitude").alias("origin_longitude"),
        F.col("images.original_url").alias("image_original_url"),
        F.col("images.regular_url").alias("image_regular_url"),
        F.col("images.medium_url").alias("image_medium_url"),
        F.col("images.small_url").alias("image_small_url"),
        F.col("images.thumbnail").alias("image_thumbnail_url"),
        F.col("images.license").cast("int").alias("license_number"),
        F.col("images.license_name").alias("license_name"),
        F.col("images.license_url").alias("license_url"),
        F.col("botanist.name").alias("botanist_name"),
        F.col("botanist.email").alias("botanist_email"),
        F.col("botanist.phone").alias("botanist_phone"),
        F.col("last_watered").alias("reading_last_watered"),
        F.col("recording_taken").alias("reading_time_taken"),
        _nan_to_null(F.col("soil_moisture")).alias("reading_soil_moisture"),
        F.col("temperature").alias("reading_temperature"),
        F.col("error").alias("reading_error"),
    ]
    return cols


def flatten_records(records: DataFrame, include_poll_time: bool = False) -> DataFrame:
    """One flat row per record: 23 reading columns plus ``poll_id`` and ``endpoint_id``.

    The first scientific name is the accepted one (null for a null or empty
    list); ``license_number`` comes from ``images.license`` and
    ``image_thumbnail_url`` from ``images.thumbnail``. A null struct gives
    nulls in all its columns. NaN moisture becomes null.
    """
    return records.select(*flatten_columns(include_poll_time))


def clean_flat(flat: DataFrame) -> DataFrame:
    """Type and repair the flat columns in one projection.

    Title case for species, scientific and city names; ``..`` collapsed in
    emails; phones reduced to digits and `` x`` extensions; times parsed
    from ISO-8601 to UTC; the error payload reduced to "was there one".
    ``flat`` may have only some of the columns.
    """
    repaired = {
        "species_name": title_case(F.col("species_name")),
        "species_scientific_name": title_case(F.col("species_scientific_name")),
        "city_name": title_case(F.col("city_name")),
        "botanist_email": clean_email(F.col("botanist_email")),
        "botanist_phone": clean_phone(F.col("botanist_phone")),
        "reading_last_watered": parse_iso_utc(F.col("reading_last_watered")),
        "reading_time_taken": parse_iso_utc(F.col("reading_time_taken")),
        "reading_error": F.col("reading_error").isNotNull(),
    }
    return flat.withColumns({name: value for name, value in repaired.items() if name in flat.columns})


def clean_records(records: DataFrame, include_poll_time: bool = False) -> DataFrame:
    """Flatten and clean raw records (no de-duplication, no alert flag)."""
    return clean_flat(flatten_records(records, include_poll_time))
