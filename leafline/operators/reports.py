"""Dashboard data sets derived from the joined reading view.

``wide_view`` joins each stored reading to its botanist and to its plant's
species, origin, city and country. The dimensions are joined to each other
first (one small plant profile), so the fact is joined twice; the planner
broadcasts a side only when its size estimate is under the broadcast
threshold and falls back to a shuffled join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.functions.times import time_of_day_text
from leafline.operators.positions import with_dense_position

WIDE_COLUMNS = [
    "reading_id", "reading_last_watered", "reading_time_taken", "reading_soil_moisture",
    "reading_temperature", "reading_error", "reading_alert", "botanist_id", "plant_id",
    "botanist_name", "botanist_email", "botanist_phone", "species_id", "species_name",
    "species_scientific_name", "origin_id", "origin_longitude", "origin_latitude", "city_id",
    "city_name", "country_id", "country_name",
]


def plant_profiles(store: dict[str, DataFrame], how: str = "inner") -> DataFrame:
    """Each stored plant with its species, origin, city and country."""
    plant = store["plant"].select("plant_id", "origin_id", "species_id")
    species = store["species"].select("species_id", "species_name", "species_scientific_name")
    origin = store["origin"].select("origin_id", "origin_longitude", "origin_latitude", "city_id")
    city = store["city"].select("city_id", "city_name", "country_id")
    country = store["country"].select("country_id", "country_name")
    return (
        plant.join(species, "species_id", how)
        .join(origin, "origin_id", how)
        .join(city, "city_id", how)
        .join(country, "country_id", how)
    )


def wide_view(store: dict[str, DataFrame], how: str = "inner") -> DataFrame:
    """Readings with botanist, species, origin, city and country; each key once.

    With the default inner joins a reading with a null or dangling key
    anywhere on its chain is left out, as on the dashboard.
    """
    botanist = store["botanist"].select("botanist_id", "botanist_name", "botanist_email", "botanist_phone")
    reading = store["reading"].select(
        "reading_id", "reading_last_watered", "reading_time_taken", "reading_soil_moisture",
        "reading_temperature", "reading_error", "reading_alert", "botanist_id", "plant_id",
    )
    return (
        reading.join(botanist, "botanist_id", how)
        .join(plant_profiles(store, how), "plant_id", how)
        .select(*WIDE_COLUMNS)
    )


def _alert_count():
    return F.count_if(F.col("reading_alert")).cast("long").alias("alert_count")


def _keep_listed(df: DataFrame, column: str, names: Sequence[str] | None) -> DataFrame:
    if names is None:
        return df
    return df.where(F.col(column).isin(list(names))) if names else df.where(F.lit(False))


def total_alerts(view: DataFrame) -> DataFrame:
    return view.agg(_alert_count())


def _ranking(view: DataFrame, column: str, names: Sequence[str] | None) -> DataFrame:
    counts = view.groupBy(column).agg(_alert_count())
    counts = _keep_listed(counts, column, names)
    ranked = with_dense_position(counts, [F.col("alert_count").desc(), F.col(column).asc_nulls_last()])
    return ranked.select(column, "alert_count", F.col("position").cast("int"))


def species_alert_ranking(view: DataFrame, species: Sequence[str] | None = None) -> DataFrame:
    """Alert counts per listed species (default all), most alerted first; zero counts kept."""
    return _ranking(view, "species_name", species)


def botanist_alert_ranking(view: DataFrame, botanists: Sequence[str] | None = None) -> DataFrame:
    """Alert counts per botanist name (namesakes merged), most alerted first."""
    return _ranking(view, "botanist_name", botanists)


def distinct_species(view: DataFrame) -> DataFrame:
    return view.select("species_name").distinct()


def distinct_botanists(view: DataFrame) -> DataFrame:
    return view.select("botanist_name").distinct()


def _date_and_time():
    ts = F.col("reading_time_taken")
    return [F.to_date(ts).alias("reading_date"), time_of_day_text(ts).alias("reading_time")]


def alert_series(view: DataFrame) -> DataFrame:
    return view.select("reading_id", "reading_alert", "species_name", *_date_and_time())


def alerts_by_time_of_day(view: DataFrame) -> DataFrame:
    return (
        view.select(time_of_day_text(F.col("reading_time_taken")).alias("reading_time"),
                    "species_name", "reading_alert")
        .groupBy("reading_time", "species_name")
        .agg(_alert_count())
    )


def _series_order():
    return [
        F.col("species_name").asc_nulls_last(),
        F.col("reading_time_taken").asc_nulls_last(),
        F.col("reading_id").asc(),
    ]


def temperature_series(view: DataFrame, species: Sequence[str] | None = None) -> DataFrame:
    """Temperature per listed species in time order, no range filter."""
    rows = _keep_listed(view, "species_name", species).select(
        "reading_id", "species_name", "reading_time_taken", *_date_and_time(), "reading_temperature"
    )
    return with_dense_position(rows, _series_order())


def moisture_series(view: DataFrame, species: Sequence[str] | None = None) -> DataFrame:
    """Soil moisture per listed species in time order, 0 to 100 only."""
    rows = (
        _keep_listed(view, "species_name", species)
        .where(F.col("reading_soil_moisture").between(0, 100))
        .select("reading_id", "species_name", "reading_time_taken", *_date_and_time(),
                "reading_soil_moisture")
    )
    return with_dense_position(rows, _series_order())


def alerts_by_country(view: DataFrame) -> DataFrame:
    return (
        view.groupBy("country_id", "country_name")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("reading_alert")).cast("long").alias("alerts"),
            F.count_if(F.col("reading_error")).cast("long").alias("errors"),
        )
        .withColumn("alert_rate", F.col("alerts") / F.col("readings"))
    )


def missing_plants(store: dict[str, DataFrame]) -> DataFrame:
    """Plants with stored readings that never reach the joined view, with the first broken link."""
    reading = store["reading"].where(F.col("plant_id").isNotNull())
    botanist_ids = store["botanist"].select("botanist_id", F.lit(True).alias("_known"))
    per_plant = (
        reading.select("plant_id", "botanist_id")
        .join(botanist_ids, "botanist_id", "left")
        .groupBy("plant_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("_known").isNotNull()).alias("_with_botanist"),
        )
    )
    plant = store["plant"].select("plant_id", "origin_id", "species_id", F.lit(True).alias("_stored"))
    species = store["species"].select("species_id", F.lit(True).alias("_species"))
    origin = store["origin"].select("origin_id", "city_id", F.lit(True).alias("_origin"))
    city = store["city"].select("city_id", "country_id", F.lit(True).alias("_city"))
    country = store["country"].select("country_id", F.lit(True).alias("_country"))
    chain = (
        plant.join(species, "species_id", "left")
        .join(origin, "origin_id", "left")
        .join(city, "city_id", "left")
        .join(country, "country_id", "left")
    )
    joined = per_plant.join(chain, "plant_id", "left")
    reason = (
        F.when(F.col("_stored").isNull(), "plant_not_stored")
        .when(F.col("_species").isNull(), "no_species")
        .when(F.col("_origin").isNull(), "no_origin")
        .when(F.col("_city").isNull(), "no_city")
        .when(F.col("_country").isNull(), "no_country")
        .when(F.col("_with_botanist") == 0, "no_botanist")
    )
    return (
        joined.select("plant_id", reason.alias("reason"), "readings")
        .where(F.col("reason").isNotNull())
    )
