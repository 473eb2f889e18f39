"""Reports per plant and per botanist over stored readings.

All of them are grouped aggregations that Spark plans with a map-side
partial step, so a plant or botanist holding a large share of the rows is
reduced inside each input task before anything is shuffled. Rankings over
the grouped result use ``with_dense_position`` so that no step gathers all
rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.operators.positions import with_dense_position
from leafline.operators.summaries import as_timestamp


def latest_readings(readings: DataFrame, as_of) -> DataFrame:
    """Per plant, its latest reading at or before ``as_of`` and the reading's age.

    ``max_by`` over a (time, reading_id) struct keeps the latest reading and
    breaks ties on the larger id, as a partial aggregate.
    """
    cutoff = as_timestamp(as_of)
    t = F.col("reading_time_taken")
    latest = (
        readings.where(F.col("plant_id").isNotNull() & t.isNotNull() & (t <= cutoff))
        .groupBy("plant_id")
        .agg(
            F.max_by(
                F.struct("reading_id", "reading_time_taken", "reading_temperature",
                         "reading_soil_moisture", "reading_error"),
                F.struct("reading_time_taken", "reading_id"),
            ).alias("r")
        )
    )
    age = (F.unix_micros(cutoff) - F.unix_micros(F.col("r.reading_time_taken"))) / F.lit(1_000_000.0)
    return latest.select(
        "plant_id", "r.reading_id", "r.reading_time_taken", "r.reading_temperature",
        "r.reading_soil_moisture", "r.reading_error", age.alias("age_seconds"),
    )


def alerts_by_plant(readings: DataFrame, top: int | None = None) -> DataFrame:
    """Readings, alerts and alert rate per plant, ranked most alerted first.

    With ``top`` only the first ``top`` positions are returned; that cut is
    a distributed top-k (each partition keeps its best ``top`` rows).
    """
    counts = (
        readings.where(F.col("plant_id").isNotNull())
        .groupBy("plant_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("reading_alert")).cast("long").alias("alerts"))
        .withColumn("alert_rate", F.col("alerts") / F.col("readings"))
    )
    order = [F.col("alerts").desc(), F.col("plant_id").asc()]
    if top is not None:
        counts = counts.orderBy(*order).limit(top)
    ranked = with_dense_position(counts, order)
    return ranked.select("plant_id", "readings", "alerts", "alert_rate", F.col("position").cast("int"))


def readings_by_botanist(readings: DataFrame, botanists: DataFrame) -> DataFrame:
    """Reading count and share per botanist id, with name and email, ranked busiest first.

    The total is a one-row aggregate cross-joined by broadcast; the
    botanist lookup is a left join on the id (unique in the store), so an
    id missing from the botanist table keeps its counts with null name and
    email.
    """
    per = (
        readings.where(F.col("botanist_id").isNotNull())
        .groupBy("botanist_id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    total = per.agg(F.sum("readings").alias("_total"))
    names = botanists.select("botanist_id", "botanist_name", "botanist_email")
    shared = (
        per.crossJoin(F.broadcast(total))
        .withColumn("share", F.col("readings") / F.col("_total"))
        .join(names, "botanist_id", "left")
    )
    ranked = with_dense_position(shared, [F.col("readings").desc(), F.col("botanist_id").asc()])
    return ranked.select(
        "botanist_id", "botanist_name", "botanist_email", "readings", "share",
        F.col("position").cast("int"),
    )


def alert_feed(readings: DataFrame, botanists: DataFrame) -> DataFrame:
    """Alert readings with the contact details of the botanist on duty.

    Left join on ``botanist_id``: an alert whose botanist is unknown keeps
    null contact details and is never dropped.
    """
    contacts = botanists.select("botanist_id", "botanist_name", "botanist_email", "botanist_phone")
    return (
        readings.where(F.col("reading_alert"))
        .select("reading_id", "plant_id", "reading_time_taken", "reading_temperature",
                "reading_soil_moisture", "botanist_id")
        .join(contacts, "botanist_id", "left")
        .drop("botanist_id")
    )
