"""Outlier alerts over readings.

``flag_alerts`` is the batch rule: a reading alerts when a measure lies
strictly outside its poll's mean plus or minus one sample deviation. The
population is the whole poll across plants, error records included, but an
error record itself never alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _measure(c: Column) -> Column:
    """NaN is treated as a missing value in statistics."""
    return F.when(~F.isnan(c), c)


def batch_stats(
    readings: DataFrame,
    by: str = "poll_id",
    temperature: str = "reading_temperature",
    moisture: str = "reading_soil_moisture",
) -> DataFrame:
    """Mean and sample deviation of both measures per batch (nulls and NaN skipped)."""
    t = _measure(F.col(temperature))
    m = _measure(F.col(moisture))
    return readings.groupBy(by).agg(
        F.avg(t).alias("temperature_mean"),
        F.stddev_samp(t).alias("temperature_sd"),
        F.avg(m).alias("moisture_mean"),
        F.stddev_samp(m).alias("moisture_sd"),
        F.count(t).alias("n_temperature"),
        F.count(m).alias("n_moisture"),
    )


def _outside(value: Column, mean: Column, sd: Column, k: float) -> Column:
    v = _measure(value)
    return (v > mean + F.lit(k) * sd) | (v < mean - F.lit(k) * sd)


def flag_alerts(
    readings: DataFrame,
    by: str = "poll_id",
    k: float = 1.0,
    include_errors: bool = True,
    population: DataFrame | None = None,
) -> DataFrame:
    """Add ``reading_alert`` to clean readings.

    The statistics are taken over ``population``, by default the readings
    themselves. Passing the same rows with only the columns that the
    statistics need saves reading wide rows twice.

    The statistics are a small aggregate (one row per batch) joined back on
    the batch key; the planner broadcasts it when its estimated size allows,
    otherwise it is a shuffled join on ``by``. Comparisons are strict and a
    null measure or deviation never fires, so the flag is never null.
    """
    population = readings if population is None else population
    if not include_errors:
        population = population.where(~F.col("reading_error"))
    stats = batch_stats(population, by=by).select(
        by, "temperature_mean", "temperature_sd", "moisture_mean", "moisture_sd"
    )
    s = stats.alias("s")
    joined = readings.join(s, on=by, how="left")
    fires = F.coalesce(
        _outside(F.col("reading_temperature"), F.col("s.temperature_mean"), F.col("s.temperature_sd"), k),
        F.lit(False),
    ) | F.coalesce(
        _outside(F.col("reading_soil_moisture"), F.col("s.moisture_mean"), F.col("s.moisture_sd"), k),
        F.lit(False),
    )
    return joined.withColumn("reading_alert", ~F.col("reading_error") & fires).drop(
        "temperature_mean", "temperature_sd", "moisture_mean", "moisture_sd"
    )


def baseline_alerts(
    readings: DataFrame,
    k: float = 2.0,
    lookback_seconds: int = 24 * 3600,
    plant: str = "plant_id",
    time: str = "reading_time_taken",
) -> DataFrame:
    """Compare each non-error reading with its plant's own prior readings.

    The baseline of a reading at ``t`` is every non-error reading of the
    same plant in ``[t - lookback, t)``; readings at the same instant are
    not part of it. A reading fires when a measure lies more than ``k``
    sample deviations from the baseline mean; a measure with fewer than
    two baseline values, or a null value, never fires. An unset error
    flag counts as "not an error".

    The time range is cut into buckets one look-back long and the window
    is partitioned by ``(plant, bucket)``. Each reading also enters the
    next bucket as context, which is all a reading can look back to. So no
    window partition holds more than two look-backs of one plant, however
    many rows that plant has in total.
    """
    span = lookback_seconds * 1_000_000
    t_us = F.unix_micros(F.col(time))
    base = (
        readings.where(F.col(plant).isNotNull() & F.col(time).isNotNull()
                       & ~F.coalesce(F.col("reading_error"), F.lit(False)))
        .withColumn("_t", t_us)
        .withColumn("_temp", _measure(F.col("reading_temperature")))
        .withColumn("_moist", _measure(F.col("reading_soil_moisture")))
        .withColumn("_bucket", F.floor(F.col("_t") / F.lit(span)))
    )
    own = base.withColumn("_own", F.lit(True))
    context = base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy(plant, "_bucket").orderBy("_t").rangeBetween(-span, -1)
    stats = own.unionByName(context).select(
        "*",
        F.avg("_temp").over(w).alias("temperature_mean"),
        F.stddev_samp("_temp").over(w).alias("temperature_sd"),
        F.avg("_moist").over(w).alias("moisture_mean"),
        F.stddev_samp("_moist").over(w).alias("moisture_sd"),
    ).where(F.col("_own"))

    def fires(v: str, mean: str, sd: str) -> Column:
        return F.coalesce(F.abs(F.col(v) - F.col(mean)) > F.lit(k) * F.col(sd), F.lit(False))

    return stats.withColumn(
        "baseline_alert",
        fires("_temp", "temperature_mean", "temperature_sd") | fires("_moist", "moisture_mean", "moisture_sd"),
    ).drop("_t", "_temp", "_moist", "_bucket", "_own")
