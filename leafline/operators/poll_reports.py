"""Reports over clean poll rows: time buckets, per-plant histories and sensor health.

Inputs are the clean, flagged rows of the transform (one per distinct
record). Grouped reports are partial aggregates; reports that follow a
plant's history in order (episodes, streaks, stuck sensors, waterings) use
global positions from range-partitioned sorts, so no plant's rows have to
fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.times import parse_iso_utc
from leafline.operators.positions import with_dense_position
from leafline.operators.runs import label_runs
from leafline.operators.summaries import as_timestamp

GRAINS = ("minute", "hour", "day")
ROW_ORDER = ["reading_time_taken", "poll_id", "endpoint_id"]


def _check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return grain


def _measure(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _count_true(c: str, alias: str) -> Column:
    return F.count_if(F.col(c)).cast("long").alias(alias)


def errors_over_time(rows: DataFrame, grain: str = "hour") -> DataFrame:
    """Readings, errors and plants with errors per UTC time bucket."""
    t = F.col("reading_time_taken")
    return (
        rows.where(t.isNotNull())
        .groupBy(F.date_trunc(_check_grain(grain), t).alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            _count_true("reading_error", "errors"),
            F.count_distinct(F.when(F.col("reading_error"), F.col("plant_id"))).alias("plants_with_errors"),
        )
    )


def resample_readings(rows: DataFrame, grain: str = "hour") -> DataFrame:
    """Per plant and UTC bucket: readings, mean measures, error and alert counts."""
    t = F.col("reading_time_taken")
    return (
        rows.where(F.col("plant_id").isNotNull() & t.isNotNull())
        .groupBy("plant_id", F.date_trunc(_check_grain(grain), t).alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("reading_temperature").alias("avg_temperature"),
            F.avg("reading_soil_moisture").alias("avg_moisture"),
            _count_true("reading_error", "errors"),
            _count_true("reading_alert", "alerts"),
        )
    )


def species_daily_summary(rows: DataFrame) -> DataFrame:
    """Per species and UTC day: plants, readings, mean measures, errors and alerts."""
    t = F.col("reading_time_taken")
    return (
        rows.where(F.col("species_name").isNotNull() & t.isNotNull())
        .groupBy("species_name", F.to_date(t).alias("day"))
        .agg(
            F.count_distinct("plant_id").alias("plants"),
            F.count(F.lit(1)).alias("readings"),
            F.avg("reading_temperature").alias("avg_temperature"),
            F.avg("reading_soil_moisture").alias("avg_moisture"),
            _count_true("reading_error", "errors"),
            _count_true("reading_alert", "alerts"),
        )
    )


def botanist_workload(rows: DataFrame) -> DataFrame:
    """Per botanist email and UTC day of reading: plants, readings, errors and alerts on duty."""
    t = F.col("reading_time_taken")
    return (
        rows.where(F.col("botanist_email").isNotNull() & t.isNotNull())
        .groupBy("botanist_email", F.to_date(t).alias("day"))
        .agg(
            F.count_distinct("plant_id").alias("plants"),
            F.count(F.lit(1)).alias("readings"),
            _count_true("reading_error", "errors"),
            _count_true("reading_alert", "alerts"),
        )
    )


def _latest_order() -> Column:
    """Ordering for "latest row": time, then poll, then endpoint; rows without a time never win."""
    t = F.col("reading_time_taken")
    return F.when(t.isNotNull(), F.struct(t, F.col("poll_id"), F.col("endpoint_id")))


def plant_health_scorecard(rows: DataFrame) -> DataFrame:
    """One row per plant: volume, error and alert rates, means of good readings, latest values, waterings."""
    good = ~F.col("reading_error")
    latest = F.max_by(F.struct("reading_time_taken", "reading_temperature", "reading_soil_moisture"),
                      _latest_order())
    return (
        rows.where(F.col("plant_id").isNotNull())
        .groupBy("plant_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("reading_error")).alias("_errors"),
            F.count_if(F.col("reading_alert")).alias("_alerts"),
            F.avg(F.when(good, F.col("reading_temperature"))).alias("avg_temperature"),
            F.avg(F.when(good, F.col("reading_soil_moisture"))).alias("avg_moisture"),
            latest.alias("_last"),
            F.count_distinct("reading_last_watered").alias("waterings"),
        )
        .select(
            "plant_id", "readings",
            (F.col("_errors") / F.col("readings")).alias("error_rate"),
            (F.col("_alerts") / F.col("readings")).alias("alert_rate"),
            "avg_temperature", "avg_moisture",
            F.col("_last.reading_time_taken").alias("last_reading_at"),
            F.col("_last.reading_temperature").alias("last_temperature"),
            F.col("_last.reading_soil_moisture").alias("last_moisture"),
            "waterings",
        )
    )


def days_since_watered(rows: DataFrame, as_of) -> DataFrame:
    """Per plant, the watering time reported by its latest reading at or before ``as_of``."""
    cutoff = as_timestamp(as_of)
    t = F.col("reading_time_taken")
    latest = (
        rows.where(F.col("plant_id").isNotNull() & t.isNotNull() & (t <= cutoff))
        .groupBy("plant_id")
        .agg(F.max_by("reading_last_watered", F.struct(t, F.col("poll_id"), F.col("endpoint_id")))
             .alias("last_watered"))
    )
    days = (F.unix_micros(cutoff) - F.unix_micros(F.col("last_watered"))) / F.lit(86_400_000_000.0)
    return latest.select("plant_id", "last_watered", days.alias("days_since_watered"))


def watering_forecast(rows: DataFrame, as_of, dry: float = 20) -> DataFrame:
    """Per plant, how fast its soil dries after a watering, and whether it is due for water at ``as_of``.

    A least-squares line of moisture against the hours since watering is fitted to all good readings of a plant up
    to ``as_of``; of several for one reading time the first polled counts. The line gives ``drying_rate`` (percent
    an hour; 0 below 0.01, null when all readings have the same distance to a watering) and ``dry_after_hours``,
    when moisture falls to ``dry`` percent. Without a rate there is no forecast and the plant is not due.
    """
    cutoff = as_timestamp(as_of)
    good = (
        ~F.col("reading_error") & F.col("plant_id").isNotNull() & F.col("reading_soil_moisture").between(0, 100)
        & (F.col("reading_last_watered") <= F.col("reading_time_taken")) & (F.col("reading_time_taken") <= cutoff)
    )
    reading = F.struct("reading_last_watered", "reading_soil_moisture")
    first = rows.where(good).groupBy("plant_id", "reading_time_taken").agg(F.min_by(reading, F.struct("poll_id", "endpoint_id")).alias("r"))

    def hours(start: Column, end: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)

    moisture, since = F.col("r.reading_soil_moisture"), hours(F.col("r.reading_last_watered"), F.col("reading_time_taken"))
    lines = first.groupBy("plant_id").agg(
        F.max("reading_time_taken").alias("last_seen"),
        F.max("r.reading_last_watered").alias("last_watered"),
        F.when(F.min(since) < F.max(since), -F.regr_slope(moisture, since)).alias("slope"),
        F.regr_intercept(moisture, since).alias("start"),
    )
    rate = F.when(F.col("slope") < 0.01, 0.0).otherwise(F.col("slope"))
    left = F.when(F.col("drying_rate") > 0, F.greatest(F.lit(0.0), (F.col("start") - dry) / F.col("drying_rate")))
    return (
        lines.withColumn("hours_since_watered", hours(F.col("last_watered"), cutoff))
        .withColumn("drying_rate", rate)
        .withColumn("dry_after_hours", left)
        .withColumn("due", F.coalesce(F.col("hours_since_watered") >= F.col("dry_after_hours"), F.lit(False)))
        .drop("slope", "start")
    )


def watering_events(rows: DataFrame) -> DataFrame:
    """Distinct watering times per plant, with the hours since the plant's previous one.

    The events are first reduced to one row per (plant, time); the previous
    event is found by joining each event's global position to the one
    before it, which stays a distributed equi-join however many events one
    plant has.
    """
    events = (
        rows.where(F.col("plant_id").isNotNull() & F.col("reading_last_watered").isNotNull())
        .groupBy("plant_id", F.col("reading_last_watered").alias("watered_at"))
        .agg(F.min("poll_id").alias("first_seen_poll"))
    )
    numbered = with_dense_position(events, [F.col("plant_id"), F.col("watered_at")], name="_p")
    previous = numbered.select(
        (F.col("_p") + 1).alias("_p"), F.col("plant_id").alias("_prev_plant"),
        F.col("watered_at").alias("_prev_at"),
    )
    hours = (F.unix_micros("watered_at") - F.unix_micros("_prev_at")) / F.lit(3_600_000_000.0)
    return (
        numbered.join(previous, "_p", "left")
        .select(
            "plant_id", "watered_at", "first_seen_poll",
            F.when(F.col("_prev_plant") == F.col("plant_id"), hours).alias("hours_since_previous"),
        )
    )


def _timed_plant_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("plant_id").isNotNull() & F.col("reading_time_taken").isNotNull())


def alert_episodes(rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive alert readings per plant, in reading-time order."""
    labelled = label_runs(
        _timed_plant_rows(rows).select("plant_id", *ROW_ORDER, "reading_alert"),
        keys=["plant_id"], order=ROW_ORDER, values=["reading_alert"],
    )
    return (
        labelled.where(F.col("reading_alert"))
        .groupBy("plant_id", "_run")
        .agg(
            F.min("reading_time_taken").alias("started_at"),
            F.max("reading_time_taken").alias("ended_at"),
            F.count(F.lit(1)).alias("alerts"),
        )
        .drop("_run")
    )


def error_streak_alerts(rows: DataFrame, n: int = 3, within_seconds: int = 600) -> DataFrame:
    """One alert per run of consecutive error readings of a plant that is dense enough.

    A run alerts at its first error whose time is at most ``within`` after
    the error ``n - 1`` places earlier in the same run. The earlier error
    is found by joining global positions, so a long run never has to sit
    in one task.
    """
    labelled = label_runs(
        _timed_plant_rows(rows).select("plant_id", *ROW_ORDER, "reading_error"),
        keys=["plant_id"], order=ROW_ORDER, values=["reading_error"],
    ).where(F.col("reading_error"))
    runs = labelled.groupBy("plant_id", "_run").agg(
        F.min_by("reading_time_taken", "_p_all").alias("run_start"),
        F.count(F.lit(1)).alias("run_errors"),
    )
    if n <= 1:
        firing = labelled.select("plant_id", "_run", "_p_all", "reading_time_taken")
    else:
        earlier = labelled.select(
            (F.col("_p_all") + (n - 1)).alias("_p_all"),
            F.col("plant_id").alias("_e_plant"), F.col("_run").alias("_e_run"),
            F.col("reading_time_taken").alias("_e_time"),
        )
        gap = F.unix_micros("reading_time_taken") - F.unix_micros("_e_time")
        firing = (
            labelled.join(earlier, "_p_all")
            .where((F.col("_e_plant") == F.col("plant_id")) & (F.col("_e_run") == F.col("_run"))
                   & (gap <= F.lit(within_seconds * 1_000_000)))
            .select("plant_id", "_run", "_p_all", "reading_time_taken")
        )
    first = firing.groupBy("plant_id", "_run").agg(
        F.min_by("reading_time_taken", "_p_all").alias("alert_time")
    )
    return runs.join(first, ["plant_id", "_run"]).select("plant_id", "run_start", "alert_time", "run_errors")


def stale_sensors(records: DataFrame) -> DataFrame:
    """Runs of two or more consecutive polls in which a plant served the same reading text."""
    base = records.where(F.col("plant_id").isNotNull() & F.col("recording_taken").isNotNull()).select(
        "plant_id", "poll_id", "endpoint_id", "recording_taken"
    )
    labelled = label_runs(base, keys=["plant_id"], order=["poll_id", "endpoint_id"], values=["recording_taken"])
    return (
        labelled.groupBy("plant_id", "recording_taken", "_run")
        .agg(F.min("poll_id").alias("first_poll"), F.max("poll_id").alias("last_poll"),
             F.count(F.lit(1)).alias("polls"))
        .where(F.col("polls") >= 2)
        .select("plant_id", "first_poll", "last_poll", "polls", "recording_taken")
    )


def late_arrivals(records: DataFrame, block: int = 4096) -> DataFrame:
    """Polls with a record landing after a record of a later poll had landed.

    Per poll the first and last landing times are aggregated; a poll is
    late when the earliest landing among later polls precedes its last
    landing. That suffix minimum is a two-level scan: polls are cut into
    blocks of consecutive ids, a running minimum over the block table (one
    row for ``block`` polls) covers the later blocks, and the rest is a
    window within each block.
    """
    polls = records.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).withColumn("_block", F.floor(F.col("poll_id") / F.lit(block)))
    block_min = polls.groupBy("_block").agg(F.min("first_received").alias("_bmin"))
    after = Window.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = block_min.select("_block", F.min("_bmin").over(after).alias("_later_blocks_min"))
    within = Window.partitionBy("_block").orderBy(F.col("poll_id").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = polls.withColumn("_later_in_block", F.min("first_received").over(within)).join(
        later_blocks, "_block", "left"
    )
    later_min = F.least(F.col("_later_in_block"), F.col("_later_blocks_min"))
    delay = (F.unix_micros("last_received") - F.unix_micros("polled_at")) / F.lit(1_000_000.0)
    return scanned.select(
        "poll_id", "polled_at", "first_received", "last_received",
        delay.alias("delay_seconds"),
        F.coalesce(later_min < F.col("last_received"), F.lit(False)).alias("late"),
    )


def quarantine_reasons(records: DataFrame, with_record: bool = False) -> DataFrame:
    """One row per (record, failed validation rule) of distinct raw records.

    With ``with_record`` every output row also carries the whole record,
    produced in the same projection (no join back to the records).
    """
    moisture = F.col("soil_moisture")
    temperature = F.col("temperature")
    rules = [
        ("missing_plant", F.col("plant_id").isNull()),
        ("bad_time", parse_iso_utc(F.col("recording_taken")).isNull()),
        ("missing_measure", temperature.isNull() | F.isnan(temperature) | moisture.isNull() | F.isnan(moisture)),
        ("moisture_range", moisture.isNotNull() & ~F.isnan(moisture) & ((moisture < 0) | (moisture > 100))),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    kept = records.columns if with_record else ["poll_id", "endpoint_id"]
    return records.select(*kept, F.explode(failed).alias("reason"))


def reading_key_collisions(rows: DataFrame) -> DataFrame:
    """Reading times shared by two or more plants, with the plant that would be stored."""
    return (
        rows.where(F.col("reading_time_taken").isNotNull() & F.col("plant_id").isNotNull())
        .groupBy("reading_time_taken")
        .agg(
            F.count_distinct("plant_id").alias("plants"),
            F.count(F.lit(1)).alias("rows"),
            F.min_by("plant_id", F.struct("poll_id", "endpoint_id")).alias("first_plant_id"),
        )
        .where(F.col("plants") >= 2)
    )


def approx_reading_percentiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of both measures per plant.

    ``percentile_approx`` keeps a mergeable sketch per plant, built map-side
    and merged after the shuffle; its rank error is at most ``1/accuracy``
    of the plant's count. Counts are exact.
    """
    qs = [0.05, 0.5, 0.95]
    t = _measure(F.col("reading_temperature"))
    m = _measure(F.col("reading_soil_moisture"))
    agg = (
        rows.where(F.col("plant_id").isNotNull() & ~F.col("reading_error"))
        .groupBy("plant_id")
        .agg(
            F.percentile_approx(t, qs, accuracy).alias("_t"),
            F.percentile_approx(m, qs, accuracy).alias("_m"),
            F.count(t).alias("n_temperature"),
            F.count(m).alias("n_moisture"),
        )
    )
    names = ["p05", "p50", "p95"]
    return agg.select(
        "plant_id",
        *[F.get("_t", i).alias(f"temperature_{q}") for i, q in enumerate(names)],
        *[F.get("_m", i).alias(f"moisture_{q}") for i, q in enumerate(names)],
        "n_temperature", "n_moisture",
    )


def approx_live_plants_per_hour(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plants per polling hour (HyperLogLog++), with the exact record count."""
    return (
        records.groupBy(F.date_trunc("hour", F.col("polled_at")).alias("hour_start"))
        .agg(
            F.approx_count_distinct("plant_id", rsd).alias("live_plants"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def sensor_gaps(rows: DataFrame, limit_seconds: int = 600) -> DataFrame:
    """Per plant, gaps between consecutive timed readings longer than ``limit_seconds``.

    Consecutive means adjacent in (reading time, poll, endpoint) order. Each
    reading is joined to the one before it by global position, so a plant
    with a very long history is still spread over many tasks.
    """
    timed = _timed_plant_rows(rows).select("plant_id", *ROW_ORDER)
    numbered = with_dense_position(timed, [F.col("plant_id"), *[F.col(c) for c in ROW_ORDER]], name="_p")
    previous = numbered.select(
        (F.col("_p") + 1).alias("_p"), F.col("plant_id").alias("_prev_plant"),
        F.col("reading_time_taken").alias("gap_start"),
    )
    gap = (F.unix_micros("reading_time_taken") - F.unix_micros("gap_start")) / F.lit(60_000_000.0)
    return (
        numbered.join(previous, "_p")
        .where(F.col("_prev_plant") == F.col("plant_id"))
        .select("plant_id", "gap_start", F.col("reading_time_taken").alias("gap_end"), gap.alias("gap_minutes"))
        .where(F.col("gap_minutes") > F.lit(limit_seconds / 60.0))
    )
