"""What became of each landed record in a load: stored, repeated or lost.

Readings are keyed on their time alone, so of several plants that report the
same time only the first is stored. The others are lost, which nothing else
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.operators import normalize as N
from leafline.schemas import SINGLE_KEY_SPECS

_TIME = "reading_time_taken"


def load_outcomes(clean: DataFrame, store: dict[str, DataFrame]) -> DataFrame:
    """``outcome`` and ``unlinked`` of each clean row when all are loaded into ``store``.

    * ``stored``: the first record of its reading time, which no stored reading has, or a record without a time;
    * ``repeated``: the same plant's reading of that time is stored or came earlier;
    * ``lost``: another plant's reading, or one without a plant, held its time.

    ``unlinked`` marks stored records whose plant the store does not know by then. Times and plants are reduced to
    one row each before the records are joined to them, so a time or plant of very many records is never gathered.
    """
    place = F.struct("poll_id", "endpoint_id")
    known = store["reading"].where(F.col(_TIME).isNotNull()).select(
        "plant_id", _TIME, F.lit(True).alias("given"), F.lit(None).cast("struct<poll_id:bigint,endpoint_id:bigint>").alias("place"))
    seen = known.unionByName(clean.where(F.col(_TIME).isNotNull()).select("plant_id", _TIME, F.lit(False).alias("given"), place.alias("place")))
    by_plant = seen.groupBy("plant_id", _TIME).agg(F.max("given").alias("plant_given"), F.min("place").alias("plant_first"))
    by_time = by_plant.groupBy(_TIME).agg(F.max("plant_given").alias("time_given"), F.min("plant_first").alias("time_first"))

    plants = SINGLE_KEY_SPECS["plant"]
    new_plants = N.unseen(N.first_per_key(N.candidates(plants, clean), plants.key), plants, store)
    linkable = N.lookup_view(plants, store, new_plants).select("plant_id", F.lit(True).alias("known"), "_first_poll")

    stored = F.col(_TIME).isNull() | (~F.col("time_given") & (place == F.col("time_first")))
    repeated = F.col("plant_id").isNotNull() & (F.col("plant_given") | (place != F.col("plant_first")))
    linked = F.col("known") & (F.col("_first_poll").isNull() | (F.col("_first_poll") <= F.col("poll_id")))
    return (
        clean.select("poll_id", "endpoint_id", "plant_id", _TIME)
        .join(by_time, _TIME, "left")
        .join(by_plant, ["plant_id", _TIME], "left")
        .join(linkable, "plant_id", "left")
        .withColumn("outcome", F.when(stored, "stored").when(repeated, "repeated").otherwise("lost"))
        .withColumn("unlinked", (F.col("outcome") == "stored") & F.col("plant_id").isNotNull() & ~F.coalesce(linked, F.lit(False)))
        .select("poll_id", "endpoint_id", "plant_id", _TIME, "outcome", "unlinked")
    )


def outcomes_per_poll(outcomes: DataFrame, landed: DataFrame) -> DataFrame:
    """Per poll of ``landed`` (records with copies): how many records landed and what became of them."""

    def count(outcome: str):
        return F.count_if(F.col("outcome") == outcome).alias(outcome)

    totals = landed.groupBy("poll_id").agg(F.count(F.lit(1)).alias("landed"))
    found = outcomes.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("records"), count("stored"), count("repeated"), count("lost"), F.count_if("unlinked").alias("unlinked"))
    return totals.join(found, "poll_id").select(
        "poll_id", "landed", (F.col("landed") - F.col("records")).alias("copies"), "stored", "repeated", "lost", "unlinked")
