"""Records with long texts, made up for the tests: copies are dropped and polls gathered without shuffling the texts."""

from pyspark.sql import functions as F

from leafline.operators.cleaning import distinct_wide_records
from leafline.operators.descriptions import described, gathered, without_descriptions
from leafline.plans.transform import flatten_readings
from leafline.schemas import SENSOR_POLL


def _records(spark, n: int):
    rows = spark.range(0, n, 1, 1).select(
        (F.col("id") / 10).cast("long").alias("poll_id"), (F.col("id") % 10).alias("endpoint_id"),
        F.expr("if(id % 3 = 0, null, array('a', null))").alias("scientific_name"), F.expr("if(id % 2 = 0, 'fern', null)").alias("name"),
        F.expr("if(id % 5 = 0, null, named_struct('name', if(id % 2 = 0, null, 'Kit'), 'email', if(id % 2 = 0, 'Kit', null), 'phone', '0'))").alias("botanist"),
    )
    missing = {f.name: F.lit(None).cast(f.dataType) for f in SENSOR_POLL if f.name not in rows.columns}
    return rows.withColumns(missing).select(*[F.col(f.name).cast(f.dataType) for f in SENSOR_POLL])


def _sorted(rows) -> list[str]:
    return sorted(map(repr, rows.collect()))


def test_records_landed_once_are_not_moved(spark, tmp_path):
    records = _records(spark, 500)
    records.union(records.where("poll_id = 7")).coalesce(1).write.parquet(str(tmp_path / "sensor_polls.parquet"))
    found = [(r.poll_id, r.endpoint_id) for r in flatten_readings(spark, str(tmp_path)).collect()]
    once = [key for key in found if key[0] != 7]
    assert once == sorted(once) and len(once) == 490
    assert len(found) == len(set(found)) == 500


def test_copies_are_dropped_also_with_null_keys(spark):
    records = _records(spark, 60).withColumn("poll_id", F.expr("nullif(poll_id, 2)"))
    landed = records.union(records.where("endpoint_id < 4")).repartition(5)
    assert _sorted(distinct_wide_records(landed)) == _sorted(landed.distinct())


def test_copied_records_are_moved_without_their_texts(spark):
    records = _records(spark, 60)
    plan = distinct_wide_records(records.union(records).repartition(3))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("botanist" in line or "images" in line for line in moved)


def test_described_rows_are_unchanged_and_not_moved(spark):
    records = _records(spark, 60)
    rows, texts = without_descriptions(records, ["name", "scientific_name", "botanist"])
    assert described(rows, texts).select(*records.columns).collect() == records.collect()


def test_gathered_rows_are_unchanged_and_together(spark):
    records = _records(spark, 300).repartition(4)
    found = gathered(records, "poll_id")
    assert found.schema == records.schema and _sorted(found) == _sorted(records)
    assert found.select("poll_id", F.spark_partition_id()).distinct().count() == 30


def test_descriptions_that_differ_in_the_place_of_a_null_stay_apart(spark):
    names = ["name", "scientific_name", "origin_location", "botanist", "images"]
    records = _records(spark, 300)
    moved, descriptions = without_descriptions(records, names)
    assert not set(names) & set(moved.columns)
    assert descriptions.count() == descriptions.select("description_digest").distinct().count() == records.select(*names).distinct().count()
