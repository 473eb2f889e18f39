from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leafline.plans import load
from leafline.plans.transform import transform_rows
from leafline.sources.tables import read_sensor_polls, read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_outcomes_equal_a_record_by_record_load(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    got = {r.poll_id: r for r in load.load_reconciliation(spark, data_dir, str(tmp_path / "lost")).collect()}
    given = read_table(spark, data_dir, "reading").select("plant_id", "reading_time_taken").collect()
    taken = {r.reading_time_taken for r in given if r.reading_time_taken is not None}
    seen = {tuple(r) for r in given}
    want, lost = defaultdict(Counter), set()
    clean = transform_rows(spark, data_dir, columns=["poll_id", "endpoint_id", "plant_id", "reading_time_taken"]).collect()
    for poll, endpoint, plant, time in sorted(clean, key=lambda r: r[:2]):
        if time is None or time not in taken:
            outcome = "stored"
        elif plant is not None and (plant, time) in seen:
            outcome = "repeated"
        else:
            outcome = "lost"
            lost.add((poll, endpoint))
        want[poll][outcome] += 1
        if time is not None:
            taken.add(time)
            seen.add((plant, time))
    landed = {r.poll_id: r["count"] for r in read_sensor_polls(spark, data_dir).groupBy("poll_id").count().collect()}
    assert set(got) == set(landed)
    for poll, row in got.items():
        assert {k: row[k] for k in ("stored", "repeated", "lost")} == {k: want[poll][k] for k in ("stored", "repeated", "lost")}
        assert row.landed == landed[poll] == row.copies + row.stored + row.repeated + row.lost
    assert {(r.poll_id, r.endpoint_id) for r in spark.read.parquet(str(tmp_path / "lost")).collect()} == lost


def test_stored_and_unlinked_agree_with_the_loader(spark, small_dir):
    sums = load.load_reconciliation(spark, small_dir).agg(F.sum("stored"), F.sum("unlinked")).collect()[0]
    added = load.fact_reading(spark, small_dir)
    without_plant = added.where("plant_id is null").count()
    came_without = transform_rows(spark, small_dir, columns=["poll_id", "endpoint_id", "plant_id", "reading_time_taken"])
    first = came_without.where("reading_time_taken is not null").groupBy("reading_time_taken").agg(
        F.min_by(F.struct("plant_id"), F.struct("poll_id", "endpoint_id")).alias("r")).select("reading_time_taken", "r.plant_id")
    stored_times = added.select("reading_time_taken")
    no_plant = first.where("plant_id is null").join(stored_times, "reading_time_taken", "left_semi").count()
    no_plant += came_without.where("reading_time_taken is null and plant_id is null").count()
    assert sums[0] == added.count() and sums[1] == without_plant - no_plant
