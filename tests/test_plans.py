"""Physical plans: filters reach the scans, columns are pruned, no Python runs on fact rows."""

from leafline.plans import dashboard, load, poll_reports, store_reports, transform
from leafline.sources.store import ParquetStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_readings_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(store_reports.recent_readings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(reading_time_taken), GreaterThanOrEqual(reading_time_taken" in plan


def test_summary_reads_only_needed_columns(spark, small_dir):
    plan = _plan(store_reports.plant_summary(spark, small_dir))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "reading_last_watered" not in schema and "botanist_id" not in schema
    assert "reading_temperature" in schema


def _read_schemas(df) -> list[str]:
    return [line[line.index("ReadSchema: "):] for line in _plan(df).splitlines() if "ReadSchema: " in line]


def test_error_flags_read_three_columns(spark, small_dir):
    assert _read_schemas(transform.flag_errors(spark, small_dir)) == [
        "ReadSchema: struct<poll_id:bigint,endpoint_id:bigint,error:string>"]


def test_alert_statistics_need_no_second_wide_read(spark, small_dir):
    schemas = _read_schemas(poll_reports.resample_readings(spark, small_dir))
    assert len(schemas) == 2
    assert not any("images" in s or "botanist" in s or "last_watered" in s for s in schemas)
    assert "ReadSchema: struct<poll_id:bigint,endpoint_id:bigint,soil_moisture:double,temperature:double>" in schemas


def test_no_python_on_fact_rows(spark, small_dir):
    for df in (transform.transform_rows(spark, small_dir), dashboard.wide_readings(spark, small_dir),
               poll_reports.errors_over_time(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_store_time_range_prunes_appended_days(spark, small_dir, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"), seed_dir=small_dir)
    load.load_polls(spark, transform.transform_rows(spark, small_dir), store)
    runs = store.committed_runs()
    first = 1772409600000000  # 2026-03-02 00:00:00 UTC in microseconds
    df = store.readings_between(first, first + 86400 * 1_000_000 - 1, runs)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert any("reading_date" in line and ">= 2026-03-02" in line for line in partition_filters)
    assert "GreaterThanOrEqual(reading_time_taken" in plan
    rows = df.collect()
    assert rows and all(r.reading_time_taken.date().isoformat() == "2026-03-02" for r in rows)
