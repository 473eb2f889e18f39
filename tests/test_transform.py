import pytest

from leafline.plans import transform as T
from tests.oracle import assert_same_rows, duck

CASES = [
    ("flatten_readings", T.flatten_readings, T.FLATTEN_READINGS_SQL),
    ("title_case_names", T.title_case_names, T.TITLE_CASE_NAMES_SQL),
    ("clean_phones", T.clean_phones, T.CLEAN_PHONES_SQL),
    ("clean_emails", T.clean_emails, T.CLEAN_EMAILS_SQL),
    ("parse_reading_times", T.parse_reading_times, T.PARSE_READING_TIMES_SQL),
    ("flag_errors", T.flag_errors, T.FLAG_ERRORS_SQL),
    ("clean_readings", T.clean_readings, T.CLEAN_READINGS_SQL),
    ("batch_stats", T.batch_stats, T.BATCH_STATS_SQL),
    ("flag_alerts", T.flag_alerts, T.FLAG_ALERTS_SQL),
    ("transform_poll", T.transform_poll, T.TRANSFORM_POLL_SQL),
    ("clean_csv_roundtrip", T.clean_csv_roundtrip, T.CLEAN_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_clean_table_reads_back_equal_and_reruns_replace_polls(spark, small_dir, tmp_path):
    path = str(tmp_path / "clean")
    rows = T.transform_poll(spark, small_dir, clean_path=path)
    written = T.read_clean_table(spark, path).collect()
    key = lambda r: (r.poll_id, r.endpoint_id)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, written), key=str)
    polls = sorted({r.poll_id for r in rows.select("poll_id").distinct().collect()})[:3]
    again = T.transform_poll(spark, small_dir, poll_ids=polls, clean_path=path)
    assert {r.poll_id for r in again.select("poll_id").distinct().collect()} == set(polls)
    after = T.read_clean_table(spark, path).collect()
    assert sorted(map(tuple, after), key=str) == sorted(map(tuple, written), key=str)
