import pytest

from leafline.plans import dashboard as D
from tests.oracle import assert_same_rows, duck

CASES = [
    ("wide_readings", D.wide_readings, D.WIDE_READINGS_SQL),
    ("total_alerts", D.total_alerts, D.TOTAL_ALERTS_SQL),
    ("species_alert_ranking", D.species_alert_ranking, D.SPECIES_ALERT_RANKING_SQL),
    ("botanist_alert_ranking", D.botanist_alert_ranking, D.BOTANIST_ALERT_RANKING_SQL),
    ("distinct_species", D.distinct_species, D.DISTINCT_SPECIES_SQL),
    ("distinct_botanists", D.distinct_botanists, D.DISTINCT_BOTANISTS_SQL),
    ("alert_series", D.alert_series, D.ALERT_SERIES_SQL),
    ("alerts_by_time_of_day", D.alerts_by_time_of_day, D.ALERTS_BY_TIME_OF_DAY_SQL),
    ("temperature_series", D.temperature_series, D.TEMPERATURE_SERIES_SQL),
    ("moisture_series", D.moisture_series, D.MOISTURE_SERIES_SQL),
    ("alerts_by_country", D.alerts_by_country, D.ALERTS_BY_COUNTRY_SQL),
    ("dashboard_datasets", D.dashboard_datasets, D.DASHBOARD_DATASETS_SQL),
    ("dashboard_missing_plants", D.dashboard_missing_plants, D.DASHBOARD_MISSING_PLANTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_species_list_filters_and_empty_list(spark, small_dir):
    names = [r.species_name for r in D.distinct_species(spark, small_dir).collect() if r.species_name][:2]
    ranked = D.species_alert_ranking(spark, small_dir, species=names + ["No Such Plant"]).collect()
    assert sorted(r.species_name for r in ranked) == sorted(names)
    assert [r.position for r in sorted(ranked, key=lambda r: r.position)] == list(range(1, len(ranked) + 1))
    assert D.species_alert_ranking(spark, small_dir, species=[]).count() == 0
    assert D.temperature_series(spark, small_dir, species=[]).count() == 0
