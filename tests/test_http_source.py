from leafline.sources.http import PlantEndpointSource, fetch


def test_fetch_file_urls(tmp_path):
    (tmp_path / "3").write_text('{"plant_id": 3}', encoding="utf-8")
    assert fetch(f"file://{tmp_path}/3", 5) == (200, '{"plant_id": 3}')
    assert fetch(f"file://{tmp_path}/4", 5) == (404, None)


def test_scan_covers_every_id_once(spark, tmp_path):
    # Made-up endpoint bodies for the test; ids 2 and 5 have none.
    for i in (1, 3, 4, 6, 7):
        (tmp_path / str(i)).write_text(f'{{"plant_id": {i}}}', encoding="utf-8")
    spark.dataSource.register(PlantEndpointSource)
    rows = (
        spark.read.format("plant_endpoints")
        .option("url_template", f"file://{tmp_path}/{{id}}")
        .option("max_id", 7).option("partitions", 3).load().collect()
    )
    got = {r.endpoint_id: (r.status_code, r.body) for r in rows}
    assert sorted(got) == list(range(1, 8))
    assert got[2] == (404, None) and got[5] == (404, None)
    assert got[6] == (200, '{"plant_id": 6}')
