"""The set-based loader against a literal poll-by-poll, row-by-row loader in plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from leafline.operators import normalize as N
from leafline.plans import load as L
from leafline.plans.transform import transform_rows
from leafline.schemas import COMPOSITE_KEY_SPECS, LOAD_ORDER, SENSOR_POLL, SINGLE_KEY_SPECS, STORE_SCHEMAS
from leafline.sources.store import ParquetStore
from leafline.sources.tables import read_table


def _blank(v):
    return None if v == "" else v


def _stored_key(spec, row, tables):
    if spec.name == "city" and "country_name" in spec.key:
        names = {c["country_id"]: c["country_name"] for c in tables["country"]}
        return (row["city_name"], names.get(row["country_id"]))
    return tuple(row[k] for k in spec.key)


def brute_force_load(clean, store, specs):
    """Insert-if-absent, one poll at a time, rows in endpoint order, tables parents first."""
    tables = {name: [dict(r) for r in rows] for name, rows in store.items()}
    added = {name: [] for name in LOAD_ORDER}
    by_poll = {}
    for r in sorted(clean, key=lambda r: (r["poll_id"], r["endpoint_id"])):
        by_poll.setdefault(r["poll_id"], []).append(r)
    index = {}

    def rebuild(name):
        spec = specs[name]
        id_col = spec.id_column or spec.key[0]
        keys = {}
        for row in tables[name]:
            k = _stored_key(spec, row, tables)
            if None not in k:
                keys[k] = min(keys.get(k, row[id_col]), row[id_col])
        index[name] = keys

    for name in LOAD_ORDER:
        rebuild(name)
    top = {
        name: max((t[specs[name].id_column] for t in tables[name]), default=0)
        for name in LOAD_ORDER if specs[name].id_column
    }
    for poll in sorted(by_poll):
        for name in LOAD_ORDER:
            spec = specs[name]
            schema = STORE_SCHEMAS[name]
            for r in by_poll[poll]:
                cand = {c: _blank(v) if isinstance(v, str) else v for c, v in r.items()}
                if not spec.keep_incomplete and any(cand[c] is None for c in spec.required):
                    continue
                key = tuple(cand[k] for k in spec.key)
                if None not in key and key in index[name]:
                    continue
                row = {f.name: cand.get(f.name) for f in schema.fields}
                for link in spec.parents:
                    pk = tuple(cand[c] for c in link.child_keys)
                    row[link.id_column] = None if None in pk else index[link.table].get(pk)
                if spec.id_column:
                    top[name] += 1
                    row[spec.id_column] = top[name]
                tables[name].append(row)
                added[name].append(row)
                if None not in key:
                    id_col = spec.id_column or spec.key[0]
                    index[name][key] = row[id_col]
            if name == "country":
                rebuild("city")
    return added


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _rows(rows, name):
    cols = STORE_SCHEMAS[name].fieldNames()
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=str)


def _collect(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("specs_name", ["single", "composite"])
def test_set_based_load_equals_poll_by_poll(spark, request, tmp_path, which, specs_name):
    specs = SINGLE_KEY_SPECS if specs_name == "single" else COMPOSITE_KEY_SPECS
    data_dir = request.getfixturevalue(which)
    clean_df = transform_rows(spark, data_dir)
    store = ParquetStore(spark, str(tmp_path / "store"), seed_dir=data_dir)
    seed = {name: _collect(read_table(spark, data_dir, name)) for name in LOAD_ORDER}
    want = brute_force_load(_collect(clean_df), seed, specs)
    got = L.load_polls(spark, clean_df, store, specs=specs)
    for name in LOAD_ORDER:
        assert _rows(_collect(got[name]), name) == _rows(want[name], name), name


def test_reload_adds_only_null_time_readings(spark, small_dir, tmp_path):
    clean_df = transform_rows(spark, small_dir)
    store = ParquetStore(spark, str(tmp_path / "store"), seed_dir=small_dir)
    L.load_polls(spark, clean_df, store)
    # A second store over the first one's result, loading the same polls again.
    again = ParquetStore(spark, str(tmp_path / "store2"), seed_dir=None)
    merged = {name: store.table(name) for name in LOAD_ORDER}
    for name, df in merged.items():
        df.write.parquet(str(tmp_path / "seed2" / f"{name}.parquet"))
    again = ParquetStore(spark, str(tmp_path / "store2"), seed_dir=str(tmp_path / "seed2"))
    added = L.load_polls(spark, clean_df, again)
    nulls = clean_df.where(F.col("reading_time_taken").isNull()).count()
    for name in LOAD_ORDER:
        expected = nulls if name == "reading" else 0
        assert added[name].count() == expected, name


def test_committed_polls_are_skipped_and_uncommitted_runs_ignored(spark, small_dir, tmp_path):
    whole = L.load_store(spark, small_dir, store_root=str(tmp_path / "a"))
    replay = L.replay_landed_polls(spark, small_dir, store_root=str(tmp_path / "b"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, replay.collect()))
    a = ParquetStore(spark, str(tmp_path / "a"), seed_dir=small_dir)
    b = ParquetStore(spark, str(tmp_path / "b"), seed_dir=small_dir)
    for name in LOAD_ORDER:
        assert _rows(_collect(a.table(name)), name) == _rows(_collect(b.table(name)), name), name


def test_ids_do_not_depend_on_partitioning(spark, small_dir, tmp_path):
    clean_df = transform_rows(spark, small_dir)
    one = L.load_polls(spark, clean_df.repartition(1), ParquetStore(spark, str(tmp_path / "x"), seed_dir=small_dir))
    many = L.load_polls(spark, clean_df.repartition(17), ParquetStore(spark, str(tmp_path / "y"), seed_dir=small_dir))
    for name in LOAD_ORDER:
        assert _rows(_collect(one[name]), name) == _rows(_collect(many[name]), name), name


def test_unseen_and_first_row(spark, small_dir):
    spec = SINGLE_KEY_SPECS["reading"]
    clean_df = transform_rows(spark, small_dir).select("poll_id", "endpoint_id", "reading_time_taken")
    stored = {"reading": read_table(spark, small_dir, "reading")}
    firsts = N.first_per_key(clean_df, spec.key).collect()
    rows = clean_df.collect()
    null_rows = [r for r in rows if r.reading_time_taken is None]
    assert sum(r.reading_time_taken is None for r in firsts) == len(null_rows)
    best = {}
    for r in rows:
        if r.reading_time_taken is not None:
            k = r.reading_time_taken
            best[k] = min(best.get(k, (r.poll_id, r.endpoint_id)), (r.poll_id, r.endpoint_id))
    assert {(r.poll_id, r.endpoint_id) for r in firsts if r.reading_time_taken is not None} == set(best.values())
    unseen = N.unseen(clean_df, spec, stored).count()
    times = {r.reading_time_taken for r in stored["reading"].select("reading_time_taken").collect()}
    assert unseen == sum(1 for r in rows if r.reading_time_taken is None or r.reading_time_taken not in times)


KEY_CASES = [
    ("first_row_per_key", L.first_row_per_key, L.FIRST_ROW_PER_KEY_SQL),
    ("unseen_keys", L.unseen_keys, L.UNSEEN_KEYS_SQL),
    ("resolve_foreign_keys", L.resolve_foreign_keys, L.RESOLVE_FOREIGN_KEYS_SQL),
    ("assign_surrogate_keys", L.assign_surrogate_keys, L.ASSIGN_SURROGATE_KEYS_SQL),
    ("dim_country", L.dim_country, L.DIM_COUNTRY_SQL),
    ("dim_botanist", L.dim_botanist, L.DIM_BOTANIST_SQL),
    ("dim_license", L.dim_license, L.DIM_LICENSE_SQL),
]


@pytest.mark.parametrize("name,job,sql", KEY_CASES, ids=[c[0] for c in KEY_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_key_operators_match_equivalent_sql(spark, request, which, name, job, sql):
    from tests.oracle import assert_same_rows, duck

    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_constraint_violations_against_brute_force(spark, odd_dir):
    from leafline.operators.constraints import FOREIGN_KEYS, UNIQUE_COLUMNS

    got = {(r.table_name, r.column_name, r.rule, r.value): r.row_count
           for r in L.constraint_violations(spark, odd_dir).collect()}
    tables = {name: _collect(read_table(spark, odd_dir, name)) for name in LOAD_ORDER}
    want = {}
    for name, rows in tables.items():
        id_col = STORE_SCHEMAS[name].fieldNames()[0]
        for col in dict.fromkeys([id_col, *UNIQUE_COLUMNS.get(name, [])]):
            counts = {}
            for r in rows:
                if r[col] is not None:
                    counts[r[col]] = counts.get(r[col], 0) + 1
            want.update({(name, col, "unique", str(v)): n for v, n in counts.items() if n > 1})
        for f in STORE_SCHEMAS[name].fields:
            if f.dataType.simpleString() == "string":
                counts = {}
                for r in rows:
                    if r[f.name] is not None and len(r[f.name]) > 255:
                        counts[r[f.name]] = counts.get(r[f.name], 0) + 1
                want.update({(name, f.name, "length", v): n for v, n in counts.items()})
    for (name, col), (parent, pid) in FOREIGN_KEYS.items():
        ids = {r[pid] for r in tables[parent]}
        counts = {}
        for r in tables[name]:
            if r[col] is not None and r[col] not in ids:
                counts[r[col]] = counts.get(r[col], 0) + 1
        want.update({(name, col, "foreign_key", str(v)): n for v, n in counts.items()})
    assert got == want
    assert any(k[2] == "length" for k in got)


def test_two_loads_equal_one_combined_load(spark, odd_dir, tmp_path):
    clean_df = transform_rows(spark, odd_dir)
    lo, hi = clean_df.agg(F.min("poll_id"), F.max("poll_id")).collect()[0]
    middle = (lo + hi) // 2
    once = ParquetStore(spark, str(tmp_path / "once"), seed_dir=odd_dir)
    L.load_polls(spark, clean_df, once)
    twice = ParquetStore(spark, str(tmp_path / "twice"), seed_dir=odd_dir)
    L.load_polls(spark, clean_df.where(F.col("poll_id") <= middle), twice)
    L.load_polls(spark, clean_df.where(F.col("poll_id") > middle), twice)
    for name in LOAD_ORDER:
        assert _rows(_collect(once.table(name)), name) == _rows(_collect(twice.table(name)), name), name


def test_a_load_keeps_each_record_once_with_only_the_columns_of_its_tables(spark, tmp_path):
    records = [(poll, endpoint, {"country": "Peru", "city": "lima"}) for poll in (1, 2) for endpoint in (1, 2, 2)]
    landed = spark.createDataFrame(records, "poll_id long, endpoint_id long, origin_location struct<country: string, city: string>")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SENSOR_POLL.fields if f.name not in landed.columns]
    landed.select("*", *missing).write.parquet(str(tmp_path / "sensor_polls.parquet"))
    rows = L._clean_table(spark, str(tmp_path), ("country", "city"))
    assert sorted(map(tuple, rows.collect())) == [(p, e, "Peru", "Lima") for p in (1, 2) for e in (1, 2)]


def test_of_plants_described_alike_only_the_first_poll_is_compared(spark):
    rows = spark.createDataFrame([(3, 1, "Peru"), (2, 1, "Peru"), (2, 0, "Peru"), (1, 5, "Chile"), (4, 0, None)],
                                 "poll_id long, endpoint_id long, country_name string")
    left = N.first_polls(rows)
    assert sorted(map(tuple, left.collect()), key=str) == [(1, 5, "Chile"), (2, 0, "Peru"), (2, 1, "Peru"), (4, 0, None)]
    firsts = N.first_per_key(left.where("country_name is not null"), ("country_name",))
    assert sorted(map(tuple, firsts.select("country_name", "poll_id", "endpoint_id").collect())) == [("Chile", 1, 5), ("Peru", 2, 0)]


def test_steps_before_the_readings_look_at_each_plant_once(spark, tmp_path, monkeypatch):
    seen, new_table_rows = [], N.new_table_rows

    def counted(spec, clean, *rest):
        seen.append(clean.count())
        return new_table_rows(spec, clean, *rest)

    monkeypatch.setattr(N, "new_table_rows", counted)
    clean = spark.range(200).select((F.col("id") / 2).cast("long").alias("poll_id"), (F.col("id") % 2).alias("endpoint_id"), F.lit("Peru").alias("country_name"))
    added = L.load_polls(spark, clean, ParquetStore(spark, str(tmp_path / "store")), tables=("country",))
    assert seen == [2] and [tuple(r) for r in added["country"].collect()] == [(1, "Peru")]
