"""Load jobs: clean rows into the normalised store, parents first, only unseen keys.

``load_polls`` is the loader. It takes clean rows of any number of polls
and a ``ParquetStore``, skips polls the store has already committed,
computes each table's new rows in load order (see
``leafline.operators.normalize``), stages them, and commits the run once
all nine tables are written. The jobs below run it against a store seeded
with the tables of ``data_dir`` and rooted in a fresh folder below the
checkpoint root (or ``store_root``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.operators import normalize as N
from leafline.operators.alerts import flag_alerts
from leafline.operators.cleaning import clean_flat, distinct_wide_records, flatten_records
from leafline.operators.constraints import constraint_violations as check_constraints
from leafline.operators.descriptions import DESCRIBING, described, without_descriptions
from leafline.operators.identities import merge_identities
from leafline.operators.positions import with_dense_position
from leafline.operators.reconciliation import load_outcomes, outcomes_per_poll
from leafline.plans.extract import extract_polls
from leafline.plans.transform import (
    TRANSFORM_POLL_SQL, clean_rows, landed_polls, read_clean_table, transform_rows, write_clean_table,
)
from leafline.schemas import (
    CLEAN_ROW, COMPOSITE_KEY_SPECS, LOAD_ORDER, SINGLE_KEY_SPECS, STORE_SCHEMAS, ParentLink, TableSpec,
)
from leafline.session import checkpoint_root, scratch_dir, stored, use_utc
from leafline.sources.store import ParquetStore
from leafline.sources.tables import read_sensor_polls, read_table


def load_polls(
    spark: SparkSession,
    clean: DataFrame,
    store: ParquetStore,
    specs: dict[str, TableSpec] = SINGLE_KEY_SPECS,
    tables: Sequence[str] = LOAD_ORDER,
    commit: bool = True,
    once: str | None = None,
    kept: bool = False,
) -> dict[str, DataFrame]:
    """Append the new rows of ``clean`` to ``tables`` (a prefix of the load order) and commit.

    Returns each table's appended rows of this run, read back from the
    store. Polls already committed are skipped, so a restarted load picks
    up where the last commit ended. With ``commit=False`` the rows are
    staged but stay invisible, as after a failure before the commit.

    ``once`` names a load of records that came after their polls were
    committed. They are loaded all the same, unless a load of that name is
    committed already; then nothing is done and no tables are returned.

    The rows are kept once as a compressed table, of which each table's step
    reads only its own columns. With ``kept``, ``clean`` is such a table already.
    """
    checkpoint_root(spark)
    runs = store.committed_runs()
    if once is not None and store.has_load(once):
        return {}
    if once is None and runs:
        clean = clean.join(store.loaded_polls(), "poll_id", "left_anti")
    pending = clean if kept else stored(clean, "pending")
    current = store.tables(runs)
    tops = store.max_ids(runs)
    run_id = store.new_run_id()
    # All tables but the readings are made of what few rows say: the first of each plant's description.
    describing = dict.fromkeys(c for name in tables if name != "reading" for c in N.columns_used(specs[name]))
    first = stored(N.first_polls(pending.select(*describing)), "first-polls")
    views: dict[str, DataFrame] = {}
    added: dict[str, DataFrame] = {}
    new_tops: dict[str, int] = {}
    for name in tables:
        spec = specs[name]
        known = current
        if "reading_time_taken" in spec.key:
            # Only stored readings in the batch's time range can share its keys.
            t_us = F.unix_micros("reading_time_taken")
            first, last = pending.agg(F.min(t_us), F.max(t_us)).collect()[0]
            if first is not None:
                known = {**current, name: store.readings_between(first, last, runs)}
        top = tops.get(name, 0) if spec.id_column else 0
        rows = N.new_table_rows(spec, pending if name == "reading" else first, known, views, top)
        if name != "reading":
            # Dimension-sized: cut the lineage so children look up a fixed set of new rows.
            rows = stored(rows, f"new_{name}")
            views[name] = N.lookup_view(spec, current, rows)
            if rows.isEmpty():
                added[name] = rows.select(*STORE_SCHEMAS[name].fieldNames())
                continue
        added[name] = store.stage(run_id, name, rows)
        if spec.id_column:
            new_tops[name] = top + added[name].count()
    if commit:
        store.commit(run_id, pending.select("poll_id").distinct(), new_tops, once)
    return added


def rows_added(spark: SparkSession, added: dict[str, DataFrame]) -> DataFrame:
    """One row per store table with the number of rows a load appended."""
    counts = [(name, added[name].count() if name in added else 0) for name in LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, rows_added bigint")


def _clean_table(spark: SparkSession, data_dir: str, tables: Sequence[str] = LOAD_ORDER,
                 specs: dict[str, TableSpec] = SINGLE_KEY_SPECS) -> DataFrame:
    """Clean every poll once and keep the rows for all load steps, with the columns that ``tables`` are made of.

    The rows are one compressed table in the shared folder, without per-poll
    folders, and the distinct descriptions of plants another. Descriptions and
    alert flags are added when the rows are read, so texts are never shuffled.
    """
    used = {c for name in tables for c in N.columns_used(specs[name])}
    columns = [c for c in CLEAN_ROW.fieldNames() if c in used and c != "reading_alert"]
    rows, descriptions = without_descriptions(
        flatten_records(landed_polls(spark, data_dir)).select(*columns), [c for c in columns if c in DESCRIBING])
    rows = stored(clean_flat(distinct_wide_records(rows)), "clean")
    rows = described(flag_alerts(rows) if "reading_alert" in used else rows, clean_flat(descriptions))
    return rows.select(*[c for c in CLEAN_ROW.fieldNames() if c in used])


def _store(spark: SparkSession, data_dir: str, store_root: str | None) -> ParquetStore:
    use_utc(spark)
    return ParquetStore(spark, store_root or scratch_dir(spark, "store"), seed_dir=data_dir)


def _load_upto(spark: SparkSession, data_dir: str, table: str, store_root: str | None = None) -> DataFrame:
    tables = LOAD_ORDER[: LOAD_ORDER.index(table) + 1]
    added = load_polls(spark, _clean_table(spark, data_dir, tables), _store(spark, data_dir, store_root), tables=tables, kept=True)
    return added[table]


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries a load of every poll appends."""
    return _load_upto(spark, data_dir, "country")


def dim_botanist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Botanists a load of every poll appends."""
    return _load_upto(spark, data_dir, "botanist")


def dim_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image licences a load of every poll appends."""
    return _load_upto(spark, data_dir, "license")


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities a load of every poll appends."""
    return _load_upto(spark, data_dir, "city")


def dim_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant origins a load of every poll appends."""
    return _load_upto(spark, data_dir, "origin")


def dim_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species images a load of every poll appends."""
    return _load_upto(spark, data_dir, "image")


def dim_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species a load of every poll appends."""
    return _load_upto(spark, data_dir, "species")


def dim_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants a load of every poll appends."""
    return _load_upto(spark, data_dir, "plant")


def fact_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a load of every poll appends."""
    return _load_upto(spark, data_dir, "reading")


def load_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The load job: every poll's clean rows into the nine tables; rows added per table."""
    added = load_polls(spark, _clean_table(spark, data_dir), _store(spark, data_dir, store_root), kept=True)
    return rows_added(spark, added)


def load_reconciliation(spark: SparkSession, data_dir: str, lost_path: str | None = None) -> DataFrame:
    """Account for every landed record after a load of all polls; the lost ones are written to a table of their own.

    That table holds ``poll_id``, ``endpoint_id``, ``plant_id`` and the reading time, at ``lost_path`` or below the checkpoint folder.
    """
    checkpoint_root(spark)
    store = _store(spark, data_dir, None)
    needed = ("poll_id", "endpoint_id", "plant_id", "reading_time_taken", "species_name", "origin_longitude")
    outcomes = load_outcomes(transform_rows(spark, data_dir, columns=needed), store.tables(store.committed_runs())).checkpoint(eager=True)
    outcomes.where("outcome = 'lost'").drop("outcome", "unlinked").write.mode("overwrite").parquet(lost_path or scratch_dir(spark, "lost_records"))
    return outcomes_per_poll(outcomes, read_sensor_polls(spark, data_dir))


def merge_botanist_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Botanists recorded under several emails or phones, so that each person's readings count together."""
    use_utc(spark)
    checkpoint_root(spark)
    rows = transform_rows(spark, data_dir, columns=("poll_id", "endpoint_id", "botanist_email", "botanist_phone"))
    return merge_identities(read_table(spark, data_dir, "botanist"), rows)


def load_store_composite_keys(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The load job with composite natural keys for readings, cities and origins."""
    added = load_polls(spark, _clean_table(spark, data_dir), _store(spark, data_dir, store_root),
                       specs=COMPOSITE_KEY_SPECS, kept=True)
    return rows_added(spark, added)


def store_growth(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Rows every committed run added, per table."""
    counts = [(name, store.appended(name).count()) for name in LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, rows_added bigint")


def replay_landed_polls(spark: SparkSession, data_dir: str, stop_after_poll: int | None = None,
                        store_root: str | None = None) -> DataFrame:
    """Resume a load that stopped part way; the store ends as after one uninterrupted load.

    The polls up to ``stop_after_poll`` (default: the middle poll) are
    loaded and committed; the next attempt at the remaining polls stops
    after staging its rows but before its commit, as a crash would. The
    restart then loads every poll: committed polls are skipped and the
    interrupted run's files are never read. Returns the rows added per
    table from the seed to the final state.
    """
    clean = _clean_table(spark, data_dir)
    store = _store(spark, data_dir, store_root)
    if stop_after_poll is None:
        bounds = clean.agg(F.min("poll_id"), F.max("poll_id")).collect()[0]
        stop_after_poll = (int(bounds[0]) + int(bounds[1])) // 2 if bounds[0] is not None else 0
    load_polls(spark, clean.where(F.col("poll_id") <= stop_after_poll), store, kept=True)
    load_polls(spark, clean.where(F.col("poll_id") > stop_after_poll), store, commit=False, kept=True)
    load_polls(spark, clean, store, kept=True)
    return store_growth(spark, store)


def ingest_polls(spark: SparkSession, responses: DataFrame, store: ParquetStore, landing_path: str,
                 clean_path: str) -> DataFrame:
    """Extract, transform and load the polls in ``responses``, each stage finishing before the next.

    The raw batches are landed, the clean rows written as a table, and then
    the store loaded; an exception in any stage stops the chain before the
    store changes.
    """
    records = extract_polls(spark, responses, landing_path)
    write_clean_table(clean_rows(records), clean_path)
    added = load_polls(spark, read_clean_table(spark, clean_path), store)
    return rows_added(spark, added)


def ingest_batch(spark: SparkSession, data_dir: str, poll_ids: Sequence[int] | None = None,
                 store_root: str | None = None) -> DataFrame:
    """The scheduled ingest run over ``poll_responses``: extract, transform, load."""
    use_utc(spark)
    responses = read_table(spark, data_dir, "poll_responses")
    if poll_ids is not None:
        responses = responses.where(F.col("poll_id").isin(list(poll_ids)))
    store = _store(spark, data_dir, store_root)
    return ingest_polls(spark, responses, store, scratch_dir(spark, "landing"), scratch_dir(spark, "clean"))



def _clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The record key and ``columns`` of every clean row."""
    return transform_rows(spark, data_dir, columns=("poll_id", "endpoint_id", *columns))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the clean rows sharing a reading time, the first by poll and endpoint; null times all kept."""
    rows = _clean(spark, data_dir, "reading_time_taken")
    return N.first_per_key(rows, ("reading_time_taken",)).select("poll_id", "endpoint_id", "reading_time_taken")


def unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose reading time is not stored yet (null times always count)."""
    rows = _clean(spark, data_dir, "reading_time_taken")
    store = {"reading": read_table(spark, data_dir, "reading")}
    return N.unseen(rows, SINGLE_KEY_SPECS["reading"], store)


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ids of each clean row's species, origin, city and botanist, by natural key."""
    rows = _clean(spark, data_dir, "species_name", "origin_longitude", "city_name", "botanist_email")
    store = {name: read_table(spark, data_dir, name) for name in ("species", "origin", "city", "botanist")}
    for table, id_col, key in (("species", "species_id", "species_name"),
                               ("origin", "origin_id", "origin_longitude"),
                               ("city", "city_id", "city_name"),
                               ("botanist", "botanist_id", "botanist_email")):
        view = N.lookup_view(SINGLE_KEY_SPECS[table], store, None)
        rows = N.resolve_parent(rows, ParentLink(table, id_col, (key,), (key,)), view, gate_by_poll=False)
    return rows.select("poll_id", "endpoint_id", "species_id", "origin_id", "city_id", "botanist_id")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense id per clean row in (poll, endpoint) order, continuing after the largest stored reading id."""
    rows = _clean(spark, data_dir)
    top = N.max_id(read_table(spark, data_dir, "reading"), "reading_id")
    return with_dense_position(rows, [F.col("poll_id"), F.col("endpoint_id")], name="row_id", offset=top)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the store's declared unique, foreign-key and length rules."""
    use_utc(spark)
    return check_constraints({name: read_table(spark, data_dir, name) for name in STORE_SCHEMAS})


# --- Equivalent SQL ------------------------------------------------------

FIRST_ROW_PER_KEY_SQL = f"""
SELECT poll_id, endpoint_id, reading_time_taken FROM ({TRANSFORM_POLL_SQL})
WHERE reading_time_taken IS NULL
UNION ALL
SELECT poll_id, endpoint_id, reading_time_taken FROM ({TRANSFORM_POLL_SQL})
WHERE reading_time_taken IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reading_time_taken ORDER BY poll_id, endpoint_id) = 1
"""

UNSEEN_KEYS_SQL = f"""
SELECT poll_id, endpoint_id, reading_time_taken FROM ({TRANSFORM_POLL_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM reading r WHERE r.reading_time_taken = c.reading_time_taken)
"""

RESOLVE_FOREIGN_KEYS_SQL = f"""
SELECT c.poll_id, c.endpoint_id,
  (SELECT min(species_id) FROM species s WHERE s.species_name = c.species_name) AS species_id,
  (SELECT min(origin_id) FROM origin o WHERE o.origin_longitude = c.origin_longitude) AS origin_id,
  (SELECT min(city_id) FROM city ci WHERE ci.city_name = c.city_name) AS city_id,
  (SELECT min(botanist_id) FROM botanist b WHERE b.botanist_email = c.botanist_email) AS botanist_id
FROM ({TRANSFORM_POLL_SQL}) c
"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
SELECT poll_id, endpoint_id,
  (SELECT coalesce(max(reading_id), 0) FROM reading) + row_number() OVER (ORDER BY poll_id, endpoint_id) AS row_id
FROM ({TRANSFORM_POLL_SQL})
"""


def _dim_sql(table: str, id_col: str, columns: list[str], key: str, required: list[str]) -> str:
    """New rows of a parentless dimension: first complete candidate per key, unseen keys, ascending ids."""
    blanks = ", ".join(f"nullif({c}, '') AS {c}" if c not in ("license_number",) else c
                       for c in dict.fromkeys([*columns, *required]))
    complete = " AND ".join(f"{c} IS NOT NULL" for c in required)
    return f"""
WITH cand AS (
  SELECT poll_id, endpoint_id, {blanks} FROM ({TRANSFORM_POLL_SQL})
), firsts AS (
  SELECT * FROM cand WHERE {complete}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY poll_id, endpoint_id) = 1
), fresh AS (
  SELECT * FROM firsts WHERE {key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)
)
SELECT (SELECT coalesce(max({id_col}), 0) FROM {table}) + row_number() OVER (ORDER BY poll_id, endpoint_id)
  AS {id_col}, {", ".join(f"CAST({c} AS BIGINT) AS {c}" if c == "license_number" else c for c in columns)}
FROM fresh
"""


DIM_COUNTRY_SQL = _dim_sql("country", "country_id", ["country_name"], "country_name", ["country_name"])
DIM_BOTANIST_SQL = _dim_sql("botanist", "botanist_id", ["botanist_name", "botanist_email", "botanist_phone"],
                            "botanist_email", ["botanist_name", "botanist_email", "botanist_phone"])
DIM_LICENSE_SQL = _dim_sql("license", "license_id", ["license_number", "license_name", "license_url"],
                           "license_number", ["license_number", "license_name", "license_url"])
