"""Incremental normalisation of clean rows into the store, as set operations.

Loading polls one at a time, each table insert-if-absent on its natural
key, is equivalent to one set-based pass over all the polls:

* a key's row is its **first complete candidate** in (poll, endpoint)
  order, found with a ``min_by`` partial aggregate per key, so even a key
  shared by a third of all rows is reduced map-side before the shuffle;
* it is new when no stored row has the key (a left anti-join with plain
  equality, so a null key never matches and rows with a null key are
  always new and never collapsed);
* a foreign key is looked up among the stored parents and the parents
  new in this load whose first poll is not after the child's poll, which
  is exactly what a poll-by-poll load could see. Per parent key there is
  either stored rows (the smallest id wins) or one new row, so the lookup
  never multiplies rows;
* new surrogate ids continue from the largest stored id in the order of
  each row's first candidate, numbered with distributed positions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.operators.positions import with_dense_position
from leafline.schemas import CLEAN_ROW, STORE_SCHEMAS, ParentLink, TableSpec

ORDER = ("poll_id", "endpoint_id")
_STRING_COLUMNS = {f.name for f in CLEAN_ROW.fields if isinstance(f.dataType, T.StringType)}


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols], F.lit(False))


def stored_keys(spec: TableSpec, store: dict[str, DataFrame]) -> DataFrame:
    """The stored natural keys of ``spec``'s table with their ids (column ``_id``)."""
    if spec.stored_keys is not None:
        return spec.stored_keys(store)
    id_col = spec.id_column or spec.key[0]
    return store[spec.name].select(*spec.key, F.col(id_col).alias("_id"))


def lookup_view(spec: TableSpec, store: dict[str, DataFrame], new_rows: DataFrame | None) -> DataFrame:
    """Keys -> id for children: stored rows (smallest id, always visible) and new rows (with first poll)."""
    stored = (
        stored_keys(spec, store)
        .where(~_any_null(spec.key))
        .groupBy(*spec.key)
        .agg(F.min("_id").alias("_id"))
        .withColumn("_first_poll", F.lit(None).cast("long"))
    )
    if new_rows is None:
        return stored
    id_col = spec.id_column or spec.key[0]
    fresh = new_rows.where(~_any_null(spec.key)).select(
        *spec.key, F.col(id_col).alias("_id"), F.col("poll_id").alias("_first_poll")
    )
    return stored.unionByName(fresh)


def resolve_parent(rows: DataFrame, link: ParentLink, view: DataFrame, gate_by_poll: bool = True) -> DataFrame:
    """Set ``link.id_column`` from the parent's key view; no visible match gives null."""
    renamed = view.select(
        *[F.col(pk).alias(f"_pk{i}") for i, pk in enumerate(link.parent_keys)],
        F.col("_id").alias("_pid"), F.col("_first_poll").alias("_pfirst"),
    )
    cond = _all([rows[ck] == renamed[f"_pk{i}"] for i, ck in enumerate(link.child_keys)])
    if gate_by_poll:
        cond = cond & (renamed["_pfirst"].isNull() | (renamed["_pfirst"] <= rows["poll_id"]))
    joined = rows.join(renamed, cond, "left")
    drop = [f"_pk{i}" for i in range(len(link.parent_keys))] + ["_pid", "_pfirst"]
    return joined.withColumn(link.id_column, F.col("_pid")).drop(*drop)


def columns_used(spec: TableSpec) -> list[str]:
    """The columns of clean rows that the rows of ``spec``'s table are made of."""
    return list(dict.fromkeys(
        [*ORDER, *spec.columns, *spec.key, *spec.required, *[c for p in spec.parents for c in p.child_keys]]
    ))


def candidates(spec: TableSpec, clean: DataFrame) -> DataFrame:
    """Clean rows reduced to the table's columns, blanks as nulls, incomplete rows dropped."""
    needed = [c for c in columns_used(spec) if c not in ORDER]
    cols = [F.nullif(F.col(c), F.lit("")).alias(c) if c in _STRING_COLUMNS else F.col(c) for c in needed]
    rows = clean.select(*ORDER, *cols)
    if spec.required and not spec.keep_incomplete:
        rows = rows.where(~_any_null(spec.required))
    return rows


def first_polls(rows: DataFrame) -> DataFrame:
    """Of the rows that differ only in their poll, the first.

    No other of them can be the first for any key. Plants are described alike in
    poll after poll, so this leaves few rows, and it needs no sort.
    """
    others = [c for c in rows.columns if c != "poll_id"]
    return rows.groupBy(*others).agg(F.min("poll_id").alias("poll_id")).select(*rows.columns)


def first_per_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Of the rows sharing a non-null key, the first in (poll, endpoint) order; null-key rows all kept."""
    others = [c for c in rows.columns if c not in key]
    keyed = rows.where(~_any_null(key))
    first = keyed.groupBy(*key).agg(
        F.min_by(F.struct(*others), F.struct(*ORDER)).alias("_r")
    ).select(*key, "_r.*")
    return first.unionByName(rows.where(_any_null(key)))


def unseen(rows: DataFrame, spec: TableSpec, store: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key no stored row has (plain equality: null keys never match)."""
    existing = stored_keys(spec, store).where(~_any_null(spec.key)).select(*spec.key).distinct()
    cond = _all([rows[k] == existing[k] for k in spec.key])
    return rows.join(existing, cond, "left_anti")


def new_table_rows(spec: TableSpec, clean: DataFrame, store: dict[str, DataFrame],
                   views: dict[str, DataFrame], max_id: int) -> DataFrame:
    """The rows a load adds to ``spec``'s table.

    Besides the table's columns they carry ``poll_id``/``endpoint_id`` of
    their first candidate and any key column the table does not store
    (a city's country name under composite keys), for children's lookups.
    """
    rows = candidates(spec, clean)
    if "reading_time_taken" not in spec.key:
        rows = first_polls(rows)
    # Ids take the place of the texts that name a parent before rows are shuffled by key.
    early = [link for link in spec.parents if link.id_column not in spec.key and not set(link.child_keys) & set(spec.key)]
    for link in early:
        rows = resolve_parent(rows, link, views[link.table])
    texts = {c for link in early for c in link.child_keys} - {link.id_column for link in early}
    later = {c for link in spec.parents if link not in early for c in link.child_keys}
    rows = rows.drop(*texts - later - set(spec.columns) - set(ORDER))
    rows = unseen(first_per_key(rows, spec.key), spec, store)
    for link in spec.parents:
        if link not in early:
            rows = resolve_parent(rows, link, views[link.table])
    if spec.id_column is not None:
        rows = with_dense_position(rows, [F.col(c) for c in ORDER], name=spec.id_column, offset=max_id)
    schema = STORE_SCHEMAS[spec.name]
    extra_keys = [k for k in spec.key if k not in schema.fieldNames()]
    return rows.select(*ORDER, *[F.col(f.name).cast(f.dataType) for f in schema.fields], *extra_keys)


def max_id(table: DataFrame, id_column: str) -> int:
    """The largest stored id (0 for an empty table): one scalar."""
    value = table.agg(F.max(id_column)).collect()[0][0]
    return int(value or 0)
