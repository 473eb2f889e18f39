"""The normalised store as append-only Parquet tables with committed load runs.

A store has an optional *seed* (tables filled by earlier loads, read-only,
one ``<name>.parquet`` per table) and a *root* folder where loads append.
Each load run writes its new rows of every table under
``<root>/<table>/load_run=<run>/`` (readings further split by
``reading_date``), and only then appends one row per loaded poll to
``<root>/_commits``. Readers include a run's rows only once its commit
rows exist, so the nine tables change together: a run that fails part way
leaves files that no reader sees, and its polls are simply loaded again.
The commit rows also record which polls are loaded, so a restarted load
skips them.

Tables can be rewritten, to join the files of many small runs or to remove
readings that the short-term store no longer keeps. The new files are written
as a run of their own, and then one row set in ``<root>/_rewrites`` says which
runs they take the place of. That is a single file, so a reader sees a table
before or after a rewrite, never in between. Replaced files stay on disk:
readers that began earlier finish on them, and they keep the reading times that
must not enter the store again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.schemas import STORE_SCHEMAS
from leafline.sources.tables import table_path

_COMMITS = "_commits"
_COMMIT_ROW = "load_run string, poll_id bigint, committed_at timestamp, load_name string"
_REWRITES = "_rewrites"
_REWRITE_ROW = "rewritten_at timestamp, table_name string, run string, replaced array<string>, of_seed boolean"
#: Stands for the seed table among the runs that a rewrite replaces.
_SEED = "seed"
_IDS = "_ids"
_SEED_IDS = "_seed_ids"


def _folder_schema(name: str) -> T.StructType:
    """A table's columns plus the folder (partition) columns of appended runs."""
    fields = list(STORE_SCHEMAS[name].fields) + [T.StructField("load_run", T.StringType())]
    if name == "reading":
        fields.append(T.StructField("reading_date", T.DateType()))
    return T.StructType(fields)


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows of ``schema``. The planner knows that there are none, so tables joined with them can still be broadcast."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class ParquetStore:
    """Read and append the nine store tables."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir

    # -- reading ---------------------------------------------------------

    def _read_or_none(self, reader) -> DataFrame | None:
        try:
            return reader()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def commits(self) -> DataFrame:
        """One row per loaded poll: ``load_run``, ``poll_id``, ``committed_at``, ``load_name`` (null for most)."""
        df = self._read_or_none(lambda: self.spark.read.schema(_COMMIT_ROW).parquet(f"{self.root}/{_COMMITS}"))
        return self.spark.createDataFrame([], _COMMIT_ROW) if df is None else df

    def has_load(self, name: str) -> bool:
        """Whether a load of this name is committed."""
        return not self.commits().where(F.col("load_name") == name).isEmpty()

    def committed_runs(self) -> list[str]:
        """Ids of committed load runs (one small row per run)."""
        return [r.load_run for r in self.commits().select("load_run").distinct().collect()]

    def loaded_polls(self) -> DataFrame:
        return self.commits().select("poll_id").distinct()

    def rewrites(self) -> list:
        """All rewrites in the order they were made: one small row for each rewritten table."""
        df = self._read_or_none(lambda: self.spark.read.schema(_REWRITE_ROW).parquet(f"{self.root}/{_REWRITES}"))
        return [] if df is None else df.orderBy("rewritten_at").collect()

    def live_runs(self, name: str, runs: list[str] | None = None, rewrites: list | None = None) -> tuple[set[str], set[str]]:
        """The runs that hold the rows of ``name`` now: those of the seed and those of loads.

        With ``runs``, the table as it was when only these runs were committed; with ``rewrites``, as of one reading of them.
        """
        seed, loads = {_SEED}, set(self.committed_runs() if runs is None else runs)
        for rewrite in self.rewrites() if rewrites is None else rewrites:
            if rewrite.table_name != name:
                continue
            live = seed if rewrite.of_seed else loads
            if live.issuperset(rewrite.replaced):
                live.difference_update(rewrite.replaced)
                live.add(rewrite.run)
        return seed, loads

    def _rows_of(self, name: str, runs: Iterable[str]) -> DataFrame:
        schema, folder = STORE_SCHEMAS[name], f"{self.root}/{name}"
        # Only the folders of these runs are listed and read, however many others there are.
        wanted = f"{folder}/load_run={{{','.join(sorted(runs))}}}"
        df = None
        if runs:
            df = self._read_or_none(lambda: self.spark.read.schema(_folder_schema(name)).option("basePath", folder).parquet(wanted))
        if df is None:
            return _no_rows(self.spark, schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def _given(self, name: str) -> DataFrame:
        schema = STORE_SCHEMAS[name]
        if self.seed_dir is None:
            return _no_rows(self.spark, schema)
        return self.spark.read.parquet(table_path(self.seed_dir, name)).select(*schema.fieldNames())

    def seed(self, name: str, rewrites: list | None = None) -> DataFrame:
        """The rows of earlier loads that are still in the store."""
        runs, _ = self.live_runs(name, [], rewrites)
        return self._given(name) if _SEED in runs else self._rows_of(name, runs)

    def appended(self, name: str, runs: list[str] | None = None, rewrites: list | None = None) -> DataFrame:
        """Rows that committed runs (or the given runs) added to ``name`` and that are still in the store."""
        return self._rows_of(name, self.live_runs(name, runs, rewrites)[1])

    def table(self, name: str, runs: list[str] | None = None, rewrites: list | None = None) -> DataFrame:
        """The seed rows and every committed run's rows of ``name``, as of one reading of the rewrites."""
        rewrites = self.rewrites() if rewrites is None else rewrites
        return self.seed(name, rewrites).unionByName(self.appended(name, runs, rewrites))

    def tables(self, runs: list[str] | None = None) -> dict[str, DataFrame]:
        """All nine tables as of one reading of the commit log and of the rewrites."""
        # Rewrites come first: one made after this only replaces runs that are still there to read.
        rewrites = self.rewrites()
        runs = self.committed_runs() if runs is None else runs
        return {name: self.table(name, runs, rewrites) for name in STORE_SCHEMAS}

    def readings_between(self, first_us: int, last_us: int, runs: list[str]) -> DataFrame:
        """Readings ever stored that were taken between two instants, in epoch microseconds (inclusive).

        Removed readings are among them, so that a load does not bring them back.

        The time filter reaches the Parquet scans (row groups outside the
        range are skipped), and appended runs are also pruned by their
        ``reading_date`` folders, so checking a batch's reading times
        against the store reads only the days the batch covers.
        """
        schema = STORE_SCHEMAS["reading"]
        t = F.col("reading_time_taken")
        first, last = F.timestamp_micros(F.lit(first_us)), F.timestamp_micros(F.lit(last_us))
        in_range = (t >= first) & (t <= last)
        seed = self._given("reading").where(in_range)
        if not runs:
            return seed
        df = self._read_or_none(
            lambda: self.spark.read.schema(_folder_schema("reading")).parquet(f"{self.root}/reading")
        )
        if df is None:
            return seed
        days = F.col("reading_date").between(F.to_date(first), F.to_date(last))
        appended = df.where(F.col("load_run").isin(runs) & days & in_range).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields]
        )
        return seed.unionByName(appended)

    def max_ids(self, runs: list[str]) -> dict[str, int]:
        """The largest surrogate id per table, from small metadata rather than a table scan.

        The seed's maxima are computed once and kept under the store root;
        each committed run records the largest id it assigned.
        """
        seed = self._read_or_none(lambda: self.spark.read.parquet(f"{self.root}/{_SEED_IDS}"))
        if seed is None:
            rows = []
            for name, schema in STORE_SCHEMAS.items():
                id_col = schema.fieldNames()[0]
                value = self._given(name).agg(F.max(id_col)).collect()[0][0]
                rows.append((name, int(value or 0)))
            seed = self.spark.createDataFrame(rows, "table_name string, max_id bigint")
            seed.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{_SEED_IDS}")
        tops = {r.table_name: r.max_id for r in seed.collect()}
        if runs:
            runs_ids = self._read_or_none(lambda: self.spark.read.parquet(f"{self.root}/{_IDS}"))
            if runs_ids is not None:
                for r in (runs_ids.where(F.col("load_run").isin(runs))
                          .groupBy("table_name").agg(F.max("max_id").alias("m")).collect()):
                    tops[r.table_name] = max(tops.get(r.table_name, 0), int(r.m))
        return tops

    # -- writing ---------------------------------------------------------

    @staticmethod
    def new_run_id() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def stage(self, run_id: str, name: str, rows: DataFrame) -> DataFrame:
        """Write a run's new rows of ``name`` (invisible until committed); return them as written."""
        schema = STORE_SCHEMAS[name]
        out = rows.select(*schema.fieldNames()).withColumn("load_run", F.lit(run_id))
        writer = out.write.mode("append")
        if name == "reading":
            # Rebalancing keeps a day's rows together, and splits a day that is too large for one task.
            out = out.withColumn("reading_date", F.to_date("reading_time_taken"))
            writer = out.hint("rebalance", "reading_date").write.mode("append").partitionBy("load_run", "reading_date")
        else:
            writer = writer.partitionBy("load_run")
        writer.parquet(f"{self.root}/{name}")
        staged = (
            self.spark.read.schema(_folder_schema(name)).parquet(f"{self.root}/{name}")
            .where(F.col("load_run") == run_id)
        )
        return staged.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def commit(self, run_id: str, polls: DataFrame, max_ids: dict[str, int] | None = None,
               load_name: str | None = None) -> None:
        """Make a staged run visible by recording its polls (and the largest ids it assigned)."""
        if max_ids:
            ids = self.spark.createDataFrame(
                [(run_id, name, int(v)) for name, v in max_ids.items()],
                "load_run string, table_name string, max_id bigint",
            )
            ids.coalesce(1).write.mode("append").parquet(f"{self.root}/{_IDS}")
        (
            polls.select(F.lit(run_id).alias("load_run"), F.col("poll_id").cast("long"),
                         F.current_timestamp().alias("committed_at"), F.lit(load_name).cast("string").alias("load_name"))
            # Unlike coalesce, this leaves the work behind ``polls`` spread over its own tasks.
            .repartition(1)
            .write.mode("append")
            .parquet(f"{self.root}/{_COMMITS}")
        )

    def rewrite(self, names: Iterable[str], change: Callable[[DataFrame], DataFrame] = lambda rows: rows, seed: bool = False) -> None:
        """Replace the rows of ``names`` by what ``change`` makes of them, all in one visible step.

        Rows of the seed are only rewritten with ``seed``. Loads may run meanwhile: what they commit is left as it is.
        Only one rewrite may run at a time.
        """
        run_id, committed, made, rows = self.new_run_id(), self.committed_runs(), self.rewrites(), []
        now = dt.datetime.now(dt.timezone.utc)
        for name in names:
            _, loads = self.live_runs(name, committed, made)
            if loads:
                self.stage(run_id, name, change(self._rows_of(name, loads)))
                rows.append((now, name, run_id, sorted(loads), False))
            if seed:
                given, _ = self.live_runs(name, [], made)
                self.stage(f"{run_id}-seed", name, change(self.seed(name, made)))
                rows.append((now, name, f"{run_id}-seed", sorted(given), True))
        if rows:
            self.spark.createDataFrame(rows, _REWRITE_ROW).coalesce(1).write.mode("append").parquet(f"{self.root}/{_REWRITES}")

    def compact(self, most_runs: int = 20) -> list[str]:
        """Join the runs of each table that has more than ``most_runs``; returns the names of these tables.

        Called after each load, it keeps the number of files that a reader opens from growing with the number of loads.
        """
        committed, made = self.committed_runs(), self.rewrites()
        crowded = [name for name in STORE_SCHEMAS if len(self.live_runs(name, committed, made)[1]) > most_runs]
        if crowded:
            self.rewrite(crowded)
        return crowded
