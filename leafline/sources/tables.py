"""Reading the named tables of a data folder.

A data folder holds one Parquet table per name, at ``<folder>/<name>.parquet``
(a file or a folder of part files). Raw poll records are read with their
declared nested schema so that a drifting writer cannot change the types
the jobs see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.schemas import SENSOR_POLL

STORE_TABLES = (
    "country", "botanist", "license", "city", "origin", "image", "species", "plant", "reading",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_sensor_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed poll records, read with the explicit raw-record schema."""
    return spark.read.schema(SENSOR_POLL).parquet(table_path(data_dir, "sensor_polls"))


def read_store(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The nine tables of the normalised store, by name."""
    return {name: read_table(spark, data_dir, name) for name in STORE_TABLES}
