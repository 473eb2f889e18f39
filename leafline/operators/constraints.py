"""The store's declared rules checked as a data-quality query.

The loader guards one natural key per table, so other declared rules can
be broken by the data: a second unique column (two botanists sharing a
phone), a foreign key pointing at no parent, or text longer than the
declared 255 characters. Each rule is a grouped aggregate per column;
the results are stacked into one report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.schemas import STORE_SCHEMAS

# Columns declared unique, besides every table's id.
UNIQUE_COLUMNS = {
    "country": ["country_name"],
    "license": ["license_number", "license_name", "license_url"],
    "image": ["image_original_url", "image_regular_url", "image_medium_url", "image_small_url",
              "image_thumbnail_url"],
    "species": ["species_name", "species_scientific_name"],
    "botanist": ["botanist_email", "botanist_phone"],
    "plant": ["plant_id"],
}

# (table, column) -> (parent table, parent id column).
FOREIGN_KEYS = {
    ("city", "country_id"): ("country", "country_id"),
    ("origin", "city_id"): ("city", "city_id"),
    ("image", "license_id"): ("license", "license_id"),
    ("species", "image_id"): ("image", "image_id"),
    ("plant", "origin_id"): ("origin", "origin_id"),
    ("plant", "species_id"): ("species", "species_id"),
    ("reading", "botanist_id"): ("botanist", "botanist_id"),
    ("reading", "plant_id"): ("plant", "plant_id"),
}

MAX_TEXT_LENGTH = 255

_REPORT = "table_name string, column_name string, rule string, value string, row_count bigint"


def _tag(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
        F.col("value").cast("string").alias("value"), F.col("row_count").cast("long").alias("row_count"),
    )


def unique_violations(tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    for table in STORE_SCHEMAS:
        id_col = STORE_SCHEMAS[table].fieldNames()[0]
        for column in dict.fromkeys([id_col, *UNIQUE_COLUMNS.get(table, [])]):
            repeated = (
                tables[table].where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1)
            )
            out.append(_tag(repeated, table, column, "unique"))
    return out


def foreign_key_violations(tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    for (table, column), (parent, parent_id) in FOREIGN_KEYS.items():
        held = (
            tables[table].where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        ids = tables[parent].select(F.col(parent_id).alias("value")).distinct()
        out.append(_tag(held.join(ids, "value", "left_anti"), table, column, "foreign_key"))
    return out


def length_violations(tables: dict[str, DataFrame], limit: int = MAX_TEXT_LENGTH) -> list[DataFrame]:
    out = []
    for table, schema in STORE_SCHEMAS.items():
        for field in schema.fields:
            if not isinstance(field.dataType, T.StringType):
                continue
            long_text = (
                tables[table].where(F.length(field.name) > limit)
                .groupBy(F.col(field.name).alias("value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
            )
            out.append(_tag(long_text, table, field.name, "length"))
    return out


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken rule and offending value, with the number of rows involved."""
    parts = unique_violations(tables) + foreign_key_violations(tables) + length_violations(tables)
    return reduce(DataFrame.unionByName, parts)
