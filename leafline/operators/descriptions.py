"""Move readings between tasks without the texts that describe their plant.

Every reading repeats the description of its plant: names, origin, botanist and
images, most of a record's bytes. Steps that shuffle readings leave these columns
behind and carry a digest of them, by which the distinct descriptions are joined
again. The result is the same whatever the texts are; where they repeat, little
is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.session import stored

#: Describing columns of raw records and of flat rows.
DESCRIBING = frozenset((
    "name", "scientific_name", "origin_location", "botanist", "images",
    "species_name", "species_scientific_name", "country_name", "city_name", "origin_latitude", "origin_longitude",
    "image_original_url", "image_regular_url", "image_medium_url", "image_small_url", "image_thumbnail_url",
    "license_number", "license_name", "license_url", "botanist_name", "botanist_email", "botanist_phone",
))
#: Rows with fewer describing columns are moved as they are.
LEAST = 5
#: At most so many descriptions are sent to every task, some 30 MB.
MOST_SENT = 1 << 15

#: Two 64-bit hashes stand for a description.
DIGEST = ["description_digest", "description_digest_2"]


def describing(columns: list[str]) -> list[str]:
    """The columns to leave behind when rows with these columns are moved; none if that is not worth it."""
    found = [c for c in columns if c in DESCRIBING]
    return found if len(found) >= LEAST else []


def _values(column: Column, kind: T.DataType) -> list[Column]:
    """What to hash of a column: its plain values, each with whether it is null, since hashes skip nulls."""
    if isinstance(kind, T.StructType):
        return [column.isNull(), *[v for field in kind for v in _values(column[field.name], field.dataType)]]
    return [column.isNull(), F.to_json(column) if isinstance(kind, T.ArrayType) else column]


def without_descriptions(rows: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a digest in place of ``names``, and the distinct ``names`` with their digest."""
    values = [v for name in names for v in _values(F.col(name), rows.schema[name].dataType)]
    marked = rows.withColumns({digest: F.xxhash64(F.lit(i), *values) for i, digest in enumerate(DIGEST)})
    return marked.drop(*names), marked.select(*DIGEST, *names).distinct()


def described(rows: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``rows`` with their texts again, by digest. If there are few ``descriptions``, the rows stay where they are."""
    descriptions = stored(descriptions, "descriptions")
    return rows.join(F.broadcast(descriptions) if descriptions.count() <= MOST_SENT else descriptions, DIGEST)


def gathered(rows: DataFrame, by: str | int) -> DataFrame:
    """``rows`` with those of each value of ``by`` in one task, or dealt to that many tasks; ``rows`` is read twice."""
    names = describing(rows.columns)
    if not names:
        return rows.repartition(by)
    moved, descriptions = without_descriptions(rows, names)
    descriptions = stored(descriptions, "descriptions")
    if descriptions.count() > MOST_SENT:
        return rows.repartition(by)
    return moved.repartition(by).join(F.broadcast(descriptions), DIGEST).select(*rows.columns)
