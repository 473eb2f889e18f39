"""Schemas of the raw records, the clean rows and the normalised store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

ORIGIN_LOCATION = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

BOTANIST = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
])

IMAGES = T.StructType([
    T.StructField("original_url", T.StringType()),
    T.StructField("regular_url", T.StringType()),
    T.StructField("medium_url", T.StringType()),
    T.StructField("small_url", T.StringType()),
    T.StructField("thumbnail", T.StringType()),
    T.StructField("license", T.IntegerType()),
    T.StructField("license_name", T.StringType()),
    T.StructField("license_url", T.StringType()),
])

# The fields of one plant record as the sensor API sends it.
RAW_RECORD_FIELDS = [
    T.StructField("plant_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("scientific_name", T.ArrayType(T.StringType())),
    T.StructField("origin_location", ORIGIN_LOCATION),
    T.StructField("botanist", BOTANIST),
    T.StructField("images", IMAGES),
    T.StructField("soil_moisture", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("last_watered", T.StringType()),
    T.StructField("recording_taken", T.StringType()),
    T.StructField("error", T.StringType()),
]

# A parsed HTTP response body, keyed by the poll and endpoint it came from.
RAW_RECORD = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("endpoint_id", T.LongType()),
    *RAW_RECORD_FIELDS,
])

# A landed poll record, as kept in the ``sensor_polls`` table.
SENSOR_POLL = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("endpoint_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    *RAW_RECORD_FIELDS,
])

# Flat columns in the order the loader expects them, with their types once clean.
CLEAN_COLUMNS = [
    ("plant_id", T.LongType()),
    ("species_name", T.StringType()),
    ("species_scientific_name", T.StringType()),
    ("country_name", T.StringType()),
    ("city_name", T.StringType()),
    ("origin_latitude", T.DoubleType()),
    ("origin_longitude", T.DoubleType()),
    ("image_original_url", T.StringType()),
    ("image_regular_url", T.StringType()),
    ("image_medium_url", T.StringType()),
    ("image_small_url", T.StringType()),
    ("image_thumbnail_url", T.StringType()),
    ("license_number", T.IntegerType()),
    ("license_name", T.StringType()),
    ("license_url", T.StringType()),
    ("botanist_name", T.StringType()),
    ("botanist_email", T.StringType()),
    ("botanist_phone", T.StringType()),
    ("reading_last_watered", T.TimestampType()),
    ("reading_time_taken", T.TimestampType()),
    ("reading_soil_moisture", T.DoubleType()),
    ("reading_temperature", T.DoubleType()),
    ("reading_error", T.BooleanType()),
]

CLEAN_ROW = T.StructType(
    [T.StructField("poll_id", T.LongType()), T.StructField("endpoint_id", T.LongType())]
    + [T.StructField(n, t) for n, t in CLEAN_COLUMNS]
    + [T.StructField("reading_alert", T.BooleanType())]
)

READING_COLUMNS = [
    "reading_id", "reading_last_watered", "reading_time_taken", "reading_soil_moisture",
    "reading_temperature", "reading_error", "reading_alert", "botanist_id", "plant_id",
]


@dataclass(frozen=True)
class ParentLink:
    """A foreign key resolved from a parent's natural key.

    ``child_keys`` are the clean-row columns matched against the parent's
    ``parent_keys``; the parent's ``id_column`` is stored in the child.
    """

    table: str
    id_column: str
    child_keys: tuple[str, ...]
    parent_keys: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """How one store table is filled from clean rows.

    ``columns`` are the table's own value columns taken from the clean row,
    ``key`` its natural key, ``required`` the clean columns a candidate must
    carry (blank text counts as missing), ``parents`` the foreign keys,
    and ``id_column`` the surrogate key (``None`` when the source id is kept).
    """

    name: str
    id_column: str | None
    columns: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    parents: tuple[ParentLink, ...] = field(default_factory=tuple)
    keep_incomplete: bool = False
    stored_keys: Callable | None = None

    @property
    def output_columns(self) -> list[str]:
        """The table's columns in stored order."""
        return STORE_SCHEMAS[self.name].fieldNames()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_L, _S, _D, _B, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

# The nine tables of the normalised store, in load order (parents first).
STORE_SCHEMAS: dict[str, T.StructType] = {
    "country": _schema(("country_id", _L), ("country_name", _S)),
    "botanist": _schema(("botanist_id", _L), ("botanist_name", _S), ("botanist_email", _S), ("botanist_phone", _S)),
    "license": _schema(("license_id", _L), ("license_number", _L), ("license_name", _S), ("license_url", _S)),
    "city": _schema(("city_id", _L), ("city_name", _S), ("country_id", _L)),
    "origin": _schema(("origin_id", _L), ("origin_longitude", _D), ("origin_latitude", _D), ("city_id", _L)),
    "image": _schema(("image_id", _L), ("image_original_url", _S), ("image_regular_url", _S),
                     ("image_medium_url", _S), ("image_small_url", _S), ("image_thumbnail_url", _S),
                     ("license_id", _L)),
    "species": _schema(("species_id", _L), ("species_name", _S), ("species_scientific_name", _S), ("image_id", _L)),
    "plant": _schema(("plant_id", _L), ("origin_id", _L), ("species_id", _L)),
    "reading": _schema(("reading_id", _L), ("reading_last_watered", _TS), ("reading_time_taken", _TS),
                       ("reading_soil_moisture", _D), ("reading_temperature", _D), ("reading_error", _B),
                       ("reading_alert", _B), ("botanist_id", _L), ("plant_id", _L)),
}

LOAD_ORDER = tuple(STORE_SCHEMAS)

_URLS = ("image_original_url", "image_regular_url", "image_medium_url", "image_small_url", "image_thumbnail_url")
_READING_VALUES = ("reading_last_watered", "reading_time_taken", "reading_soil_moisture", "reading_temperature",
                   "reading_error", "reading_alert")

# How each table is filled from clean rows, with single-column natural keys.
SINGLE_KEY_SPECS: dict[str, TableSpec] = {
    "country": TableSpec("country", "country_id", ("country_name",), ("country_name",), ("country_name",)),
    "botanist": TableSpec("botanist", "botanist_id", ("botanist_name", "botanist_email", "botanist_phone"),
                          ("botanist_email",), ("botanist_name", "botanist_email", "botanist_phone")),
    "license": TableSpec("license", "license_id", ("license_number", "license_name", "license_url"),
                         ("license_number",), ("license_number", "license_name", "license_url")),
    "city": TableSpec("city", "city_id", ("city_name",), ("city_name",), ("city_name", "country_name"),
                      (ParentLink("country", "country_id", ("country_name",), ("country_name",)),)),
    "origin": TableSpec("origin", "origin_id", ("origin_longitude", "origin_latitude"), ("origin_longitude",),
                        ("origin_longitude", "origin_latitude", "city_name"),
                        (ParentLink("city", "city_id", ("city_name",), ("city_name",)),)),
    "image": TableSpec("image", "image_id", _URLS, ("image_original_url",), (*_URLS, "license_number"),
                       (ParentLink("license", "license_id", ("license_number",), ("license_number",)),)),
    "species": TableSpec("species", "species_id", ("species_name", "species_scientific_name"), ("species_name",),
                         ("species_name", "species_scientific_name", "image_original_url"),
                         (ParentLink("image", "image_id", ("image_original_url",), ("image_original_url",)),)),
    "plant": TableSpec("plant", None, ("plant_id",), ("plant_id",), ("plant_id", "species_name", "origin_longitude"),
                       (ParentLink("species", "species_id", ("species_name",), ("species_name",)),
                        ParentLink("origin", "origin_id", ("origin_longitude",), ("origin_longitude",)))),
    "reading": TableSpec("reading", "reading_id", _READING_VALUES, ("reading_time_taken",), (),
                         (ParentLink("plant", "plant_id", ("plant_id",), ("plant_id",)),
                          ParentLink("botanist", "botanist_id", ("botanist_email",), ("botanist_email",))),
                         keep_incomplete=True),
}


def _city_keys_with_country(store: dict):
    """Stored cities keyed on (city_name, the name of the city's country)."""
    city = store["city"].select("city_id", "city_name", "country_id")
    country = store["country"].select("country_id", "country_name")
    return city.join(country, "country_id", "left").select("city_name", "country_name", city["city_id"].alias("_id"))


# Composite natural keys: readings on (plant, time), cities on (name, country), origins on (latitude, longitude).
COMPOSITE_KEY_SPECS: dict[str, TableSpec] = {
    **SINGLE_KEY_SPECS,
    "city": replace(SINGLE_KEY_SPECS["city"], key=("city_name", "country_name"),
                    stored_keys=_city_keys_with_country),
    "origin": replace(
        SINGLE_KEY_SPECS["origin"], key=("origin_latitude", "origin_longitude"),
        parents=(ParentLink("city", "city_id", ("city_name", "country_name"), ("city_name", "country_name")),),
    ),
    "plant": replace(
        SINGLE_KEY_SPECS["plant"],
        parents=(ParentLink("species", "species_id", ("species_name",), ("species_name",)),
                 ParentLink("origin", "origin_id", ("origin_latitude", "origin_longitude"),
                            ("origin_latitude", "origin_longitude"))),
    ),
    "reading": replace(SINGLE_KEY_SPECS["reading"], key=("plant_id", "reading_time_taken")),
}
