"""The clean rows as headered CSV text, written and read with an explicit schema.

Type inference would lose leading zeros in phones and cut timestamps to
milliseconds, and the default null markers would turn text such as ``NA``
into nulls. So the reader always gets the clean schema, timestamps carry six
fraction digits and an offset, and only an empty field is null. Text that is
empty or starts with a backslash is written with a backslash in front, which
the reader takes off again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leafline.schemas import CLEAN_ROW

_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text_columns() -> list[str]:
    return [f.name for f in CLEAN_ROW.fields if isinstance(f.dataType, StringType)]


def write_clean_csv(rows: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    marked = {c: F.when((F.col(c) == "") | F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _text_columns()}
    rows.select(*CLEAN_ROW.fieldNames()).withColumns(marked).write.mode(mode).options(**_CSV_OPTIONS).csv(path, compression=compression)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    plain = {c: F.when(F.col(c).startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in _text_columns()}
    return (
        spark.read.schema(CLEAN_ROW)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
        .withColumns(plain)
    )
