"""Headed CSV files: reading with a declared schema, and writing for dashboards.

Fields holding commas or quotes are quoted and quotes doubled; NULL is an
empty field and the empty string a quoted empty field, so the two survive a
round trip.  Quoted fields may span lines (product names can), so files are
parsed whole: each file is read by one task, and large inputs should arrive as
many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# On reading, NULL is an unquoted empty field only.  The parser hands such a
# field over as the NULL marker, which must differ from the empty string, or
# a quoted empty field would be read as NULL too.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV.  Types come from ``schema``; without one every column is text.

    Types are never inferred: inference would turn day strings into dates and
    ``75`` and ``150.0`` into different types.
    """
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, files: int | None = 1, replace: bool = False) -> None:
    """Write headed CSV into the folder ``path``.

    An existing folder is refused unless ``replace`` is set, which is for
    folders the caller owns and means to replace whole.  ``files=1`` suits
    small outputs such as a mart; pass ``None`` to keep the DataFrame's
    partitioning for large ones.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite" if replace else "errorifexists").options(**CSV_OPTIONS).csv(path)
