"""File sources and sinks: header CSV and Parquet, plus header checks.

CSV is written and read so that text survives unchanged: no whitespace
trimming, an explicit empty-string marker distinct from null, quotes escaped
by doubling, and multi-line values allowed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormgauge.functions.text import null_tokens_to_null

# Options shared by the CSV writer and reader so that a round trip is lossless.
_CSV_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


_NULL_MARKER = "\u0000\u2400null\u2400\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header CSV; nulls are empty fields and empty strings are quoted."""
    (
        df.write.mode(mode)
        .options(**_CSV_TEXT_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: bool = False,
) -> DataFrame:
    """Read header CSV written by :func:`write_csv`, or any header CSV.

    With a schema, the values are read as declared; without one the types are
    inferred.  ``null_tokens=True`` additionally turns the usual missing-value
    spellings (``N/A``, ``NaN``, ``null`` ...) into nulls, as spreadsheet-style
    readers do.
    """
    # An unquoted empty field is null and a quoted empty field is the empty
    # string: the parser reports unquoted empties as the null marker, and the
    # marker is a text no writer produces for a value.
    reader = spark.read.options(**_CSV_TEXT_OPTIONS).option("nullValue", _NULL_MARKER).option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if null_tokens:
        df = df.select(
            *[
                null_tokens_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (a file or a folder of part files)."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Iterable[str] = ()) -> None:
    """Write ``df`` as Parquet, replacing an earlier table at ``path`` by default."""
    writer = df.write.mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def strip_headers(df: DataFrame) -> DataFrame:
    """Trim white space around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Raise ``ValueError`` if ``df`` lacks any of ``columns``; otherwise return it unchanged."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} is missing required columns: {', '.join(missing)}")
    return df
