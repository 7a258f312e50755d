"""CSV and JSON interchange for the raw extract, the star schema and summary documents.

The raw extract is read as delivered: every column as text, bound by header name,
no null-value guessing, and edge white space kept, because padding is itself a
defect to detect. Writers keep padding too and write nulls as empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.functions.parse import parse_by_name
from claimscope.schemas import MANIFEST_COLUMNS, RAW_COLUMNS

_TEXT_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",  # a file whose header differs from the first one's fails instead of shifting cells
}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw extract from CSV with a header: all text, padding kept, bound by name.

    Empty fields arrive as null. Columns are matched to the header by name, so a
    file whose columns are in another order still loads correctly; ``_raw_row_id``
    becomes a long.
    """
    return _by_name(spark, path, RAW_COLUMNS, "_raw_row_id")


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """The defect manifest from CSV, read as the raw extract is; ``raw_row_id`` becomes a long."""
    return _by_name(spark, path, MANIFEST_COLUMNS, "raw_row_id")


def _by_name(spark: SparkSession, path: str, columns: list[str], row_id: str) -> DataFrame:
    df = spark.read.options(**_TEXT_OPTIONS, inferSchema="false").csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns: {missing}")
    return df.select(*[F.col(c).try_cast(T.LongType()).alias(c) if c == row_id else F.col(c) for c in columns])


def load_typed_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A CSV table typed by column name: listed columns (default: every known one) are
    parsed strictly, unparseable cells become null, other columns stay text."""
    df = spark.read.options(**_TEXT_OPTIONS, inferSchema="false").csv(path)
    typed = set(columns) if columns is not None else set(df.columns)
    return df.select(*[parse_by_name(c, F.col(f"`{c}`")).alias(c) if c in typed else F.col(f"`{c}`")
                       for c in df.columns])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a table as CSV for interchange: header, ISO dates, nulls as empty fields,
    padding kept. ``compression`` is a codec that Spark knows, such as gzip."""
    (df.write.mode(mode).options(header="true", dateFormat="yyyy-MM-dd", nullValue="", emptyValue='""',
                                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                                 escape='"', quoteAll="false", compression=compression)
     .csv(path))


def write_star_csv(tables: dict[str, DataFrame], path: str) -> None:
    """Write every table of a star (fact, dimensions, calendar, issue log) as CSV folders."""
    for name, df in tables.items():
        write_csv(df, f"{path.rstrip('/')}/{name}")


def write_summary(df: DataFrame, path: str) -> None:
    """Write a small summary table (one or a few rows) as one JSON document."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def read_summary(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)
