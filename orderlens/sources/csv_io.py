"""Headed CSV exports and imports.

Writes follow RFC 4180 quoting (fields holding commas, quotes or line breaks
are quoted, quotes doubled), keep leading and trailing blanks, write null as
an empty field and timestamps as ISO text with microseconds.  Reads take all
fields as text first, normalise the header names, then cast each column to
its declared type, accepting several date formats.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
NULL_TOKENS = ("", "NA")

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": ISO_TIMESTAMP,
    "timestampNTZFormat": ISO_TIMESTAMP,
    "encoding": "UTF-8",
}


def write_csv_table(df: DataFrame, path: str, header_names: Sequence[str] | None = None,
                    date_format: str = "yyyy-MM-dd") -> None:
    """Write ``df`` as headed CSV files under ``path`` (one file per partition)."""
    out = df.toDF(*header_names) if header_names else df
    opts = dict(_CSV_WRITE, dateFormat=date_format)
    out.write.mode("errorifexists").options(**opts).csv(path)


def clean_name(name: str) -> str:
    """Lower-case snake_case form of a header name."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    return s or "column"


def clean_names(df: DataFrame) -> DataFrame:
    """Rename columns to unique lower-case snake_case names (``name``, ``name_2`` ...)."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = clean_name(c)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


def parse_date(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The first format that parses wins; text matching none becomes null."""
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def _cast(col: Column, dtype: T.DataType, date_formats: Sequence[str]) -> Column:
    if isinstance(dtype, T.DateType):
        return parse_date(col, date_formats)
    if isinstance(dtype, T.TimestampNTZType):
        return F.try_to_timestamp(col).cast("timestamp_ntz")
    if isinstance(dtype, T.BooleanType):
        return F.lower(col).cast("boolean")
    if isinstance(dtype, T.StringType):
        return col
    return col.try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   date_formats: Sequence[str] = DATE_FORMATS,
                   null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read headed CSV into ``schema``'s typed columns.

    Headers are normalised with ``clean_names`` and matched to the schema's
    field names; an empty field or ``NA`` is null; dates accept each format.
    """
    raw = (spark.read.options(header="true", quote='"', escape='"', multiLine="true",
                              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                              inferSchema="false", encoding="UTF-8")
           .csv(path))
    raw = clean_names(raw)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        text = F.col(f.name)
        text = F.when(text.isin(*null_tokens) | text.isNull(), F.lit(None).cast("string")).otherwise(text)
        cols.append(_cast(text, f.dataType, date_formats).alias(f.name))
    return raw.select(*cols)
