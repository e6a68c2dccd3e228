"""Conform loosely shaped records to a declared table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoption_mart.functions.json import iso_timestamp


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns, then select exactly the schema's columns in its order
    with its types. Text bound for a timestamp column is read as ISO-8601
    (``Z`` and fractional seconds accepted); a missing column is an error."""
    if renames:
        df = df.withColumnsRenamed(renames)
    source = dict(df.dtypes)
    cols = []
    for field in schema:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType) and source[field.name] == "string":
            c = iso_timestamp(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)
