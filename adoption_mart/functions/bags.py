"""Comparing groups of rows as wholes, whatever their order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of the columns, telling NULLs apart."""
    values = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    return [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]


def nested_values(schema: T.StructType, parent: Column | None = None) -> list[Column]:
    """All fields of a row, those inside structs included, each after whether it is NULL."""
    found = []
    for field in schema:
        value = F.col(f"`{field.name}`") if parent is None else parent[field.name]
        found += [value.isNull(), *(nested_values(field.dataType, value) if isinstance(field.dataType, T.StructType)
                                    else [value])]
    return found


def hash_sums(columns: Sequence[str], times: Column | None = None) -> Column:
    """Aggregate that is equal for groups holding the same rows equally often.

    ``times`` counts each row so often; with 1 and -1 for two sides the sums
    are zero if both hold the same rows.
    """
    times = F.lit(1) if times is None else times
    return F.array(*[F.sum(h * times) for h in row_hashes(columns)])
