"""Decoding of JSON texts such as API response bodies, of any size.

The fields of an object are read as text. The list of its keys tells an
absent key from an explicit JSON ``null``. Arrays of statistics are decoded
with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements of the contributor and weekly commit-activity arrays.
STATS_ELEMENT_SCHEMA = "array<struct<total:bigint, week:bigint>>"


def is_valid_json(body: Column | str) -> Column:
    """Whether the body is one JSON value; false when it is NULL or empty.

    Spark's JSON functions stop after the first value, so the body must be
    exactly one value inside an array and inside an object: that rules out text after it.
    """
    b = F.col(body) if isinstance(body, str) else body
    single = ((F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1)
              & (F.size(F.json_object_keys(F.concat(F.lit('{"x":'), b, F.lit("}")))) == 1))
    return F.coalesce(single, F.lit(False))


def shape(body: Column | str) -> Column:
    """'object', 'array' or 'none' (NULL, empty, invalid or a bare scalar)."""
    b = F.col(body) if isinstance(body, str) else body
    return (F.when(~is_valid_json(b), F.lit("none"))
            .when(F.json_object_keys(b).isNotNull(), F.lit("object"))
            .when(F.json_array_length(b).isNotNull(), F.lit("array"))
            .otherwise(F.lit("none")))


def object_fields(body: Column | str, names: list[str]) -> Column:
    """Fields of an object body: a struct of their texts under ``value`` and all
    keys of the object under ``keys``. Of a repeated key the last value counts."""
    keys = F.json_object_keys(body)
    texts = F.from_json(body, ", ".join(f"`{name}` string" for name in names))
    return F.struct(F.when(keys.isNotNull(), texts).alias("value"), keys.alias("keys"))


def count_or_zero(fields: Column, name: str) -> Column:
    """A whole number of ``object_fields``: 0 when the key is absent, NULL when
    it is an explicit ``null`` or no number."""
    number = fields["value"][name].try_cast("decimal(38,6)").try_cast("bigint")
    return F.when(F.array_contains(fields["keys"], name), number).otherwise(F.lit(0).cast("bigint"))


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text such as ``2008-11-23T16:11:04Z`` (optionally with
    fractional seconds) as a UTC timestamp; NULL when unparsable."""
    return F.try_to_timestamp(text)


def array_length_or_zero(body: Column) -> Column:
    """Element count of a JSON array body; any object (``{}``) counts 0."""
    return F.coalesce(F.json_array_length(body), F.lit(0)).cast("bigint")


def stats_elements(body: Column) -> Column:
    """The body decoded as an array of ``{total, week}``; empty unless the
    body is a JSON array (``from_json`` alone reads ``{}`` as one element)."""
    return F.when(F.json_array_length(body).isNotNull(),
                  F.coalesce(F.from_json(body, STATS_ELEMENT_SCHEMA), F.array().cast(STATS_ELEMENT_SCHEMA))
                  ).otherwise(F.array().cast(STATS_ELEMENT_SCHEMA))


def sum_totals(elements: Column) -> Column:
    """Sum of ``total`` over the elements; an absent total adds 0."""
    return F.aggregate(elements, F.lit(0).cast("bigint"),
                       lambda acc, e: acc + F.coalesce(e["total"], F.lit(0).cast("bigint")))


def max_total(elements: Column) -> Column:
    """Largest ``total`` (absent counts 0); NULL for an empty array."""
    return F.array_max(F.transform(elements, lambda e: F.coalesce(e["total"], F.lit(0).cast("bigint"))))


def array_tail(elements: Column, n: int) -> Column:
    """The last ``n`` elements by position, or all of them if fewer."""
    size = F.size(elements)
    return F.slice(elements, F.greatest(size - F.lit(n - 1), F.lit(1)), F.lit(n))


def if_ok(status: Column, value: Column, ok: int = 200) -> Column:
    """``value`` when the call returned ``ok``, else NULL."""
    return F.when(status == ok, value)


def key_state(fields: Column, name: str) -> Column:
    """'absent', 'null' or 'value' for a field of ``object_fields``."""
    return (F.when(~F.coalesce(F.array_contains(fields["keys"], name), F.lit(False)), F.lit("absent"))
            .when(fields["value"][name].isNull(), F.lit("null"))
            .otherwise(F.lit("value")))


def top_level_size(body: Column) -> Column:
    """Number of keys of an object body or elements of an array body."""
    return F.coalesce(F.size(F.json_object_keys(body)), F.json_array_length(body))
