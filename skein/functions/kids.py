"""Conversions of the reply list between an array and JSON text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from skein.functions.json_text import whole_json


def encode_kids(kids: Column) -> Column:
    """``[1,2,3]`` text in stored order; NULL for a NULL or empty list."""
    body = F.array_join(F.transform(kids, lambda k: k.cast("string")), ",")
    return F.when(F.size(kids) > 0, F.concat(F.lit("["), body, F.lit("]")))


def decode_kids(text: Column) -> Column:
    """Array of ids from JSON text; NULL unless a non-empty integer array.

    Accepts any spacing.  ``NaN``, ``{}``, ``[]``, nested or mixed arrays and
    numbers beyond 64 bits, and anything after the array, all give NULL.
    """
    v = whole_json(text)
    kind = F.schema_of_variant(v)
    arr = F.try_variant_get(v, "$", "array<bigint>")
    ok = ((kind == "ARRAY<BIGINT>") & (F.size(arr) > 0)
          & ~F.exists(arr, lambda x: x.isNull()))
    return F.when(ok, arr)
