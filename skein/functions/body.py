"""Decoding of item response bodies into the 13 typed columns.

A body is usable only when it is one complete JSON object with an integer
``id``.  Each known key must carry its JSON type: integers for ids and times
(64-bit) and for score and descendants (32-bit), strings for text fields,
booleans for the flags and an integer array for ``kids``.  A key that is
missing or JSON ``null`` gives NULL; unknown keys are ignored; ``kids: []``
gives NULL.  Parsing uses Spark's VARIANT functions, so the checks run in the
JVM and distinguish ``"5"`` from ``5`` and ``3000000000`` from an int.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from skein.functions.json_text import whole_json
from skein.schema import BODY_KEY_KINDS, POSTS_COLUMNS, POSTS_SCHEMA

NOT_JSON = "not_json"
NO_ID = "no_id"
BAD_VALUE = "bad_value"


def _key_type(v: Column, key: str) -> Column:
    """JSON type name of a top-level key: NULL when missing, VOID for null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _field(v: Column, key: str, raw_type: Column) -> tuple[Column, Column]:
    """(value, bad) for one key given its JSON type: the typed value or NULL,
    and whether the key is present with a wrong type or out of range."""
    path = f"$.{key}"
    kind = BODY_KEY_KINDS[key]
    present = raw_type.isNotNull() & (raw_type != "VOID")
    if kind == "integer":
        ok = raw_type == "BIGINT"
        value = F.try_variant_get(v, path, "bigint")
    elif kind == "int32":
        value = F.try_variant_get(v, path, "int")
        ok = (raw_type == "BIGINT") & value.isNotNull()
    elif kind == "string":
        ok = raw_type == "STRING"
        value = F.try_variant_get(v, path, "string")
    elif kind == "boolean":
        ok = raw_type == "BOOLEAN"
        value = F.try_variant_get(v, path, "boolean")
    else:  # integer array
        arr = F.try_variant_get(v, path, "array<bigint>")
        empty = (raw_type == "ARRAY<VOID>") & (F.size(arr) == 0)
        ok = empty | ((raw_type == "ARRAY<BIGINT>") & ~F.exists(arr, lambda x: x.isNull()))
        value = F.when(F.size(arr) > 0, arr)
    bad = present & ~ok
    return F.when(present & ok, value), bad


def decode_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """``df`` plus the 13 item columns decoded from ``body``, ``clean`` and
    ``reason``.

    ``reason`` is NULL for a clean body, else ``not_json`` (not one complete
    JSON object, NULL and the text ``null`` included), ``no_id`` (no integer
    id) or ``bad_value`` (a known key with the wrong type or out of range).
    A body that is not an object gives NULL in all 13 columns.

    The work is staged so that each row's JSON is parsed once and each key's
    type looked up once: parse to a VARIANT column, derive the key types as
    columns, then build values and flags from those columns.  All of it stays
    in the JVM.
    """
    keep = df.columns
    parsed = df.withColumn("_v", whole_json(F.col(body)))
    typed = parsed.select(
        *keep, "_v",
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT<"), F.lit(False)).alias("_obj"),
        *[_key_type(F.col("_v"), k).alias(f"_t_{k}") for k in POSTS_COLUMNS],
    )
    v, is_object = F.col("_v"), F.col("_obj")
    values, bads = {}, []
    for key in POSTS_COLUMNS:
        value, bad = _field(v, key, F.col(f"_t_{key}"))
        values[key] = F.when(is_object, value).cast(POSTS_SCHEMA[key].dataType).alias(key)
        bads.append(F.coalesce(bad, F.lit(False)))
    any_bad = bads[0]
    for b in bads[1:]:
        any_bad = any_bad | b
    id_ok = (F.col("_t_id") == "BIGINT") & F.try_variant_get(v, "$.id", "bigint").isNotNull()
    reason = (F.when(~is_object, F.lit(NOT_JSON))
              .when(~id_ok, F.lit(NO_ID))
              .when(any_bad, F.lit(BAD_VALUE)))
    # One struct per row, unpacked by a generator: filters on the decoded
    # columns then stay above it instead of being rewritten into the decode
    # expressions, which keeps planning time flat.
    decoded = F.struct(*keep, *values.values(), reason.alias("reason"))
    out = typed.select(F.inline(F.array(decoded)))
    return out.withColumn("clean", F.col("reason").isNull())
