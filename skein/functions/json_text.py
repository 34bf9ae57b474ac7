"""Parsing of text that must be exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def whole_json(text: Column) -> Column:
    """The VARIANT value of ``text``; NULL unless it is one complete JSON value.

    Spark's parser stops after the first value, so the text is parsed inside an array,
    which shows a second value.  Only a "]" after the first value can end that array early;
    texts that may have one are parsed inside an object as well, which shows it.  White space
    around the value is allowed."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    # An object ends with a "}", so what comes before the first one lies within it.
    after = F.when(F.ltrim(text).startswith("{"), F.substr(text, F.instr(text, "}"))).otherwise(text)
    whole = F.when(F.contains(after, F.lit("]")), keyed.isNotNull()).otherwise(F.lit(True))
    return F.when(single & whole, F.try_variant_get(listed, "$[0]", "variant"))
