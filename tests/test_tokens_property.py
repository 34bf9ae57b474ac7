"""Tokens from Spark equal a plain-Python reading of the same rules on
generated HTML-like text (tags, entities, language names, non-ASCII)."""

from __future__ import annotations

import html
import re
from html.entities import html5

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from skein.functions.text import TOKEN_PATTERN, item_tokens

PIECES = ["C++", "c#", "F#", "JavaScript", "java", "Go", " ", "<p>", "<i>", "</i>", "<a href=\"x\">",
          "<", ">", "&amp;", "&quot;", "&#x27;", "&#x2F;", "&#43;", "&#x23;", "&#67;", "&eacute;",
          "&nbsp;", "&bogus;", "&ampD", "&scaron;", "&#8490;", "&#x0000130;", "&#1;", "&#99999999;", "&#65", "&notit;", "&", "&#;", "&amp;#x27;", "é", "日本", "Ünïcode", "x86", "2024",
          "node.js", "a+b", "##", "\n", "\t", "—"]

def python_tokens(s: str | None) -> list[str]:
    if s is None:
        return []
    return re.findall(TOKEN_PATTERN, html.unescape(re.sub(r"<[^>]*>", " ", s)).lower())


texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=40, max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(titles=texts, bodies=texts)
def test_tokens_match_python_rules(spark, titles, bodies):
    rows = list(zip(titles, bodies)) + [(None, "only body"), ("only title", None)]
    df = spark.createDataFrame(rows, "title string, text string")
    got = [r[0] for r in df.select(item_tokens(F.col("title"), F.col("text"))).collect()]
    want = [python_tokens(t) + python_tokens(b) for t, b in rows]
    assert got == want


def test_every_entity_name(spark):
    """Each name HTML defines, between letters and alone, decodes as the standard says."""
    texts = [f"a&{name}b &{name} c&{name}" for name in html5]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(item_tokens(F.lit(None).cast("string"), F.col("text"))).collect()]
    assert got == [python_tokens(t) for t in texts]
