"""Attention that linked pages get: submissions and mentions in texts."""

from __future__ import annotations

from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType

HREF = r'(?i)<a\s(?:[^>]*?\s)?href\s*=\s*"([^"]*)"'


@F.pandas_udf(ArrayType(StringType()))
def _unescaped(links: pd.Series) -> pd.Series:
    return links.map(lambda own: [unescape(link) for link in own])


def page_of(link: Column) -> Column:
    """The page that an http(s) link leads to, or NULL for other links and those without a host.

    Scheme, fragment, ``utm_`` parameters, slashes at the end and a leading ``www.`` are
    dropped, and the host is lower-cased."""
    rest = F.regexp_replace(F.regexp_replace(link, r"^(?i)https?://", ""), r"(?s)#.*\z", "")
    mark = F.instr(rest, "?")
    parameters = F.filter(F.split(F.substring(rest, mark + 1, F.length(rest)), "&", -1), lambda p: ~p.startswith("utm_"))
    tidy = F.when(mark > 0, F.concat(F.substring(rest, F.lit(1), mark), F.array_join(parameters, "&"))).otherwise(rest)
    tidy = F.regexp_replace(F.regexp_replace(tidy, r"\?\z", ""), r"/+\z", "")
    host = F.regexp_extract(tidy, r"^([^/?]*)", 1)
    named = F.regexp_replace(F.lower(host), r"^www\.", "")
    page = F.concat(named, F.substring(tidy, F.length(host) + 1, F.length(tidy)))
    return F.when(link.rlike(r"^(?i)https?://") & (named != ""), page)


def link_coverage(items: DataFrame) -> DataFrame:
    """(page, submissions, mentions, authors, first_id) from ``items`` (id, by, url, text).

    An item submits its url and mentions the links of its text, each page once.  ``authors``
    counts everyone who did either, and ``first_id`` is the earliest such item."""
    hrefs = F.coalesce(F.regexp_extract_all("text", F.lit(HREF), 1), F.array().cast("array<string>"))
    has_links = F.coalesce(F.contains(F.lower("text"), F.lit("href")), F.lit(False))
    # Only texts with links visit the Python workers.
    mentioned = items.filter(has_links).select("id", "by", _unescaped(hrefs).alias("links"))
    mentioned = mentioned.select("id", "by", F.explode(F.array_distinct(F.transform("links", page_of))).alias("page"), F.lit(0).alias("submitted"))
    submitted = items.select("id", "by", page_of(F.col("url")).alias("page"), F.lit(1).alias("submitted"))
    return submitted.union(mentioned).filter("page is not null").groupBy("page").agg(
        F.sum("submitted").alias("submissions"), F.sum(1 - F.col("submitted")).alias("mentions"),
        F.count_distinct("by").alias("authors"), F.min("id").alias("first_id"))
