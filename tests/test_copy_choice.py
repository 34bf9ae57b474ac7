"""Choosing one copy per id without moving bodies gives the expected rows, also where
copies tie and where a word list is too long to embed."""

from __future__ import annotations

import os
from functools import partial

import pytest

from skein.plans import analysis
from tests.conftest import assert_same_rows, data_root, duck


def popularity_by_join(spark, folder):
    return analysis.analytics.language_popularity_of(analysis.language_mentions(spark, folder, embedded=0))


CASES = {
    "term_frequency": (analysis.term_frequency, analysis.TERM_FREQUENCY_SQL),
    "term_frequency_by_join": (partial(analysis.term_frequency, embedded=0), analysis.TERM_FREQUENCY_SQL),
    "language_popularity": (analysis.language_popularity, analysis.LANGUAGE_POPULARITY_SQL),
    "language_popularity_by_join": (popularity_by_join, analysis.LANGUAGE_POPULARITY_SQL),
    "language_trend": (analysis.language_trend, analysis.LANGUAGE_TREND_SQL),
    "approx_top_tokens": (analysis.approx_top_tokens, analysis.APPROX_TOP_TOKENS_SQL),
    "top_users": (analysis.top_users, analysis.TOP_USERS_SQL),
    "weekly_rhythm": (analysis.weekly_rhythm, analysis.WEEKLY_RHYTHM_SQL),
    "popular_categories": (analysis.popular_categories, analysis.POPULAR_CATEGORIES_SQL),
    "category_share_by_month": (analysis.category_share_by_month, analysis.CATEGORY_SHARE_BY_MONTH_SQL),
    "top_stories_per_month": (analysis.top_stories_per_month, analysis.TOP_STORIES_PER_MONTH_SQL),
    "poll_results": (analysis.poll_results, analysis.POLL_RESULTS_SQL),
    "reply_pairs": (analysis.reply_pairs, analysis.REPLY_PAIRS_SQL),
}


@pytest.mark.parametrize("archive_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, archive_name, name):
    folder, (job, sql) = os.path.join(data_root(), archive_name), CASES[name]
    assert_same_rows(job(spark, folder), duck(folder), sql, f"{name}@{archive_name}")
