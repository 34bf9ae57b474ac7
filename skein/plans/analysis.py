"""Topic, author and site analyses over the stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from skein.operators import analytics, approx, threads
from skein.operators.canonical import canonical_items
from skein.plans.sql_fragments import (
    ALIAS_MENTIONS_CTE, CATEGORY_SQL, ITEM_TOKENS_SQL, LIVE_ITEMS_CTE, TOKENS_CTE,
)
from skein.sources.tables import Archive


def _items(spark: SparkSession, data_dir: str, columns: list[str],
           derived: dict[str, Column] | None = None) -> DataFrame:
    """The archive's live items with the ``columns`` that the caller reads and the
    ``derived`` ones, so that the choice between copies moves no bodies."""
    return canonical_items(Archive(spark, data_dir).posts(), columns, derived)


def term_frequency(spark: SparkSession, data_dir: str,
                   embedded: int = analytics.EMBEDDED_LIST_MAX) -> DataFrame:
    """Occurrences of each tracked term, and items using it, per month.  Up to
    ``embedded`` terms are matched in each stored copy before the shuffle that
    picks one copy per id, so only the matches move, not the bodies."""
    archive = Archive(spark, data_dir)
    wanted = analytics.embedded_tokens(analytics.tracked_terms(archive.watch_terms()), "term", embedded)
    if wanted is None:
        return analytics.term_frequency(canonical_items(archive.posts()), archive.watch_terms())
    return analytics.term_frequency_from_hits(
        canonical_items(archive.posts(), ["time"], analytics.token_counts(wanted)))


def language_mentions(spark: SparkSession, data_dir: str,
                      embedded: int = analytics.EMBEDDED_LIST_MAX) -> DataFrame:
    """(id, month, language) for each language a live item mentions; up to
    ``embedded`` alias tokens are matched in each copy before one is chosen per id."""
    archive = Archive(spark, data_dir)
    aliases = archive.language_aliases()
    wanted = analytics.embedded_tokens(analytics.alias_table(aliases), "token", embedded)
    if wanted is None:
        return analytics.language_mentions(canonical_items(archive.posts()), aliases)
    items = canonical_items(archive.posts(), ["time"], {"hits": analytics.token_hits(wanted)})
    return analytics.language_mentions_from_hits(items, aliases)


def language_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of the month's mentions and its rank, per month."""
    return analytics.language_popularity_of(language_mentions(spark, data_dir))


def language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each language's monthly share (0 in months it is not mentioned)."""
    return analytics.language_trend_of(language_mentions(spark, data_dir))


def language_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items mentioning both languages of a pair."""
    return analytics.language_cooccurrence_of(language_mentions(spark, data_dir))


def thread_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages mentioned in each story's thread (the story and all its stored replies)."""
    posts = Archive(spark, data_dir).posts()
    roots = threads.thread_roots(posts)
    stories = threads.ids_with_type(posts, "story")
    return analytics.thread_languages(language_mentions(spark, data_dir), roots, stories)


def popular_categories(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Count and total score by category among the k highest-scoring posts."""
    return analytics.popular_categories(
        _items(spark, data_dir, ["type", "score"], {"category": analytics.post_category()}), k)


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of post categories (job, poll, ask, show, link, text) per month."""
    return analytics.category_share_by_month(
        _items(spark, data_dir, ["type"], {"category": analytics.post_category()}))


def top_stories_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring stories of each month; only their titles are read."""
    top = analytics.top_stories_per_month(_items(spark, data_dir, ["type", "score"]))
    copies = Archive(spark, data_dir).posts().join(top.select("id"), "id", "left_semi")
    return top.join(canonical_items(copies).select("id", "title"), "id").select("month", "rank", "id", "score", "title")


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 hosts most linked by stories, with their total score."""
    return analytics.top_domains(_items(spark, data_dir, ["type", "url", "score"]))


def top_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k authors with the highest total score."""
    return analytics.top_users(_items(spark, data_dir, ["by", "score"]), k)


def author_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, stories, comments and score gained per author and month."""
    return analytics.author_monthly_activity(_items(spark, data_dir, ["by", "type", "score"]))


def new_authors_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose first item falls in each month, and authors active in it."""
    return analytics.new_authors_per_month(_items(spark, data_dir, ["by"]))


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items by type, UTC weekday and hour."""
    return analytics.weekly_rhythm(_items(spark, data_dir, ["type"]))


def posts_by_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stored items by type, with deleted and dead ones counted."""
    return analytics.posts_by_type_month(Archive(spark, data_dir).posts())


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per month (HyperLogLog)."""
    return approx.approx_active_authors(_items(spark, data_dir, ["by"]))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per type."""
    return approx.approx_score_quantiles(_items(spark, data_dir, ["type", "score"]))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request count and approximate latency percentiles per worker."""
    return approx.approx_latency_quantiles(Archive(spark, data_dir).fetch_log())


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 tokens used by most items, to discover terms worth tracking."""
    return approx.top_tokens(_items(spark, data_dir, ["time"], {"tokens": approx.distinct_tokens()}))


def approx_distinct_threads_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct threads per author with at least 100 items."""
    return approx.approx_distinct_threads_per_author(
        _items(spark, data_dir, ["by", "type", "parent"]))


def poll_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote share and rank of each option within its poll."""
    return analytics.poll_results(_items(spark, data_dir, ["type", "score", "parent"]))


def reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each author replied directly to each other author."""
    return analytics.reply_pairs(_items(spark, data_dir, ["by", "parent"]))


# --- expected-result SQL (DuckDB) stating the results of the jobs above ---------


TERM_FREQUENCY_SQL = f"""
WITH {LIVE_ITEMS_CTE}, {TOKENS_CTE},
terms AS (SELECT DISTINCT lower(trim(term)) AS term FROM watch_terms)
SELECT month, t.term, count(*)::BIGINT AS occurrences, count(DISTINCT id)::BIGINT AS items
FROM toks JOIN terms t ON toks.token = t.term
GROUP BY month, t.term
"""

LANGUAGE_POPULARITY_SQL = f"""
WITH {LIVE_ITEMS_CTE}, {TOKENS_CTE}, {ALIAS_MENTIONS_CTE},
per AS (SELECT month, language, count(*) AS mentions FROM mentions GROUP BY 1, 2)
SELECT month, language, mentions::BIGINT AS mentions,
       mentions / sum(mentions) OVER (PARTITION BY month) AS share,
       dense_rank() OVER (PARTITION BY month ORDER BY mentions DESC)::INTEGER AS rank
FROM per
"""

LANGUAGE_TREND_SQL = f"""
WITH {LIVE_ITEMS_CTE}, {TOKENS_CTE}, {ALIAS_MENTIONS_CTE},
per AS (SELECT month, language, count(*) AS mentions FROM mentions GROUP BY 1, 2),
shares AS (SELECT month, language, mentions / sum(mentions) OVER (PARTITION BY month) AS share FROM per),
months AS (SELECT DISTINCT month FROM shares),
langs AS (SELECT DISTINCT language FROM shares),
filled AS (
  SELECT l.language, coalesce(s.share, 0) AS share,
         (year(m.month) - 2023) * 12 + month(m.month) - 1 AS x
  FROM langs l CROSS JOIN months m
  LEFT JOIN shares s ON s.language = l.language AND s.month = m.month
)
SELECT language, count(*)::BIGINT AS months, regr_slope(share, x) AS slope FROM filled GROUP BY language
"""

LANGUAGE_COOCCURRENCE_SQL = f"""
WITH {LIVE_ITEMS_CTE}, {TOKENS_CTE}, {ALIAS_MENTIONS_CTE}
SELECT a.language AS language_a, b.language AS language_b, count(*)::BIGINT AS items
FROM mentions a JOIN mentions b ON a.id = b.id AND a.language < b.language
GROUP BY 1, 2
"""

POPULAR_CATEGORIES_SQL = f"""
WITH {LIVE_ITEMS_CTE},
top AS (SELECT * FROM live WHERE type IN ('story', 'job', 'poll') AND score IS NOT NULL
        ORDER BY score DESC, id LIMIT 1000)
SELECT {CATEGORY_SQL} AS category, count(*)::BIGINT AS posts, sum(score)::BIGINT AS total_score
FROM top GROUP BY 1
"""

CATEGORY_SHARE_BY_MONTH_SQL = f"""
WITH {LIVE_ITEMS_CTE},
per AS (SELECT month, {CATEGORY_SQL} AS category, count(*) AS posts FROM live
        WHERE type IN ('story', 'job', 'poll') GROUP BY 1, 2)
SELECT month, category, posts::BIGINT AS posts, posts / sum(posts) OVER (PARTITION BY month) AS share FROM per
"""

TOP_STORIES_PER_MONTH_SQL = f"""
WITH {LIVE_ITEMS_CTE},
r AS (SELECT month, id, score, title,
             row_number() OVER (PARTITION BY month ORDER BY score DESC, id) AS rank
      FROM live WHERE type = 'story' AND score IS NOT NULL)
SELECT month, rank::INTEGER AS rank, id, score, title FROM r WHERE rank <= 10
"""

TOP_DOMAINS_SQL = f"""
WITH {LIVE_ITEMS_CTE},
s AS (SELECT regexp_replace(regexp_replace(lower(regexp_extract(url, '^(?i)https?://([^/?#]*)', 1)),
             ':[0-9]*$', ''), '^www\\.', '') AS host, score
      FROM live WHERE type = 'story' AND regexp_matches(url, '^(?i)https?://'))
SELECT host, count(*)::BIGINT AS stories, sum(score)::BIGINT AS total_score FROM s
GROUP BY host ORDER BY stories DESC, host LIMIT 100
"""

TOP_USERS_SQL = f"""
WITH {LIVE_ITEMS_CTE},
t AS (SELECT "by", sum(score)::BIGINT AS total_score FROM live
      WHERE "by" IS NOT NULL AND score IS NOT NULL GROUP BY 1)
SELECT "by", total_score, row_number() OVER (ORDER BY total_score DESC, "by")::INTEGER AS rank
FROM t ORDER BY total_score DESC, "by" LIMIT 100
"""

AUTHOR_MONTHLY_ACTIVITY_SQL = f"""
WITH {LIVE_ITEMS_CTE}
SELECT "by", month, count(*)::BIGINT AS items,
       count(*) FILTER (WHERE type = 'story')::BIGINT AS stories,
       count(*) FILTER (WHERE type = 'comment')::BIGINT AS comments,
       coalesce(sum(score), 0)::BIGINT AS total_score
FROM live WHERE "by" IS NOT NULL GROUP BY 1, 2
"""

NEW_AUTHORS_PER_MONTH_SQL = f"""
WITH {LIVE_ITEMS_CTE},
active AS (SELECT DISTINCT "by", month FROM live WHERE "by" IS NOT NULL),
firsts AS (SELECT "by", min(month) AS first FROM active GROUP BY 1)
SELECT month, count(*) FILTER (WHERE month = first)::BIGINT AS new_authors,
       count(*)::BIGINT AS active_authors
FROM active JOIN firsts USING ("by") GROUP BY month
HAVING count(*) FILTER (WHERE month = first) > 0
"""

WEEKLY_RHYTHM_SQL = f"""
WITH {LIVE_ITEMS_CTE}
SELECT type, CAST(((floor("time" / 86400) + 3) % 7 + 7) % 7 + 1 AS INTEGER) AS weekday,
       CAST(floor(((("time" % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour,
       count(*)::BIGINT AS items
FROM live GROUP BY 1, 2, 3
"""

POSTS_BY_TYPE_MONTH_SQL = """
WITH one AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "time", type NULLS LAST, coalesce(deleted, false) DESC,
         coalesce(dead, false) DESC) AS rn FROM posts WHERE "time" IS NOT NULL
)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER)) AS DATE) AS month,
       type, count(*)::BIGINT AS items, count(*) FILTER (WHERE deleted)::BIGINT AS deleted,
       count(*) FILTER (WHERE dead)::BIGINT AS dead
FROM one WHERE rn = 1 GROUP BY 1, 2
"""

APPROX_ACTIVE_AUTHORS_SQL = f"""
WITH {LIVE_ITEMS_CTE}
SELECT month, count(DISTINCT "by")::BIGINT AS active_authors FROM live GROUP BY month
"""

APPROX_TOP_TOKENS_SQL = f"""
WITH {LIVE_ITEMS_CTE},
d AS (SELECT DISTINCT id, unnest({ITEM_TOKENS_SQL}) AS token FROM live)
SELECT token, count(*)::BIGINT AS items FROM d GROUP BY token ORDER BY items DESC, token LIMIT 100
"""

POLL_RESULTS_SQL = f"""
WITH {LIVE_ITEMS_CTE},
opts AS (SELECT o.parent AS poll_id, o.id AS option_id, o.score FROM live o
         JOIN live p ON p.id = o.parent AND p.type = 'poll'
         WHERE o.type = 'pollopt' AND o.score IS NOT NULL)
SELECT poll_id, option_id, score,
       CASE WHEN sum(score) OVER (PARTITION BY poll_id) <> 0
            THEN score / sum(score) OVER (PARTITION BY poll_id) END AS share,
       dense_rank() OVER (PARTITION BY poll_id ORDER BY score DESC)::INTEGER AS rank
FROM opts
"""

REPLY_PAIRS_SQL = f"""
WITH {LIVE_ITEMS_CTE}
SELECT r."by" AS replier, p."by" AS parent_author, count(*)::BIGINT AS replies
FROM live r JOIN live p ON r.parent = p.id
WHERE r."by" <> p."by"
GROUP BY 1, 2
"""
