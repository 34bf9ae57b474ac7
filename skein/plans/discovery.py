"""Jobs that find things in the archive: search, new words, linked pages and past versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import emerging, history, links, search
from skein.operators.merged import merged_items
from skein.plans.sql_fragments import ITEM_TOKENS_SQL, PARSED_CTE, tokens_sql
from skein.session import work_path
from skein.sources.tables import Archive


def search_posts(spark: SparkSession, data_dir: str, queries: DataFrame | None = None, index: str | None = None) -> DataFrame:
    """The ten items that match each of ``queries`` (term) best, by default the tracked terms.

    ``index`` names the folder of an index that ``search.build_index`` wrote; without it a
    new one of all items is built."""
    archive = Archive(spark, data_dir)
    if index is None:
        index = work_path(spark, "search-index")
        search.build_index(merged_items(archive.posts(), ["title", "text"]), index)
    return search.search(spark, index, archive.watch_terms() if queries is None else queries)


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words per month whose use jumps most against all earlier months."""
    return emerging.emerging_terms(merged_items(Archive(spark, data_dir).posts(), ["time", "title", "text"]))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions, mentions and people for every page that items link to."""
    return links.link_coverage(merged_items(Archive(spark, data_dir).posts(), ["by", "url", "text"]))


def item_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every observed version of each item, written to the new folder ``table`` and read from there."""
    path = table or work_path(spark, "item-history")
    history.item_history(Archive(spark, data_dir).fetch_log()).write.parquet(path)
    return spark.read.parquet(path)


# --- expected-result SQL (DuckDB) stating the results of the jobs above ---------

MERGED_CTE = """
merged AS (
  SELECT id, min("by") AS "by", min("time") AS "time", min(title) AS title, min("text") AS "text", min(url) AS url
  FROM posts GROUP BY id HAVING NOT coalesce(bool_or(deleted), false) AND NOT coalesce(bool_or(dead), false)
)"""

SEARCH_POSTS_SQL = f"""
WITH {MERGED_CTE},
items AS (SELECT id, {ITEM_TOKENS_SQL} AS toks FROM merged),
totals AS (SELECT count(*) AS items, avg(len(toks)) AS average FROM items WHERE len(toks) > 0),
counts AS (SELECT id, length, token, count(*) AS f FROM (SELECT id, len(toks) AS length, unnest(toks) AS token FROM items) GROUP BY ALL),
holders AS (SELECT token, count(*) AS n FROM counts GROUP BY token),
wanted AS (SELECT DISTINCT term, unnest({tokens_sql('term')}) AS token FROM watch_terms),
scored AS (
  SELECT term, id, sum(ln(1 + (items - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE)) * 2.2::DOUBLE * f / (f + 0.3::DOUBLE + 0.9::DOUBLE * length / average)
                       ORDER BY token) AS score
  FROM wanted JOIN counts USING (token) JOIN holders USING (token), totals GROUP BY term, id
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY round(score, 9) DESC, id) AS INTEGER) AS rank, id, score
FROM scored QUALIFY rank <= 10"""

EMERGING_TERMS_SQL = f"""
WITH {MERGED_CTE},
dated AS (SELECT *, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER)) AS DATE) AS month
          FROM merged WHERE "time" IS NOT NULL),
months AS (SELECT month, count(*) AS n, sum(count(*)) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM dated GROUP BY month),
held AS (SELECT month, token, count(*) AS a FROM (SELECT month, unnest(list_distinct({ITEM_TOKENS_SQL})) AS token FROM dated) GROUP BY ALL),
summed AS (SELECT h.month, h.token, h.a::DOUBLE AS a, coalesce(sum(e.a), 0)::DOUBLE AS b
           FROM held h LEFT JOIN held e ON e.token = h.token AND e.month < h.month WHERE h.a >= 5 GROUP BY ALL),
shares AS (SELECT *, (a + b) / (n + m) AS s FROM summed JOIN months USING (month) WHERE m > 0 AND a / n > b / m),
scored AS (SELECT *, 2 * (a * ln(a / (n * s)) + CASE WHEN b > 0 THEN b * ln(b / (m * s)) ELSE 0 END) AS score FROM shares)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY score DESC, token) AS INTEGER) AS rank, token,
       CAST(a AS BIGINT) AS items, CAST(b AS BIGINT) AS earlier_items, score
FROM scored QUALIFY rank <= 20"""

# Decodes the entities that occur in the archive's links.
LINK_COVERAGE_SQL = rf"""
WITH {MERGED_CTE},
mentioned AS (SELECT id, "by", unnest(regexp_extract_all("text", '(?i)<a\s(?:[^>]*?\s)?href\s*=\s*"([^"]*)"', 1)) AS link FROM merged),
links AS (
  SELECT id, "by", url AS link, 'submitted' AS how FROM merged
  UNION ALL SELECT id, "by", replace(replace(replace(link, '&#x2F;', '/'), '&#x27;', ''''), '&amp;', '&'), 'mentioned' FROM mentioned
),
rests AS (SELECT *, regexp_replace(regexp_replace(link, '^https?://', '', 'i'), '#.*$', '', 's') AS rest FROM links
          WHERE regexp_matches(link, '^https?://', 'i')),
cleaned AS (SELECT *, rtrim(regexp_replace(CASE WHEN contains(rest, '?') THEN split_part(rest, '?', 1) || '?' || coalesce(array_to_string(
            list_filter(string_split(substr(rest, instr(rest, '?') + 1), '&'), lambda p: NOT starts_with(p, 'utm_')), '&'), '')
            ELSE rest END, '\?$', ''), '/') AS tidy FROM rests),
pages AS (SELECT *, regexp_extract(tidy, '^[^/?]*') AS host, regexp_replace(lower(regexp_extract(tidy, '^[^/?]*')), '^www\.', '') AS named FROM cleaned)
SELECT named || substr(tidy, length(host) + 1) AS page, count(DISTINCT id) FILTER (WHERE how = 'submitted') AS submissions,
       count(DISTINCT id) FILTER (WHERE how = 'mentioned') AS mentions, count(DISTINCT "by") AS authors, min(id) AS first_id
FROM pages WHERE named <> '' GROUP BY 1"""

ITEM_HISTORY_SQL = f"""
WITH {PARSED_CTE},
seen AS (SELECT *, coalesce(finished_at, started_at) AS seen FROM valid),
marked AS (
  SELECT *, lag(v) OVER w IS DISTINCT FROM v AS starts FROM (
    SELECT *, struct_pack(a := type, b := "by", c := "time", d := "text", e := url, f := title, g := score, h := descendants,
                          i := parent, j := kids, k := deleted, l := dead) AS v FROM seen)
  WINDOW w AS (PARTITION BY id ORDER BY seen NULLS FIRST, started_at NULLS FIRST, body)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, seen AS valid_from, lead(seen) OVER w AS valid_to,
       type, "by", "time", "text", url, title, score, descendants, parent, kids, deleted, dead
FROM marked WHERE starts
WINDOW w AS (PARTITION BY id ORDER BY seen NULLS FIRST, started_at NULLS FIRST, body)"""
