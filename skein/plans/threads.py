"""Reply-thread questions over the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skein.operators import influence, threads
from skein.operators import reading_order as order
from skein.plans.sql_fragments import POST_COLUMNS_SQL
from skein.sources.tables import Archive


def default_thread_item(posts: DataFrame, story_only: bool = False) -> int | None:
    """Smallest id (of a story, if asked) whose kids list has 3+ elements."""
    rows = posts.filter(F.size("kids") >= 3)
    if story_only:
        rows = rows.filter(F.col("type") == "story")
    return rows.agg(F.min("id").alias("id")).first()["id"]


def children_query(spark: SparkSession, data_dir: str, item_id: int | None = None) -> DataFrame:
    """Stored rows of the direct replies listed in one item's kids."""
    posts = Archive(spark, data_dir).posts()
    item_id = item_id if item_id is not None else default_thread_item(posts)
    if item_id is None:
        return posts.limit(0)
    return threads.children_of(posts, item_id)


def children_by_parent(spark: SparkSession, data_dir: str, item_id: int | None = None) -> DataFrame:
    """Stored rows whose parent is the item."""
    posts = Archive(spark, data_dir).posts()
    item_id = item_id if item_id is not None else default_thread_item(posts)
    if item_id is None:
        return posts.limit(0)
    return threads.children_by_parent(posts, item_id)


def kid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per listed reply: parent_id, position, kid_id."""
    return threads.kid_edges(Archive(spark, data_dir).posts())


def kids_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item with replies: how many listed replies are stored."""
    return threads.kids_coverage(Archive(spark, data_dir).posts())


def reply_link_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply links recorded only on one side (kids or parent)."""
    return threads.reply_link_mismatch(Archive(spark, data_dir).posts())


def dangling_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored replies whose parent item is not stored."""
    return threads.dangling_parents(Archive(spark, data_dir).posts())


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root of every stored item's thread and its depth below it."""
    return threads.thread_roots(Archive(spark, data_dir).posts())


def thread_of(spark: SparkSession, data_dir: str, item_id: int | None = None) -> DataFrame:
    """The whole stored reply tree under one item, with depths."""
    posts = Archive(spark, data_dir).posts()
    item_id = item_id if item_id is not None else default_thread_item(posts, story_only=True)
    if item_id is None:
        return spark.createDataFrame([], "id long, depth int")
    return threads.thread_of(posts, item_id)


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored replies under each story or poll against the reported count."""
    posts = Archive(spark, data_dir).posts()
    return threads.thread_sizes(posts, threads.thread_roots(posts))


def thread_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per depth below their thread root."""
    posts = Archive(spark, data_dir).posts()
    return threads.depth_histogram(threads.thread_roots(posts))


def reply_depth_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per depth below their thread root, split by the root's type."""
    posts = Archive(spark, data_dir).posts()
    return threads.depth_by_root_type(posts, threads.thread_roots(posts))


def busiest_threads(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 stories with the most stored replies at all depths."""
    posts = Archive(spark, data_dir).posts()
    return threads.busiest_threads(posts, threads.thread_roots(posts), k)


def first_reply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from a story's posting to its first stored reply."""
    return threads.first_reply_delay(Archive(spark, data_dir).posts())


def reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored item's place in its discussion as a reader sees it."""
    return order.reading_order(Archive(spark, data_dir).posts())


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by the discussion they draw: votes received from repliers and influence."""
    return influence.author_influence(influence.reply_votes(Archive(spark, data_dir).posts()))


# --- expected-result SQL (DuckDB) stating the results of the jobs above ---------

DEFAULT_ITEM_SQL = "(SELECT min(id) FROM posts WHERE len(kids) >= 3)"
DEFAULT_STORY_SQL = "(SELECT min(id) FROM posts WHERE type = 'story' AND len(kids) >= 3)"

CHILDREN_QUERY_SQL = f"""
SELECT {POST_COLUMNS_SQL} FROM posts
WHERE id IN (SELECT unnest(kids) FROM posts WHERE id = {DEFAULT_ITEM_SQL} AND kids IS NOT NULL)
"""

CHILDREN_BY_PARENT_SQL = f"SELECT {POST_COLUMNS_SQL} FROM posts WHERE parent = {DEFAULT_ITEM_SQL}"

KID_EDGES_SQL = """
SELECT id AS parent_id, CAST(generate_subscripts(kids, 1) - 1 AS INTEGER) AS position, unnest(kids) AS kid_id
FROM posts WHERE kids IS NOT NULL
"""

KIDS_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT id, unnest(kids) AS kid FROM posts WHERE len(kids) > 0),
s AS (SELECT DISTINCT id AS kid FROM posts)
SELECT e.id, count(*)::BIGINT AS listed, count(s.kid)::BIGINT AS stored,
       (count(*) - count(s.kid))::BIGINT AS missing
FROM e LEFT JOIN s USING (kid) GROUP BY e.id
"""

REPLY_LINK_MISMATCH_SQL = """
WITH a AS (SELECT DISTINCT id AS parent_id, unnest(kids) AS child_id FROM posts),
b AS (SELECT DISTINCT parent AS parent_id, id AS child_id FROM posts WHERE parent IS NOT NULL),
s AS (SELECT DISTINCT id FROM posts),
one AS (
  SELECT parent_id, child_id, 'kids_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
  UNION ALL
  SELECT parent_id, child_id, 'parent_only' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
)
SELECT * FROM one WHERE parent_id IN (SELECT id FROM s) AND child_id IN (SELECT id FROM s)
"""

DANGLING_PARENTS_SQL = """
SELECT DISTINCT id, parent FROM posts
WHERE parent IS NOT NULL AND parent NOT IN (SELECT id FROM posts)
"""

FIRST_REPLY_DELAY_SQL = """
WITH st AS (SELECT DISTINCT id FROM posts WHERE type = 'story' AND "time" IS NOT NULL),
t0 AS (SELECT id, min("time") AS t0 FROM posts WHERE "time" IS NOT NULL GROUP BY id),
r AS (SELECT parent AS id, min("time") AS t1, count(DISTINCT id) AS replies FROM posts
      WHERE parent IS NOT NULL AND "time" IS NOT NULL GROUP BY parent)
SELECT id, (t1 - t0)::BIGINT AS first_reply_seconds, replies::BIGINT AS replies
FROM st JOIN t0 USING (id) JOIN r USING (id)
"""

THREAD_ROOTS_SQL = """
WITH RECURSIVE nodes AS (SELECT id, min(parent) AS parent FROM posts GROUP BY id),
links AS (
  SELECT n.id, CASE WHEN n.parent IN (SELECT id FROM nodes) THEN n.parent END AS parent FROM nodes n
),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM links
  UNION ALL
  SELECT w.id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.id = w.cur
  WHERE l.parent IS NOT NULL AND w.depth < 300
),
ends AS (SELECT w.id, w.cur AS root_id, w.depth FROM walk w JOIN links l ON l.id = w.cur WHERE l.parent IS NULL)
SELECT l.id, e.root_id, CAST(e.depth AS INTEGER) AS depth FROM links l LEFT JOIN ends e USING (id)
"""

THREAD_DEPTH_HISTOGRAM_SQL = f"""
WITH r AS ({THREAD_ROOTS_SQL})
SELECT depth, count(*)::BIGINT AS items FROM r WHERE depth IS NOT NULL GROUP BY depth
"""

THREAD_SIZES_SQL = f"""
WITH r AS ({THREAD_ROOTS_SQL}),
per AS (SELECT id, bool_or(type = 'pollopt') AS is_opt, bool_or(type IN ('story', 'poll')) AS is_head,
               max(descendants) AS reported FROM posts GROUP BY id),
c AS (SELECT r.root_id AS id, count(*) AS computed FROM r JOIN per USING (id)
      WHERE r.root_id IS NOT NULL AND r.id <> r.root_id AND NOT coalesce(per.is_opt, false) GROUP BY r.root_id)
SELECT p.id, coalesce(c.computed, 0)::BIGINT AS computed, p.reported,
       (p.reported - coalesce(c.computed, 0))::BIGINT AS gap
FROM per p LEFT JOIN c USING (id) WHERE p.is_head
"""

BUSIEST_THREADS_SQL = f"""
WITH r AS ({THREAD_ROOTS_SQL}),
st AS (SELECT id, min(title) AS title FROM posts GROUP BY id HAVING bool_or(type = 'story')),
c AS (SELECT root_id AS id, count(*) AS replies FROM r WHERE root_id IS NOT NULL AND id <> root_id GROUP BY 1),
top AS (SELECT st.id, coalesce(c.replies, 0)::BIGINT AS replies, st.title FROM st LEFT JOIN c USING (id)
        ORDER BY replies DESC, id LIMIT 100)
SELECT id, replies, title, row_number() OVER (ORDER BY replies DESC, id)::INTEGER AS rank FROM top
"""

THREAD_OF_SQL = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT parent, id FROM posts WHERE parent IS NOT NULL),
walk(id, depth) AS (
  SELECT id, 1 FROM edges WHERE parent = {DEFAULT_STORY_SQL}
  UNION
  SELECT e.id, w.depth + 1 FROM walk w JOIN edges e ON e.parent = w.id WHERE w.depth < 300
)
SELECT id, CAST(min(depth) AS INTEGER) AS depth FROM walk WHERE id <> {DEFAULT_STORY_SQL} GROUP BY id
"""

REPLY_DEPTH_BY_TYPE_SQL = f"""
WITH r AS ({THREAD_ROOTS_SQL}),
t AS (SELECT id AS root_id, min(type) AS root_type FROM posts GROUP BY id)
SELECT t.root_type, r.depth, count(*)::BIGINT AS items
FROM r LEFT JOIN t USING (root_id) WHERE r.depth IS NOT NULL GROUP BY 1, 2
"""

READING_ORDER_SQL = """
WITH RECURSIVE nodes AS (SELECT id, min(parent) AS parent FROM posts GROUP BY id),
lists AS (SELECT id, kids FROM (SELECT id, kids, row_number() OVER (PARTITION BY id ORDER BY len(kids) DESC, kids) AS rn
                                FROM posts WHERE len(kids) > 0) WHERE rn = 1),
places AS (SELECT parent, id, min(place) AS place
           FROM (SELECT id AS parent, unnest(kids) AS id, generate_subscripts(kids, 1) AS place FROM lists) GROUP BY 1, 2),
links AS (SELECT n.id, n.parent, coalesce(p.place, 1000000000000 + n.id) AS place
          FROM nodes n JOIN nodes up ON n.parent = up.id LEFT JOIN places p ON p.parent = n.parent AND p.id = n.id),
walk AS (
  SELECT id, id AS root_id, 0 AS depth, CAST([] AS BIGINT[]) AS path FROM nodes
  WHERE parent IS NULL OR parent NOT IN (SELECT id FROM nodes)
  UNION ALL
  SELECT l.id, w.root_id, w.depth + 1, list_append(w.path, CAST(l.place AS BIGINT)) FROM walk w JOIN links l ON l.parent = w.id
)
SELECT n.id, w.root_id, CAST(w.depth AS INTEGER) AS depth,
       CASE WHEN w.id IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY w.root_id ORDER BY w.path) - 1 AS BIGINT) END AS position
FROM nodes n LEFT JOIN walk w USING (id)
"""
