"""Reply threads: edges, direct children, roots, depths and subtrees.

Reply links are stored twice: each item lists its direct replies in ``kids``
(a snapshot, in display order) and each reply names its ``parent``.  Either can
point at an item that is not stored.  Roots are found by pointer jumping over
parent links: every round each unfinished item jumps to its pointer's pointer,
so a thread of depth d needs about log2(d) rounds, each one join.  The state is
checkpointed every round to keep the lineage short and the job restartable.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F

from skein.operators.common import broadcast_if_small, flag_true
from skein.session import checkpoint_root, saved

FRONTIER_BROADCAST_ROWS = 2_000_000


def kid_edges(posts: DataFrame) -> DataFrame:
    """One row per element of every non-NULL kids list: parent_id, position
    (0-based), kid_id.  Repeated rows and repeated elements are kept."""
    return posts.select(
        F.col("id").alias("parent_id"),
        F.posexplode("kids").alias("position", "kid_id"),
    ).select("parent_id", F.col("position").cast("int"), "kid_id")


def listed_kids(posts: DataFrame, item_id: int) -> DataFrame:
    """Distinct ids listed in the kids of the rows of ``item_id``."""
    rows = posts.filter((F.col("id") == item_id) & F.col("kids").isNotNull())
    return rows.select(F.explode("kids").alias("id")).distinct()


def children_of(posts: DataFrame, item_id: int) -> DataFrame:
    """Stored rows of the direct replies listed in ``item_id``'s kids (a
    semi-join: a kid listed twice yields its rows once, an unstored kid
    nothing, an id stored twice both rows).

    The kid ids' range is pushed into the Parquet scan so row groups outside it
    are skipped; the semi-join keeps the result exact."""
    kids = listed_kids(posts, item_id)
    bounds = kids.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if bounds["lo"] is None:
        return posts.limit(0)
    rows = posts.filter(F.col("id").between(bounds["lo"], bounds["hi"]))
    return rows.join(broadcast_if_small(kids), "id", "left_semi")


def children_by_parent(posts: DataFrame, item_id: int) -> DataFrame:
    """Stored rows whose ``parent`` is ``item_id``."""
    return posts.filter(F.col("parent") == item_id)


def stored_ids(posts: DataFrame) -> DataFrame:
    """Distinct stored ids."""
    return posts.select("id").distinct()


def kids_coverage(posts: DataFrame) -> DataFrame:
    """Per id with a non-empty kids list: listed kids (distinct over its rows),
    how many are stored and how many are missing."""
    edges = (posts.filter(F.size("kids") > 0)
             .select("id", F.explode("kids").alias("kid")).distinct())
    present = stored_ids(posts).select(F.col("id").alias("kid"), F.lit(1).alias("is_stored"))
    joined = edges.join(present, "kid", "left")
    return (joined.groupBy("id")
            .agg(F.count("*").alias("listed"), F.count("is_stored").alias("stored"))
            .withColumn("missing", F.col("listed") - F.col("stored")))


def reply_link_mismatch(posts: DataFrame) -> DataFrame:
    """Links recorded only one way, between two stored ids: ``kids_only`` when
    the parent lists the child but the child does not name it, ``parent_only``
    for the reverse."""
    listed = (posts.select(F.col("id").alias("parent_id"), F.explode("kids").alias("child_id"))
              .distinct().withColumn("in_kids", F.lit(True)))
    named = (posts.filter(F.col("parent").isNotNull())
             .select(F.col("parent").alias("parent_id"), F.col("id").alias("child_id"))
             .distinct().withColumn("in_parent", F.lit(True)))
    both = listed.join(named, ["parent_id", "child_id"], "full")
    one_way = both.filter(F.col("in_kids").isNull() | F.col("in_parent").isNull())
    ids = stored_ids(posts)
    one_way = (one_way.join(ids.withColumnRenamed("id", "parent_id"), "parent_id", "left_semi")
               .join(ids.withColumnRenamed("id", "child_id"), "child_id", "left_semi"))
    return one_way.select(
        "parent_id", "child_id",
        F.when(F.col("in_kids").isNotNull(), F.lit("kids_only")).otherwise(F.lit("parent_only")).alias("side"),
    )


def dangling_parents(posts: DataFrame) -> DataFrame:
    """Distinct (id, parent) whose parent has no stored row."""
    pairs = posts.filter(F.col("parent").isNotNull()).select("id", "parent").distinct()
    return pairs.join(stored_ids(posts).withColumnRenamed("id", "parent"), "parent", "left_anti") \
        .select("id", "parent")


def parent_links(posts: DataFrame) -> DataFrame:
    """One row per stored id with its link: the smallest non-NULL parent over
    its rows, kept only when that parent is stored."""
    nodes = posts.groupBy("id").agg(F.min("parent").alias("parent"))
    present = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("_stored"))
    linked = nodes.filter("parent is not null").join(present, "parent", "left").select(
        "id", F.when(F.col("_stored"), F.col("parent")).alias("parent"))
    # Items without a parent stay out of the join, where they would all meet in one task.
    return linked.unionByName(nodes.filter("parent is null"))


# Pending items per jump target above which the target counts as hot.
HOT_TARGET_ROWS = 1_000_000


def _jump(todo: DataFrame, look: DataFrame, hot_rows: int, pending: int) -> DataFrame:
    """One pointer-jumping step for the ``pending`` rows ``todo`` against the
    full state ``look``.  Targets shared by more than ``hot_rows`` pending rows
    (the root of a huge thread) are joined against a broadcast of just those
    target rows, so no task receives a hot key's whole group.  With no more
    than ``hot_rows`` pending rows no target can be hot, so the check is
    skipped."""
    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        a, b = left.alias("a"), right.alias("b")
        return a.join(b, F.col("a.nxt") == F.col("b.id")).select(
            F.col("a.id"), F.col("b.nxt"), (F.col("a.dist") + F.col("b.dist")).alias("dist"),
            F.col("b.done"))

    if pending <= hot_rows:
        return step(todo, look)
    hot = (todo.groupBy("nxt").agg(F.count("*").alias("n"))
           .filter(F.col("n") > hot_rows).select("nxt"))
    if hot.count() == 0:
        return step(todo, look)
    hot = F.broadcast(hot)
    hot_targets = F.broadcast(look.join(hot.withColumnRenamed("nxt", "id"), "id", "left_semi"))
    cold = step(todo.join(hot, "nxt", "left_anti"), look)
    return cold.unionByName(step(todo.join(hot, "nxt", "left_semi"), hot_targets))


def climb(links: DataFrame, partitions: int | None = None, hot_rows: int = HOT_TARGET_ROWS) -> DataFrame:
    """Follow the links of (id, parent, step) up to the end, by pointer jumping: per id
    ``root_id``, the last id reached, and ``total``, the steps added up on the way (0 for a
    root, which has no parent).  Ids whose path never ends get NULL for both."""
    n = partitions or int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = links.select(
        "id",
        F.coalesce("parent", "id").alias("nxt"),
        F.when(F.col("parent").isNotNull(), F.col("step")).otherwise(0).alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    state = saved(state.repartition(n, "id"), "climb")
    finished, pending = state.filter("done"), state.filter("not done")
    left = pending.count()
    while left > 0:
        # Finished rows are written in the round that finishes them and only read after it.
        stepped = saved(_jump(pending, finished.unionByName(pending), hot_rows, left).repartition(n, "id"), "climb")
        finished, pending = finished.unionByName(stepped.filter("done")), stepped.filter("not done")
        still = pending.count()
        if still == left:
            break  # only ids whose path cycles are left
        left = still
    return finished.unionByName(pending).select(
        "id",
        F.when(F.col("done"), F.col("nxt")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).alias("total"),
    )


def thread_roots(posts: DataFrame, partitions: int | None = None,
                 hot_rows: int = HOT_TARGET_ROWS) -> DataFrame:
    """Per stored id: ``root_id``, the last id reached following stored parent
    links, and ``depth``, the links followed.  Ids whose path never ends (on or
    leading into a cycle) get NULL for both."""
    roots = climb(parent_links(posts).withColumn("step", F.lit(1)), partitions, hot_rows)
    return roots.select("id", "root_id", F.col("total").cast("int").alias("depth"))


def thread_of(posts: DataFrame, item_id: int) -> DataFrame:
    """Every stored id reachable downward from ``item_id`` through parent links
    (any row's non-NULL parent), with its fewest-link depth; ``item_id`` itself
    excluded.  Breadth-first: each level joins the current frontier to the
    edge table, broadcasting the frontier when it is small."""
    spark = posts.sparkSession
    checkpoint_root(spark)
    edges = (posts.filter(F.col("parent").isNotNull())
             .select("parent", "id").distinct().persist(StorageLevel.MEMORY_AND_DISK))
    frontier = spark.createDataFrame([(item_id,)], "id long")
    size = 1
    visited = frontier
    levels = []
    depth = 0
    try:
        while size > 0:
            depth += 1
            front = frontier.withColumnRenamed("id", "parent")
            if size <= FRONTIER_BROADCAST_ROWS:
                front = F.broadcast(front)
            children = edges.join(front, "parent", "left_semi").select("id").distinct()
            children = children.join(visited, "id", "left_anti").checkpoint()
            size = children.count()
            if size:
                levels.append(children.withColumn("depth", F.lit(depth)))
                visited = visited.unionByName(children)
            frontier = children
    finally:
        edges.unpersist()
    if not levels:
        return spark.createDataFrame([], "id long, depth int")
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select("id", F.col("depth").cast("int"))


def ids_with_type(posts: DataFrame, *types: str) -> DataFrame:
    """Distinct ids having a row of one of the given types."""
    return posts.filter(F.col("type").isin(*types)).select("id").distinct()


def thread_sizes(posts: DataFrame, roots: DataFrame) -> DataFrame:
    """Per story or poll: stored replies at all depths (poll options not
    counted), the largest reported descendants, and the gap between them."""
    per_id = posts.groupBy("id").agg(
        F.max(F.col("type") == "pollopt").alias("is_pollopt"),
        F.max(F.col("type").isin("story", "poll")).alias("is_head"),
        F.max("descendants").alias("reported"),
    )
    members = (roots.filter(F.col("root_id").isNotNull() & (F.col("id") != F.col("root_id")))
               .join(per_id.filter(~flag_true(F.col("is_pollopt"))).select("id"), "id", "left_semi")
               .groupBy("root_id").agg(F.count("*").alias("computed")))
    heads = per_id.filter(flag_true(F.col("is_head"))).select("id", "reported")
    out = heads.join(members.withColumnRenamed("root_id", "id"), "id", "left")
    return out.select(
        "id", F.coalesce("computed", F.lit(0)).cast("long").alias("computed"),
        F.col("reported").cast("int"),
        (F.col("reported") - F.coalesce("computed", F.lit(0))).cast("long").alias("gap"),
    )


def depth_histogram(roots: DataFrame) -> DataFrame:
    """Items per depth below their root; ids on a cycle excluded."""
    return (roots.filter(F.col("depth").isNotNull())
            .groupBy("depth").agg(F.count("*").alias("items")))


def depth_by_root_type(posts: DataFrame, roots: DataFrame) -> DataFrame:
    """Items per depth below their root, split by the root's type (the
    smallest non-NULL type over the root's rows); ids on a cycle excluded."""
    root_type = posts.groupBy("id").agg(F.min("type").alias("root_type")).withColumnRenamed("id", "root_id")
    # Counted per root first, so a huge thread joins as a few rows.
    counted = roots.filter(F.col("depth").isNotNull()).groupBy("root_id", "depth").agg(F.count("*").alias("items"))
    return (counted.join(root_type, "root_id", "left").groupBy("root_type", "depth")
            .agg(F.sum("items").cast("long").alias("items"))
            .select("root_type", F.col("depth").cast("int"), "items"))


def busiest_threads(posts: DataFrame, roots: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` stories with most stored replies at all depths (ties by id)."""
    stories = posts.groupBy("id").agg(
        F.max(F.col("type") == "story").alias("is_story"),
        F.min("title").alias("title"),
    ).filter(flag_true(F.col("is_story")))
    replies = (roots.filter(F.col("root_id").isNotNull() & (F.col("id") != F.col("root_id")))
               .groupBy("root_id").agg(F.count("*").alias("replies"))
               .withColumnRenamed("root_id", "id"))
    ranked = (stories.join(replies, "id", "left")
              .select("id", F.coalesce("replies", F.lit(0)).cast("long").alias("replies"), "title")
              .orderBy(F.desc("replies"), "id").limit(k))
    w = Window.orderBy(F.desc("replies"), "id")
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def first_reply_delay(posts: DataFrame) -> DataFrame:
    """Per story with a stored, timed direct reply: seconds from the story's
    time to its first reply, and the number of distinct replies."""
    stories = (posts.filter((F.col("type") == "story") & F.col("time").isNotNull())
               .select("id").distinct())
    story_time = posts.filter(F.col("time").isNotNull()).groupBy("id").agg(F.min("time").alias("t0"))
    replies = (posts.filter(F.col("parent").isNotNull() & F.col("time").isNotNull())
               .groupBy("parent")
               .agg(F.min("time").alias("t1"), F.countDistinct("id").alias("replies"))
               .withColumnRenamed("parent", "id"))
    out = stories.join(story_time, "id").join(replies, "id")
    return out.select("id", (F.col("t1") - F.col("t0")).cast("long").alias("first_reply_seconds"),
                      F.col("replies").cast("long"))
