"""Discussions in the order in which a reader sees them.

Each item is followed by its first reply and everything below that, then by its next
reply.  So an item stands one place after its parent, plus the sizes of the subtrees of
the replies shown before it.  Subtree sizes are added up from below and these places from
above, both by doubling the distance in every round: a thread of depth d takes about
log2(d) joins, and no thread, however large, has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skein.operators.threads import climb, parent_links, thread_roots
from skein.session import saved

#: Replies to one item are added up in groups of this many places or ids.
GROUP_REPLIES = 100_000


def listed_places(posts: DataFrame) -> DataFrame:
    """(parent, id, place): where each listed reply first stands in its parent's kids list, the
    longest one stored, or of several the one whose elements compare smallest."""
    lists = posts.filter(F.size("kids") > 0).groupBy("id").agg(
        F.min(F.struct((-F.size("kids")).alias("n"), "kids")).alias("longest"))
    edges = lists.select(F.col("id").alias("parent"), F.posexplode("longest.kids").alias("place", "id"))
    return edges.groupBy("parent", "id").agg(F.min("place").alias("place"))


def subtree_sizes(replies: DataFrame) -> DataFrame:
    """(id, below): how many replies at any depth each item has, for items that have some.

    ``replies`` has id, parent and depth.  In the round of distance d, an item knows its
    descendants less than d links away and hands their number to its ancestor d links above."""
    deepest = replies.agg(F.max("depth").alias("d")).first()["d"] or 0
    active = replies.select("id", F.col("parent").alias("above"), F.lit(1).cast("long").alias("size"), "depth")
    handed, reach = [], 1
    while reach <= deepest:
        gain = active.groupBy(F.col("above").alias("id")).agg(F.sum("size").alias("gain"))
        handed.append(gain)
        reach *= 2
        # An item this deep has an ancestor twice as far away, so its present one is never a root.
        further = active.select(F.col("id").alias("above"), F.col("above").alias("next"))
        active = saved(active.filter(F.col("depth") >= reach).join(further, "above").join(gain, "id", "left").select(
            "id", F.col("next").alias("above"), (F.col("size") + F.coalesce("gain", F.lit(0))).alias("size"), "depth"), "subtrees")
    if not handed:
        return replies.select("id", F.lit(0).cast("long").alias("below")).limit(0)
    every = handed[0]
    for gain in handed[1:]:
        every = every.unionByName(gain)
    return every.groupBy("id").agg(F.sum("gain").alias("below"))


def reading_order(posts: DataFrame, group_replies: int = GROUP_REPLIES) -> DataFrame:
    """Per stored id its ``root_id``, ``depth`` and ``position``, 0 for the root and without gaps.

    Replies stand in the order of the parent's kids list; those that it doesn't list follow
    by id.  Ids on or below a cycle of parents get NULL in all three."""
    roots = thread_roots(posts)
    links = saved(parent_links(posts), "links")
    replies = saved(links.filter(F.col("parent").isNotNull()).join(roots.filter(F.col("depth") > 0).select("id", "depth"), "id"), "replies")
    sized = (replies.join(listed_places(posts), ["parent", "id"], "left").join(subtree_sizes(replies), "id", "left")
             .select("id", "parent", "place", (1 + F.coalesce("below", F.lit(0))).alias("size"),
                     F.col("place").isNull().alias("unlisted"),
                     F.floor(F.coalesce("place", "id") / group_replies).alias("group")))
    # Sums over the replies before, within a group and over the groups before it.
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    group = ["parent", "unlisted", "group"]
    earlier = sized.groupBy(*group).agg(F.sum("size").alias("size")).withColumn(
        "earlier", F.sum("size").over(before("parent").orderBy("unlisted", "group"))).filter("earlier > 0").drop("size")
    placed = sized.withColumn("within", F.sum("size").over(before(*group).orderBy("place", "id"))).join(earlier, group, "left")
    steps = placed.select("id", (1 + F.coalesce("within", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("step"))
    # Links into a cycle have no step; those ids end without a root all the same.
    positions = climb(links.join(steps, "id", "left").withColumn("step", F.coalesce("step", F.lit(0)))).select(
        "id", F.col("total").alias("position"))
    return roots.join(positions, "id").select("id", "root_id", "depth", F.col("position").cast("long"))
