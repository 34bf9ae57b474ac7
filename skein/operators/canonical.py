"""One row per item id for analysis, and the newest snapshot for storage.

The stored table can hold an id more than once: exact copies, or an older
snapshot written by a loader that appended without checking.  Analyses read
one row per id, the most complete snapshot, and skip items that are deleted,
dead or without a time.  Both reductions shuffle once on ``id``; ids are nearly
unique, so the shuffle is even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skein.operators.common import first_by_order, flag_true


# Columns whose presence marks a more complete copy of an item; all of them
# are read by the analyses anyway, so the tie break adds no column to a scan.
COMPLETENESS_COLUMNS = ["type", "by", "time"]


def completeness() -> F.Column:
    """Number of non-NULL columns among ``COMPLETENESS_COLUMNS``."""
    total = F.lit(0)
    for c in COMPLETENESS_COLUMNS:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def tie_breaks():
    """Final keys making the choice between copies deterministic: the most
    complete copy, then smallest author, time and type (NULLs last)."""
    return [
        completeness().desc(),
        F.col("by").asc_nulls_last(),
        F.col("time").asc_nulls_last(),
        F.col("type").asc_nulls_last(),
    ]


def analysis_order():
    """Highest score, most kids, then smallest title and text (NULLs last),
    then the tie breaks."""
    return [
        F.col("score").desc_nulls_last(),
        F.size("kids").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
        *tie_breaks(),
    ]


def _live(rows: DataFrame) -> DataFrame:
    return rows.filter(
        ~flag_true(F.col("deleted")) & ~flag_true(F.col("dead")) & F.col("time").isNotNull())


def _with_derived(df: DataFrame, derived: dict[str, F.Column]) -> DataFrame:
    """Add the derived columns in order; each may use the ones before it.
    Intermediate columns (``_`` names) are produced through a one-element
    generator, so the optimizer cannot copy their expression into each use."""
    for name, expr in derived.items():
        if name.startswith("_"):
            df = df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
        else:
            df = df.withColumn(name, expr)
    return df


def canonical_items(posts: DataFrame, columns: list[str] | None = None,
                    derived: dict[str, F.Column] | None = None) -> DataFrame:
    """One live row per id: the chosen snapshot, unless it is deleted, dead or
    has no time.

    With ``columns`` naming what the caller reads, and no ``title`` or
    ``text`` among them, the choice is made without moving bodies: a window on
    the narrow columns ranks copies by score and kid count, which settles
    nearly every id; only ids whose top copies tie there are resolved with the
    full order, reading their rows through a semi-join on those ids.
    ``derived`` adds columns computed from each copy before the shuffle (such
    as the tracked terms found in its body), so a body's small summary moves
    instead of the body.  Names starting with ``_`` are intermediate and are
    not returned.

    Without ``columns`` whole rows are returned, and shuffled; the rows chosen
    are the same."""
    derived = derived or {}
    public = [n for n in derived if not n.startswith("_")]
    if columns is None or "text" in columns or "title" in columns:
        best = _with_derived(first_by_order(posts, ["id"], analysis_order()), derived)
        return _live(best.drop(*[n for n in derived if n not in public]))
    keep = list(dict.fromkeys(["id", *columns, "time", "deleted", "dead"]))
    base = [*dict.fromkeys([*keep, *COMPLETENESS_COLUMNS, "score"])]
    by_id = Window.partitionBy("id")
    lead = by_id.orderBy(F.col("score").desc_nulls_last(), F.col("_nk").desc_nulls_last())

    def top_copies(rows: DataFrame) -> DataFrame:
        ranked = rows.withColumn("_r", F.rank().over(lead))
        return ranked.filter(F.col("_r") == 1).withColumn("_ties", F.count("*").over(by_id))

    out = [*keep, *public]
    summarized = _with_derived(posts, derived).select(*base, F.size("kids").alias("_nk"), *public)
    single = top_copies(summarized).filter(F.col("_ties") == 1).select(*out)
    # Tied ids come from a ranking of the narrow columns alone, so the
    # summaries are computed once per copy; AQE broadcasts the tied ids when
    # their measured size allows it.
    plain = posts.select(*base, F.size("kids").alias("_nk"))
    tied = top_copies(plain).filter(F.col("_ties") > 1).select("id").distinct()
    resolved = _with_derived(
        first_by_order(posts.join(tied, "id", "left_semi"), ["id"], analysis_order()), derived
    ).select(*out)
    return _live(single.unionByName(resolved))


def newest_snapshot(posts: DataFrame) -> DataFrame:
    """One row per id, the newest snapshot: highest score, most kids, highest
    descendants (NULL lowest for each), then smallest text and title."""
    order = [
        F.col("score").desc_nulls_last(),
        F.size("kids").desc_nulls_last(),
        F.col("descendants").desc_nulls_last(),
        F.col("text").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        *tie_breaks(),
    ]
    return first_by_order(posts, ["id"], order)


def with_defaults(posts: DataFrame) -> DataFrame:
    """Absent flags become false and an absent type ``unknown``, for display."""
    return posts.withColumns({
        "type": F.coalesce(F.col("type"), F.lit("unknown")),
        "deleted": F.coalesce(F.col("deleted"), F.lit(False)),
        "dead": F.coalesce(F.col("dead"), F.lit(False)),
    })
