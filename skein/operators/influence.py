"""Influence of authors from who replies to whom.

Every reply is a vote of its author for the author replied to.  An author passes on 85 %
of their influence to those they voted for, in proportion to the votes; the rest, and all
of those who never voted, is spread evenly.  Spreading evenly only changes the scale, so
the iteration leaves it out and the result is scaled to a sum of 1 in the end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from skein.operators.common import flag_true
from skein.session import saved

#: Share of influence passed on, and the largest relative error of a result.
PASSED_ON, TOLERANCE = 0.85, 1e-5
#: Steps of the iteration in a round, after which the error is looked at.
STEPS = 5


def reply_votes(posts: DataFrame) -> DataFrame:
    """(voter, by, votes): how often each author replied to each other author.

    Per id the smallest non-NULL author and parent count; ids with a deleted or dead row
    are left out, and so are replies to oneself or without an author on either side."""
    items = (posts.groupBy("id").agg(F.min("by").alias("by"), F.min("parent").alias("parent"),
                                     F.max(flag_true(F.col("deleted")) | flag_true(F.col("dead"))).alias("gone"))
             .filter(~F.col("gone") & F.col("by").isNotNull()))
    replied = items.select(F.col("id").alias("parent"), F.col("by").alias("target"))
    pairs = items.filter(F.col("parent").isNotNull()).join(replied, "parent").filter(F.col("by") != F.col("target"))
    return pairs.groupBy(F.col("by").alias("voter"), F.col("target").alias("by")).agg(F.count("*").alias("votes"))


def author_influence(votes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(by, votes, influence) for every author in (voter, by, votes), influences adding up to 1.

    What a step changes bounds how far the result still is from the exact solution: all later
    steps together change at most 0.85 / 0.15 times as much.  Before scaling every exact value is
    at least 1, so that bound is one on the relative error of each, and ends the iteration."""
    votes = saved(votes, "votes")
    cast = votes.groupBy("voter").agg(F.sum("votes").alias("cast"))
    shares = saved(votes.join(cast, "voter").select("voter", "by", (PASSED_ON * F.col("votes") / F.col("cast")).alias("share")), "shares")
    authors = saved(votes.select("by", "votes").unionByName(cast.select(F.col("voter").alias("by"), F.lit(0).cast("long").alias("votes")))
                    .groupBy("by").agg(F.sum("votes").alias("votes")), "authors")
    # Where everybody votes, values average 1 / 0.15, which makes a good start.
    start, names = F.lit(1 / (1 - PASSED_ON)), [f"x{i}" for i in range(STEPS + 1)]
    state, known = authors.select("by", start.alias("x0")), names[:1]
    while True:
        for new in names[1:]:
            given = shares.join(state.select(F.col("by").alias("voter"), known[-1]), "voter").select(
                "by", (F.col("share") * F.col(known[-1])).alias("given"))
            state = given.unionByName(state, allowMissingColumns=True).groupBy("by").agg(
                *(F.max(x).alias(x) for x in known), (1 + F.coalesce(F.sum("given"), F.lit(0.0))).alias(new))
            known = [*known, new]
        state = saved(state, "influence")
        moves = [F.col(b) - F.col(a) for a, b in zip(names, names[1:])]
        sums = state.agg(F.sum(F.abs(moves[-1])), F.sum(names[-1]), *(F.sum(a * b) for a in moves for b in moves)).first()
        if sums[0] is None or sums[0] * PASSED_ON / (1 - PASSED_ON) <= tolerance / 2:
            break
        # The mix of the last steps whose moves cancel out best starts the next round.
        products = np.array(sums[2:]).reshape(STEPS, STEPS)
        mix = np.linalg.lstsq(products / products.max(), np.ones(STEPS), rcond=1e-14)[0]
        mix /= mix.sum()
        state, known = state.select("by", sum(float(m) * F.col(x) for m, x in zip(mix, names[1:])).alias("x0")), names[:1]
    return authors.join(state, "by").select("by", "votes", (F.col(names[-1]) / F.lit(sums[1])).alias("influence"))
