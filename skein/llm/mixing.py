"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of text, one block a slot.  Its target share gives every
block a release time and a deadline: with a share w, block k may not come before slot k / w
and must have come by slot (k + 1) / w.  Of the released blocks the one with the earliest
deadline goes first, so at every point each source is less than one block away from its
share, as long as it lasts.

Shares are whole parts of a period, after which the schedule starts again.  So only one
period is ever worked out, its length does not depend on the amount of text, and the slot
of a block follows from its place in its period.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Characters of text in a block.
BLOCK_CHARS = 1 << 16
#: About so many slots make a period; a share is exact to half of one of them.
PERIOD = 100_000
#: Slots are worked out in runs of this many, which are then put together.
RUN = 300
#: Documents are numbered within a source in groups of about this many.
GROUP_ROWS = 10_000


def source_parts(totals: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """``totals`` with the share of each source in whole ``parts``, null if it is to come last.

    The share is ``parts`` over the sum of all parts; any weight above 0 gives one part at
    least.  Without ``weights`` a source weighs the square root of its text, which lifts
    small sources.  Sources that ``weights`` leaves out have no share."""
    if not weights:
        weight = F.sqrt(F.col("chars") + 1.0)
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        weight = F.try_element_at(given, F.col("source")).cast("double")
    whole = F.sum(F.when(weight > 0, weight)).over(Window.partitionBy())  # over one row per source
    parts = F.greatest(F.lit(1), F.round(PERIOD * weight / whole)).cast("long")
    return totals.withColumn("parts", F.when(weight > 0, parts))


def schedule(parts: DataFrame) -> DataFrame:
    """(source, turn, at, period): the slot ``at`` of each source's blocks within one period.

    ``parts`` has one row per source: source and parts.  Equal deadlines go to the source
    with more parts, then by name.  The work is one step per slot and source."""
    own = F.struct((-F.col("parts")).alias("order"), "source", "parts", F.lit(0).cast("long").alias("turn"))
    # An outer generator, since Spark would work out the plan again to filter empty ones.
    line = parts.filter("parts > 0").groupBy().agg(
        F.sort_array(F.collect_list(own)).alias("sources"), F.sum("parts").alias("period")).filter("period > 0")
    # Sources and their blocks travel as one number: the released block with the earliest deadline
    # is deadline * sources + source, and a filled slot is turn * sources + source.
    first = """array_min(transform(run.sources, (s, i) -> if(s.turn * period div s.parts <= slot,
        ((s.turn + 1) * period + s.parts - 1) div s.parts * size(run.sources) + i, null))) % size(run.sources)"""
    step = f"""aggregate(array({first}), run, (run, best) -> named_struct(
        'sources', transform(run.sources, (s, i) -> if(i = best,
            named_struct('order', s.order, 'source', s.source, 'parts', s.parts, 'turn', s.turn + 1), s)),
        'slots', concat(run.slots, array(run.sources[int(best)].turn * size(run.sources) + best))))"""
    plan = F.expr(f"""aggregate(sequence(0L, (period - 1) div {RUN}),
        named_struct('sources', sources, 'runs', cast(array() as array<array<bigint>>)),
        (done, r) -> aggregate(sequence(r * {RUN}, least(r * {RUN} + {RUN}, period) - 1),
            named_struct('sources', done.sources, 'slots', cast(array() as array<bigint>)), (run, slot) -> {step},
            run -> named_struct('sources', run.sources, 'runs', concat(done.runs, array(run.slots)))),
        done -> flatten(done.runs))""")
    block = line.select("period", F.transform("sources", lambda s: s["source"]).alias("names"), F.posexplode_outer(plan).alias("at", "block"))
    return block.select(F.get("names", (F.col("block") % F.size("names")).cast("int")).alias("source"),
                        F.floor(F.col("block") / F.size("names")).alias("turn"), F.col("at").cast("long").alias("at"), "period")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, *, block_chars: int = BLOCK_CHARS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All rows of ``docs`` with their place in the mix: block, slot and block_offset.

    Ordered by slot and block_offset the rows are the mix.  ``block`` counts within
    the source; a document belongs to the block in which its text begins, and within
    a source the order is that of a hash of the id.  No row is dropped: a source that
    runs out leaves its slots unused, and the others keep their proportions.  A null
    source is a source of its own, a null text has length 0, and repeated rows take
    places side by side.  Input columns with the names of the results are replaced."""
    size = F.coalesce(F.char_length(text_col), F.lit(0)).cast("long")
    rows = docs.drop("block", "slot", "block_offset").withColumn("_size", size).withColumn("_order", F.xxhash64(id_col))
    totals = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n_docs"), F.sum(size).alias("chars"))
    parts = source_parts(totals, weights)
    last = F.floor(F.col("chars") / block_chars)

    # A source may hold most rows, so it is numbered in groups by ranges of the hash:
    # the sizes of the groups before, plus the sizes of the rows before within the group.
    groups = F.greatest(F.lit(1), F.ceil(F.col("n_docs") / GROUP_ROWS))
    share = F.shiftrightunsigned("_order", 11) / F.lit(float(1 << 53))
    small = parts.select(F.col("source").alias("_source"), "n_docs")
    rows = rows.join(F.broadcast(small), F.col(source_col).eqNullSafe(F.col("_source")), "left").withColumn(
        "_group", F.floor(share * groups)).drop("_source", "n_docs")
    before = rows.groupBy(F.col(source_col).alias("_source"), F.col("_group").alias("_g")).agg(F.sum("_size").alias("_sum"))
    before = before.withColumn("_base", F.coalesce(F.sum("_sum").over(
        Window.partitionBy("_source").orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_sum")
    within = Window.partitionBy(source_col, "_group").orderBy("_order", id_col, "_size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    rows = rows.join(before, F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_g")), "left")
    at = F.col("_base") + F.col("_within")
    rows = rows.withColumn("block", F.floor(at / block_chars)).withColumn("block_offset", at % block_chars).drop("_source")

    # Sources without a share follow the last period of the others, one after the other.
    everyone = Window.partitionBy()
    periods = F.max(F.floor(last / F.col("parts")) + 1).over(everyone)
    earlier = F.sum(F.when(F.col("parts").isNull(), last + 1)).over(everyone.orderBy("source").rowsBetween(Window.unboundedPreceding, -1))
    after = F.coalesce(periods * F.sum("parts").over(everyone), F.lit(0)) + F.coalesce(earlier, F.lit(0))
    shares = parts.select(F.col("source").alias("_source"), F.col("parts").alias("_parts"), after.alias("_after"))
    rows = rows.join(F.broadcast(shares), F.col(source_col).eqNullSafe(F.col("_source")), "left").drop("_source")

    # One row per slot of a period, whatever the number of documents.
    places = schedule(parts).select(F.col("source").alias("_source"), F.col("turn").alias("_turn"), F.col("at").alias("_at"), F.col("period").alias("_period"))
    rows = rows.join(F.broadcast(places), F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("block") % F.col("_parts") == F.col("_turn")), "left")
    slot = F.coalesce(F.floor(F.col("block") / F.col("_parts")) * F.col("_period") + F.col("_at"), F.col("_after") + F.col("block"))
    return rows.withColumn("slot", slot).select(*[c for c in docs.columns if c not in ("block", "slot", "block_offset")],
                                                "block", "slot", "block_offset")
