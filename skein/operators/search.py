"""Full-text search: an index of all items, and ranked answers from it.

The index is a folder with two tables.  A row of ``postings`` lists the items of one stretch of
the table that hold a token, with its occurrences and the items' lengths; rows are laid out by
shard and token, so a search reads only the shards of its tokens.  ``totals`` holds the number
of items and their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from skein.functions.text import item_tokens, text_tokens
from skein.operators.common import broadcast_if_small

SHARDS = 64
#: The rows of a shard go to so many tasks, since a token may be in most items.
SPREAD = 8
#: ``opens`` counts each item in one of its rows, so that items can be counted.
LISTS_SCHEMA = "token string, ids array<long>, lengths array<int>, occurrences array<int>, opens int"
POSTINGS_SCHEMA = f"{LISTS_SCHEMA}, shard int"
#: How fast further occurrences of a token stop to count, and how much long items are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _shard(token: str) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(SHARDS)).cast("int")


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows (id, tokens) into one row per token of each batch."""
    for batch in batches:
        lengths = np.diff(batch.column(1).offsets.to_numpy()).astype(np.int32)
        words = batch.column(1).flatten().dictionary_encode()
        if not len(words):
            continue
        item = np.repeat(np.arange(len(lengths)), lengths)
        pairs, times = np.unique(words.indices.to_numpy().astype(np.int64) * len(lengths) + item, return_counts=True)
        token, item = np.divmod(pairs, len(lengths))
        ends = np.append(0, np.cumsum(np.bincount(token))).astype(np.int32)
        opens = np.bincount(token[np.unique(item, return_index=True)[1]], minlength=len(words.dictionary))
        columns = (batch.column(0).take(pa.array(item)), pa.array(lengths[item]), pa.array(times.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([words.dictionary, *(pa.ListArray.from_arrays(ends, c) for c in columns), pa.array(opens.astype(np.int32))],
                                         names=["token", "ids", "lengths", "occurrences", "opens"])


def build_index(items: DataFrame, folder: str) -> None:
    """Write the index of ``items`` (id, title, text), one row per id, to ``folder``, which must
    not exist yet.

    Postings are gathered into lists where the items are read, so only these lists move."""
    tokens = items.select("id", F.explode(F.array(item_tokens(F.col("title"), F.col("text")))).alias("tokens"))
    lists = tokens.mapInArrow(_lists, LISTS_SCHEMA).withColumn("shard", _shard("token"))
    part = F.pmod(F.xxhash64("token", F.get("ids", F.lit(0))), F.lit(SPREAD))
    lists.repartition("shard", part).sortWithinPartitions("shard", "token").write.partitionBy("shard").parquet(f"{folder}/postings")
    written = _postings(items.sparkSession, folder)
    occurrences = F.aggregate("occurrences", F.lit(0).cast("long"), lambda total, n: total + n)
    written.agg(F.sum(occurrences).alias("tokens"), F.sum("opens").alias("items")).write.parquet(f"{folder}/totals")


def _postings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(POSTINGS_SCHEMA).parquet(f"{folder}/postings")


def search(spark: SparkSession, folder: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """(term, rank, id, score): the ``k`` items of the index that match each query best.

    ``queries`` has a column ``term``; its distinct tokens are looked for.  Rare tokens and
    repeated ones count more, long items less (Okapi BM25).  Ties go to the smaller id, and
    items without any of the tokens never appear."""
    totals = spark.read.parquet(f"{folder}/totals").first()
    if not totals["items"]:
        return spark.createDataFrame([], "term string, rank int, id long, score double")
    n_items, average = float(totals["items"]), totals["tokens"] / totals["items"]
    wanted = queries.select("term").distinct().select("term", F.explode(F.array_distinct(text_tokens(F.col("term")))).alias("token"))
    wanted = wanted.withColumn("shard", _shard("token"))
    tokens = broadcast_if_small(wanted.select("shard", "token").distinct())
    found = _postings(spark, folder).join(tokens, ["shard", "token"])

    holders = found.groupBy("token").agg(F.sum(F.size("ids")).alias("holders"))
    rarity = F.log(1 + (n_items - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    several = wanted.groupBy("term").agg((F.count("*") > 1).alias("several"))
    looked = broadcast_if_small(wanted.join(holders, "token").join(several, "term").select("term", "several", "token", rarity.alias("rarity")))
    f = F.col("occurrences").cast("double")
    damped = (SATURATION + 1) * f / (f + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("length") / average)
    postings = found.join(looked, "token").select("term", "several", "token", "rarity", F.inline(F.arrays_zip(
        F.col("ids").alias("id"), F.col("lengths").alias("length"), F.col("occurrences").alias("occurrences"))))
    parts = postings.select("term", "several", "id", "token", (F.col("rarity") * damped).alias("part"))
    # Parts are added in the order of their tokens, so equal items get equal scores.
    added = parts.filter("several").groupBy("term", "id").agg(F.sort_array(F.collect_list(F.struct("token", "part"))).alias("parts")).select(
        "term", "id", F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["part"]).alias("score"))
    scored = parts.filter("not several").select("term", "id", F.col("part").alias("score")).union(added)
    best = Window.partitionBy("term").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("term", "rank", "id", "score")
