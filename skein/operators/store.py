"""Loading items into the stored table without duplicate ids.

The stored table is Parquet, which has no key.  Uniqueness comes from the
write path: rows whose id is already stored are removed with an anti-join
before appending, and within a batch the first valid attempt per id wins.
That is correct for one writer at a time.  Of the stored table the anti-join
reads the id column only, and the incoming rows are computed once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from skein.functions.kids import decode_kids
from skein.operators.common import first_by_order
from skein.operators.responses import (
    first_attempt_order, first_valid_attempts, last_attempt_order, valid_attempts,
)
from skein.schema import POSTS_COLUMNS, POSTS_SCHEMA


def conform(rows: DataFrame, schema: StructType = POSTS_SCHEMA) -> DataFrame:
    """The columns of a table, by default the 13 of items, in table order with the table's types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def unstored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose id has no stored row."""
    return rows.join(stored.select("id"), "id", "left_anti")


def new_posts(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Every valid attempt whose id is not stored yet, before choosing one per
    id: the 13 columns plus ``started_at`` and ``finished_at``."""
    rows = valid_attempts(log).drop("body")
    return unstored(rows, stored).select(*POSTS_COLUMNS, "started_at", "finished_at")


def rows_to_insert(stored: DataFrame, log: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The rows an idempotent insert adds: each unstored id once, from its first
    valid attempt.  ``parsed`` may supply the log already decoded."""
    return conform(unstored(first_valid_attempts(log, parsed), stored))


def rows_to_append(log: DataFrame) -> DataFrame:
    """Every valid attempt's row, with no check against stored ids."""
    return conform(valid_attempts(log))


def nth_smallest_id(ids: DataFrame, cursor: int, n: int) -> int | None:
    """The largest of the ``n`` smallest distinct ids above ``cursor`` (None
    when there is none), so that those ids are exactly (cursor, bound]."""
    above = ids.select("id").filter(F.col("id") > cursor).distinct()
    return above.orderBy("id").limit(n).agg(F.max("id").alias("bound")).first()["bound"]


def rows_after_cursor(log: DataFrame, cursor: int, n: int) -> DataFrame:
    """First valid attempts of the ``n`` smallest ids above ``cursor`` that have
    a valid attempt, from one pass over the log."""
    valid = valid_attempts(log).filter(F.col("id") > cursor)
    return conform(first_by_order(valid, ["id"], first_attempt_order())).orderBy("id").limit(n)


def next_id(stored: DataFrame) -> DataFrame:
    """Highest stored id plus one, or 1 for an empty table."""
    return stored.agg(F.coalesce(F.max("id") + 1, F.lit(1)).cast("long").alias("next_id"))


def rows_from_tail(stored: DataFrame, log: DataFrame) -> DataFrame:
    """First valid attempts of every id at or above the highest stored id + 1."""
    start = next_id(stored).first()["next_id"]
    valid = valid_attempts(log).filter(F.col("id") >= start)
    return conform(first_by_order(valid, ["id"], first_attempt_order()))


def latest_rows(stored: DataFrame, log: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per id of all three sources: from its latest valid attempt, even if deleted
    since; without one from a stored row, and else from the older export.

    Among several stored or exported rows the newest snapshot is taken: highest score, most
    kids, highest descendants (NULL lowest), smallest text and title, then the smallest row
    column by column."""
    fetched = valid_attempts(log)
    times = ["finished_at", "started_at", "body"]
    rows = fetched.select(F.lit(0).alias("_rank"), *POSTS_COLUMNS, *times)
    for rank, source in ((1, stored), (2, convert_legacy(legacy))):
        rows = rows.unionByName(source.select(F.lit(rank).alias("_rank"), *POSTS_COLUMNS), allowMissingColumns=True)
    order = [F.col("_rank"), *last_attempt_order(), F.col("score").desc_nulls_last(), F.size("kids").desc_nulls_last(),
             F.col("descendants").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in ("text", "title", *POSTS_COLUMNS))]
    return conform(first_by_order(rows, ["id"], order))


def convert_legacy(legacy: DataFrame) -> DataFrame:
    """Older export rows in current types: kids text to an array (NULL unless a
    non-empty integer array), false flags to NULL; ``kids_text`` kept."""
    return legacy.select(
        *[c for c in POSTS_COLUMNS if c not in ("kids", "deleted", "dead")],
        decode_kids(F.col("kids")).alias("kids"),
        F.when(F.col("deleted"), F.lit(True)).alias("deleted"),
        F.when(F.col("dead"), F.lit(True)).alias("dead"),
        F.col("kids").alias("kids_text"),
    )


def legacy_rows_to_add(stored: DataFrame, legacy: DataFrame) -> DataFrame:
    """One converted row per legacy id the stored table lacks: highest score,
    then longest kids text, then smallest text."""
    order = [
        F.col("score").desc_nulls_last(),
        F.length("kids_text").desc_nulls_last(),
        F.col("text").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("by").asc_nulls_last(),
        F.col("time").asc_nulls_last(),
    ]
    one = first_by_order(convert_legacy(legacy), ["id"], order)
    return conform(unstored(one, stored))


class StoredTable:
    """The stored item table, or another of the archive by its ``schema``: optional
    read-only Parquet layers plus the writable folder that appends and rewrites go to.

    Pointing ``location`` at the table itself (no base layers) is the normal
    deployment.  Base layers let a job run against a read-only copy of the
    table: they are read as part of the table but never written.
    """

    def __init__(self, spark: SparkSession, location: str, base: list[str] | tuple = (),
                 schema: StructType = POSTS_SCHEMA):
        self.spark = spark
        self.location = location
        self.base = list(base)
        self.schema = schema
        self.create_if_missing()

    def create_if_missing(self) -> None:
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.location)

    def read(self) -> DataFrame:
        return (self.spark.read.schema(self.schema)
                .parquet(*self.base, self.location).select(*self.schema.names))

    def append(self, rows: DataFrame) -> None:
        conform(rows, self.schema).write.mode("append").parquet(self.location)


def publish(spark: SparkSession, name: str, location: str) -> None:
    """Make the item rows at ``location`` the whole content of the catalog table
    ``name``, which is created when missing.  Files that the table read before are
    left in place for their owner."""
    if spark.catalog.tableExists(name):
        quoted = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=POSTS_SCHEMA)


def read_posts_path(spark: SparkSession, path: str) -> DataFrame:
    """A stored-table folder read with the fixed schema."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path).select(*POSTS_COLUMNS)


def read_cursor(spark: SparkSession, path: str) -> int | None:
    """The latest saved crawl cursor, or None when none was saved yet."""
    try:
        row = spark.read.parquet(path).orderBy(F.desc("saved_at"), F.desc("cursor")).first()
    except AnalysisException:
        return None
    return row["cursor"] if row else None


def save_cursor(spark: SparkSession, path: str, cursor: int) -> None:
    """Save the cursor; call only after the rows up to it are written.  Saves
    are appended with their time, so no earlier save is ever deleted."""
    spark.createDataFrame([(int(cursor),)], "cursor long").select(
        "cursor", F.current_timestamp().alias("saved_at")).coalesce(1) \
        .write.mode("append").parquet(path)


COMPARED_COLUMNS = [c for c in POSTS_COLUMNS if c != "id"]


def snapshot_diff(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Per id both stored and validly fetched: the columns where no stored row
    equals the first valid attempt (NULL equals NULL, kids as ordered arrays),
    with the attempt's value as text."""
    first = first_valid_attempts(log).select(
        "id", *[F.col(c).alias(f"a_{c}") for c in COMPARED_COLUMNS])
    rows = stored.join(first, "id")
    per_id = rows.groupBy("id").agg(
        *[F.max(F.col(c).eqNullSafe(F.col(f"a_{c}"))).alias(f"eq_{c}") for c in COMPARED_COLUMNS],
        *[F.first(F.col(f"a_{c}").cast("string")).alias(f"v_{c}") for c in COMPARED_COLUMNS],
    )
    stack = "stack({n}, {triples}) as (column_name, same, attempt_value)".format(
        n=len(COMPARED_COLUMNS),
        triples=", ".join(f"'{c}', eq_{c}, v_{c}" for c in COMPARED_COLUMNS))
    return per_id.select("id", F.expr(stack)).filter(~F.col("same")).select("id", "column_name", "attempt_value")


def refetch_drift(log: DataFrame) -> DataFrame:
    """Per id with valid attempts at two or more start times: change of score,
    descendants and kid count from the first to the last attempt (NULL beyond 32
    bits), and whether it became deleted."""
    valid = valid_attempts(log)
    snap = F.struct("score", "descendants", F.size("kids").alias("n_kids"),
                    F.when(F.col("kids").isNull(), F.lit(None)).otherwise(F.lit(1)).alias("has_kids"),
                    "deleted")
    first_key = F.struct(F.col("finished_at").isNull(), "finished_at",
                         F.col("started_at").isNull(), "started_at", "body")
    last_key = F.struct(F.col("finished_at").isNotNull(), "finished_at",
                        F.col("started_at").isNotNull(), "started_at", "body")
    per_id = valid.groupBy("id").agg(
        F.count_distinct("started_at").alias("starts"),
        F.min_by(snap, first_key).alias("f"),
        F.max_by(snap, last_key).alias("l"),
    ).filter(F.col("starts") >= 2)
    kids_f = F.when(F.col("f.has_kids").isNotNull(), F.col("f.n_kids"))
    kids_l = F.when(F.col("l.has_kids").isNotNull(), F.col("l.n_kids"))
    return per_id.select(
        "id",
        F.try_subtract("l.score", "f.score").alias("score_change"),
        F.try_subtract("l.descendants", "f.descendants").alias("descendants_change"),
        (kids_l - kids_f).cast("int").alias("kids_change"),
        (~F.coalesce(F.col("f.deleted"), F.lit(False)) & F.coalesce(F.col("l.deleted"), F.lit(False)))
        .alias("became_deleted"),
    )
