"""From the fetch log to item rows.

The downloader logs every request with its raw response.  These operators
decode ``ok`` bodies, set aside the ones that cannot become an item, and pick
one attempt per id.  The first valid attempt (earliest ``finished_at``, then
``started_at``, then body) is what the stored table keeps; later re-fetches
never replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skein.functions.body import decode_bodies
from skein.functions.timecols import month_start
from skein.operators.common import first_by_order
from skein.schema import POSTS_COLUMNS

OK = "ok"
ABSENT = "absent"
ERROR = "error"


def first_attempt_order():
    """Earliest finished, then earliest started, then smallest body (NULLs last)."""
    return [
        F.col("finished_at").asc_nulls_last(),
        F.col("started_at").asc_nulls_last(),
        F.col("body").asc_nulls_last(),
    ]


def last_attempt_order():
    """Latest finished, then latest started, then largest body (NULLs last)."""
    return [
        F.col("finished_at").desc_nulls_last(),
        F.col("started_at").desc_nulls_last(),
        F.col("body").desc_nulls_last(),
    ]


def parsed_responses(log: DataFrame) -> DataFrame:
    """Every ``ok`` log row with its body decoded: ``log_id``, ``started_at``,
    ``finished_at``, ``body``, the 13 item columns, ``clean`` and ``reason``."""
    ok = log.filter(F.col("status") == OK).select(
        F.col("id").alias("log_id"), "started_at", "finished_at", "body")
    return decode_bodies(ok)


def parse_responses(log: DataFrame) -> DataFrame:
    """Decoded ``ok`` responses with a ``clean`` flag (repeated log rows repeat)."""
    return parsed_responses(log).select(
        "log_id", "started_at", "finished_at", *POSTS_COLUMNS, "clean")


def valid_from(parsed: DataFrame) -> DataFrame:
    """Valid attempts of already decoded responses."""
    return parsed.filter("clean").select(*POSTS_COLUMNS, "started_at", "finished_at", "body")


def quarantined_from(parsed: DataFrame) -> DataFrame:
    """Unusable responses of already decoded responses, with the reason."""
    return (parsed.filter(~F.col("clean"))
            .select(F.col("log_id").alias("id"), "started_at", "body", "reason"))


def valid_attempts(log: DataFrame) -> DataFrame:
    """Attempts that become an item: the 13 columns plus ``started_at``,
    ``finished_at`` and ``body`` (kept for ordering ties)."""
    return valid_from(parsed_responses(log))


def valid_responses(log: DataFrame) -> DataFrame:
    """Valid attempts with their times; deleted and dead items are kept."""
    return valid_attempts(log).drop("body")


def quarantined_responses(log: DataFrame) -> DataFrame:
    """``ok`` responses that cannot become an item, with the reason."""
    return quarantined_from(parsed_responses(log))


def first_valid_attempts(log: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per id: its first valid attempt (13 columns + times + body).
    ``parsed`` may supply the log already decoded."""
    valid = valid_from(parsed) if parsed is not None else valid_attempts(log)
    return first_by_order(valid, ["id"], first_attempt_order())


def first_per_id(log: DataFrame) -> DataFrame:
    """The first valid attempt per id: 13 columns and its finish time."""
    return first_valid_attempts(log).select(*POSTS_COLUMNS, "finished_at")


def fetch_lag(log: DataFrame) -> DataFrame:
    """Per UTC month of item time: items first fetched validly, and the
    smallest, mean and largest wait in seconds from posting to the end of
    that first fetch."""
    first = first_valid_attempts(log).filter(
        F.col("time").isNotNull() & F.col("finished_at").isNotNull())
    lag = F.floor(F.unix_micros("finished_at") / 1_000_000) - F.col("time")
    return (first.select(month_start(F.col("time")).alias("month"), lag.alias("lag"))
            .groupBy("month")
            .agg(F.count("*").cast("long").alias("items"),
                 F.min("lag").cast("long").alias("min_lag_seconds"),
                 F.avg("lag").cast("double").alias("avg_lag_seconds"),
                 F.max("lag").cast("long").alias("max_lag_seconds")))
