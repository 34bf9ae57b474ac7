"""Time buckets are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from skein.plans import analysis, audit
from skein.streaming import jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    ("fetch_error_rates", audit.fetch_error_rates, audit.FETCH_ERROR_RATES_SQL),
    ("weekly_rhythm", analysis.weekly_rhythm, analysis.WEEKLY_RHYTHM_SQL),
    ("term_frequency", analysis.term_frequency, analysis.TERM_FREQUENCY_SQL),
    ("requeue_stale_chunks", audit.requeue_stale_chunks, audit.REQUEUE_STALE_CHUNKS_SQL),
    ("error_burst_stream", jobs.error_burst_stream, jobs.ERROR_BURST_STREAM_SQL),
]


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_same_result_in_another_session_zone(far_zone, sample_dir, name, job, sql):
    assert_same_rows(job(far_zone, sample_dir), duck(sample_dir), sql, name)
