"""Each exactly defined job equals its expected-result SQL run by DuckDB."""

from __future__ import annotations

import pytest

from skein.plans import analysis, audit, download, store, threads
from skein.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck

CASES = [
    ("term_frequency", analysis.term_frequency, analysis.TERM_FREQUENCY_SQL),
    ("language_popularity", analysis.language_popularity, analysis.LANGUAGE_POPULARITY_SQL),
    ("language_trend", analysis.language_trend, analysis.LANGUAGE_TREND_SQL),
    ("language_cooccurrence", analysis.language_cooccurrence, analysis.LANGUAGE_COOCCURRENCE_SQL),
    ("popular_categories", analysis.popular_categories, analysis.POPULAR_CATEGORIES_SQL),
    ("category_share_by_month", analysis.category_share_by_month, analysis.CATEGORY_SHARE_BY_MONTH_SQL),
    ("top_stories_per_month", analysis.top_stories_per_month, analysis.TOP_STORIES_PER_MONTH_SQL),
    ("top_domains", analysis.top_domains, analysis.TOP_DOMAINS_SQL),
    ("top_users", analysis.top_users, analysis.TOP_USERS_SQL),
    ("author_monthly_activity", analysis.author_monthly_activity, analysis.AUTHOR_MONTHLY_ACTIVITY_SQL),
    ("new_authors_per_month", analysis.new_authors_per_month, analysis.NEW_AUTHORS_PER_MONTH_SQL),
    ("weekly_rhythm", analysis.weekly_rhythm, analysis.WEEKLY_RHYTHM_SQL),
    ("posts_by_type_month", analysis.posts_by_type_month, analysis.POSTS_BY_TYPE_MONTH_SQL),
    ("missing_ids", audit.missing_ids, audit.MISSING_IDS_SQL),
    ("chunk_coverage", audit.chunk_coverage, audit.CHUNK_COVERAGE_SQL),
    ("ingest_progress", audit.ingest_progress, audit.INGEST_PROGRESS_SQL),
    ("first_incomplete_chunks", audit.first_incomplete_chunks, audit.FIRST_INCOMPLETE_CHUNKS_SQL),
    ("chunk_throughput", audit.chunk_throughput, audit.CHUNK_THROUGHPUT_SQL),
    ("worker_totals", audit.worker_totals, audit.WORKER_TOTALS_SQL),
    ("requeue_stale_chunks", audit.requeue_stale_chunks, audit.REQUEUE_STALE_CHUNKS_SQL),
    ("queue_progress", audit.queue_progress, audit.QUEUE_PROGRESS_SQL),
    ("completed_chunks_with_gaps", audit.completed_chunks_with_gaps, audit.COMPLETED_CHUNKS_WITH_GAPS_SQL),
    ("fetch_error_rates", audit.fetch_error_rates, audit.FETCH_ERROR_RATES_SQL),
    ("retry_outcomes", audit.retry_outcomes, audit.RETRY_OUTCOMES_SQL),
    ("log_repeats", audit.log_repeats, audit.LOG_REPEATS_SQL),
    ("load_posts", store.load_posts, store.LOAD_POSTS_SQL),
    ("next_id", store.next_id, store.NEXT_ID_SQL),
    ("posts_in_range", store.posts_in_range, store.POSTS_IN_RANGE_SQL),
    ("lookup_posts", store.lookup_posts, store.LOOKUP_POSTS_SQL),
    ("with_defaults", store.with_defaults, store.WITH_DEFAULTS_SQL),
    ("encode_kids", store.encode_kids, store.ENCODE_KIDS_SQL),
    ("decode_kids", store.decode_kids, store.DECODE_KIDS_SQL),
    ("posts_profile", store.posts_profile, store.POSTS_PROFILE_SQL),
    ("stored_versions", store.stored_versions, store.STORED_VERSIONS_SQL),
    ("parse_responses", store.parse_responses, store.PARSE_RESPONSES_SQL),
    ("valid_responses", store.valid_responses, store.VALID_RESPONSES_SQL),
    ("quarantine_responses", store.quarantine_responses, store.QUARANTINE_RESPONSES_SQL),
    ("first_per_id", store.first_per_id, store.FIRST_PER_ID_SQL),
    ("new_posts", store.new_posts, store.NEW_POSTS_SQL),
    ("insert_new_posts", store.insert_new_posts, store.INSERT_NEW_POSTS_SQL),
    ("full_download", store.full_download, store.FULL_DOWNLOAD_SQL),
    ("append_posts", store.append_posts, store.APPEND_POSTS_SQL),
    ("rebuild_posts", store.rebuild_posts, store.REBUILD_POSTS_SQL),
    ("resume_from_tail", store.resume_from_tail, store.RESUME_FROM_TAIL_SQL),
    ("incremental_crawl", store.incremental_crawl, store.INCREMENTAL_CRAWL_SQL),
    ("items_after", store.items_after, store.ITEMS_AFTER_SQL),
    ("dedupe_posts", store.dedupe_posts, store.DEDUPE_POSTS_SQL),
    ("migrate_legacy_posts", store.migrate_legacy_posts, store.MIGRATE_LEGACY_POSTS_SQL),
    ("refetch_drift", store.refetch_drift, store.REFETCH_DRIFT_SQL),
    ("children_query", threads.children_query, threads.CHILDREN_QUERY_SQL),
    ("children_by_parent", threads.children_by_parent, threads.CHILDREN_BY_PARENT_SQL),
    ("kid_edges", threads.kid_edges, threads.KID_EDGES_SQL),
    ("kids_coverage", threads.kids_coverage, threads.KIDS_COVERAGE_SQL),
    ("reply_link_mismatch", threads.reply_link_mismatch, threads.REPLY_LINK_MISMATCH_SQL),
    ("dangling_parents", threads.dangling_parents, threads.DANGLING_PARENTS_SQL),
    ("first_reply_delay", threads.first_reply_delay, threads.FIRST_REPLY_DELAY_SQL),
    ("thread_roots", threads.thread_roots, threads.THREAD_ROOTS_SQL),
    ("thread_depth_histogram", threads.thread_depth_histogram, threads.THREAD_DEPTH_HISTOGRAM_SQL),
    ("thread_sizes", threads.thread_sizes, threads.THREAD_SIZES_SQL),
    ("busiest_threads", threads.busiest_threads, threads.BUSIEST_THREADS_SQL),
    ("thread_of", threads.thread_of, threads.THREAD_OF_SQL),
    ("reading_order", threads.reading_order, threads.READING_ORDER_SQL),
    ("fetch_items", lambda *at: download.fetch_items(*at).select("id", "status", "body"), download.FETCHED_ITEMS_SQL),
    ("resume_download", download.resume_download, download.RESUME_DOWNLOAD_SQL),
    ("partition_posts", download.partition_posts, download.PARTITION_POSTS_SQL),
    ("refresh_posts", download.refresh_posts, download.REFRESH_POSTS_SQL),
    ("item_feed", streams.item_feed, streams.ITEM_FEED_SQL),
    ("item_stream", streams.item_stream, store.REBUILD_POSTS_SQL),
    ("ingest_stream", streams.ingest_stream, store.FULL_DOWNLOAD_SQL),
    ("poll_results", analysis.poll_results, analysis.POLL_RESULTS_SQL),
    ("fetch_lag", store.fetch_lag, store.FETCH_LAG_SQL),
    ("reply_pairs", analysis.reply_pairs, analysis.REPLY_PAIRS_SQL),
    ("reply_depth_by_type", threads.reply_depth_by_type, threads.REPLY_DEPTH_BY_TYPE_SQL),
    ("term_counts_stream", streams.term_counts_stream, streams.TERM_COUNTS_STREAM_SQL),
    ("author_score_stream", streams.author_score_stream, streams.AUTHOR_SCORE_STREAM_SQL),
    ("ingest_rate_stream", streams.ingest_rate_stream, streams.INGEST_RATE_STREAM_SQL),
    ("error_burst_stream", streams.error_burst_stream, streams.ERROR_BURST_STREAM_SQL),
    ("settled_chunks_stream", streams.settled_chunks_stream, streams.SETTLED_CHUNKS_STREAM_SQL),
]


@pytest.fixture(scope="module")
def con(sample_dir):
    return duck(sample_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, sample_dir, con, name, job, sql):
    assert_same_rows(job(spark, sample_dir), con, sql, name)
