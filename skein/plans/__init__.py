"""Runnable jobs: each takes a SparkSession and an archive folder holding one
Parquet table per name (posts, fetch_log, chunk_queue, legacy_posts,
language_aliases, watch_terms) and returns its result as a DataFrame.  Jobs
that store rows write below the session's checkpoint folder and return the
table as read back after the write."""
