"""skein: Spark jobs for a threaded discussion site's item archive.

The site publishes stories, comments, job posts and polls as JSON items under
increasing integer ids.  This package loads those items into a typed table,
keeps the table free of duplicate ids, audits the download campaign that fills
it, and answers questions about threads, authors and topics.  Every job is a
DataFrame plan: reads are pruned and filtered at the Parquet scan, shuffles are
keyed on the columns the next step needs, and Python runs inside tasks only
where a per-row helper is required.
"""

__all__ = ["schema", "session"]
