"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# The 13 columns of a stored item, in table order.
POSTS_COLUMNS = [
    "id", "type", "by", "time", "text", "url", "title",
    "score", "descendants", "parent", "kids", "deleted", "dead",
]

POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("by", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("descendants", T.IntegerType()),
    T.StructField("parent", T.LongType()),
    T.StructField("kids", T.ArrayType(T.LongType())),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("dead", T.BooleanType()),
])

# One row per request the downloader made.
FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("worker_id", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

FETCH_LOG_COLUMNS = [f.name for f in FETCH_LOG_SCHEMA.fields]

# Work queue of id ranges for a download campaign.
CHUNK_QUEUE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("start_id", T.LongType()),
    T.StructField("end_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("worker_id", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Export of an older loader: kids as JSON text, flags false rather than NULL.
LEGACY_POSTS_SCHEMA = T.StructType(
    [f if f.name != "kids" else T.StructField("kids", T.StringType())
     for f in POSTS_SCHEMA.fields]
)

LANGUAGE_ALIASES_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("language", T.StringType()),
])

# What the service answers for an id, recorded so that a download can be replayed.
RECORDED_RESPONSES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Checks of the newest id that the service has published.
NEWEST_IDS_SCHEMA = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("checked_at", T.TimestampType()),
    T.StructField("newest_id", T.LongType()),
])

WATCH_TERMS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("topic", T.StringType()),
])

# JSON type each item key must carry in a response body.
BODY_KEY_KINDS = {
    "id": "integer", "type": "string", "by": "string", "time": "integer",
    "text": "string", "url": "string", "title": "string", "score": "int32",
    "descendants": "int32", "parent": "integer", "kids": "integer_array",
    "deleted": "boolean", "dead": "boolean",
}
