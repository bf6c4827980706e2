"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers pass these to ``spark.read.schema(...)`` and
``spark.readStream.schema(...)``.
"""

from pyspark.sql import types as T

ANNOTATION = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("entity", T.StringType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("lang", T.StringType()),
        T.StructField("is_repost", T.BooleanType()),
        T.StructField("text", T.StringType()),
        T.StructField("annotations", T.ArrayType(ANNOTATION)),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("query", T.StringType()),
        T.StructField("max_results", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("reported_count", T.IntegerType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

COUNT_UPDATES = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("emitted_at", T.TimestampNTZType()),
    ]
)

GENRE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("genre", T.StringType()),
        T.StructField("client_id", T.LongType()),
    ]
)

GENRES = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

GENRE_TERMS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("genre", T.StringType()),
    ]
)

COUNTS = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

TABLES = {
    "posts": POSTS,
    "fetch_log": FETCH_LOG,
    "feed_lines": FEED_LINES,
    "count_updates": COUNT_UPDATES,
    "genre_requests": GENRE_REQUESTS,
    "genres": GENRES,
    "genre_terms": GENRE_TERMS,
    "popular_genres": COUNTS,
}
