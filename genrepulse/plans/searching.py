"""Search jobs: the post search and its separate clauses over landed posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from genrepulse.operators import search as search_ops
from genrepulse.operators.posts import select_post_fields as select_fields_op
from genrepulse.plans.common import SQL_KEYWORDS, SQL_POSTS_ONCE, SQL_SEARCHED, searched
from genrepulse.sources import tables

# Window of the recency clause when run on its own.
RECENT_FILTER_AS_OF = dt.datetime(2026, 3, 22)
RECENT_FILTER_LOOKBACK = dt.timedelta(days=7)


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, created_at, lang, is_repost, text)``: the default search."""
    return searched(spark, data_dir).select("post_id", "created_at", "lang", "is_repost", "text")


SEARCH_POSTS_SQL = f"""WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}
SELECT post_id, created_at, lang, is_repost, text FROM searched"""


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, fetch_id, text)`` of rows holding the search's keywords."""
    return search_ops.keyword_filter(tables.posts(spark, data_dir)).select("post_id", "fetch_id", "text")


KEYWORD_FILTER_SQL = f"""SELECT post_id, fetch_id, text FROM posts WHERE {SQL_KEYWORDS}"""


def exclude_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, fetch_id, is_repost)`` of rows not flagged as reposts."""
    return search_ops.exclude_reposts(tables.posts(spark, data_dir)).select(
        "post_id", "fetch_id", "is_repost"
    )


EXCLUDE_REPOSTS_SQL = """SELECT post_id, fetch_id, is_repost FROM posts
WHERE NOT coalesce(is_repost, false)"""


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, fetch_id, lang)`` of rows tagged ``en``."""
    return search_ops.language_filter(tables.posts(spark, data_dir)).select("post_id", "fetch_id", "lang")


LANGUAGE_FILTER_SQL = """SELECT post_id, fetch_id, lang FROM posts WHERE lang = 'en'"""


def recent_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, fetch_id, created_at)`` of rows created in the week before
    2026-03-22."""
    return search_ops.recent_filter(
        tables.posts(spark, data_dir), RECENT_FILTER_AS_OF, RECENT_FILTER_LOOKBACK
    ).select("post_id", "fetch_id", "created_at")


RECENT_FILTER_SQL = """SELECT post_id, fetch_id, created_at FROM posts
WHERE created_at >= TIMESTAMP '2026-03-15 00:00:00' AND created_at < TIMESTAMP '2026-03-22 00:00:00'"""


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, created_at, text)``: the 100 newest searched posts."""
    return search_ops.latest_posts(searched(spark, data_dir)).select("post_id", "created_at", "text")


LATEST_POSTS_SQL = f"""WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}
SELECT post_id, created_at, text FROM searched ORDER BY created_at DESC, post_id DESC LIMIT 100"""


def select_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, text)`` of every row."""
    return select_fields_op(tables.posts(spark, data_dir))


SELECT_POST_FIELDS_SQL = """SELECT post_id, text FROM posts"""
