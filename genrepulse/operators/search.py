"""The post search: keyword, repost, language and recency clauses and the cap.

Each clause is a plain filter on the post's own columns, so Spark fuses them
into one scan-side stage; the language test is an equality that reaches the
Parquet reader as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrepulse.functions.text import mentions_any
from genrepulse.operators.posts import latest_delivery_where

# Search defaults: the word "music" and at least one of eleven genre terms,
# English posts only, reposts left out.
REQUIRED_TERMS = ("music",)
ANY_OF_TERMS = (
    "blues",
    "classic",
    "house",
    "jazz",
    "country",
    "electro",
    "hiphop",
    "metal",
    "pop",
    "rnb",
    "rock",
)
LANG = "en"
LATEST_N = 100


def keyword_condition(
    text: Column,
    all_of: tuple[str, ...] | list[str] = REQUIRED_TERMS,
    any_of: tuple[str, ...] | list[str] = ANY_OF_TERMS,
) -> Column:
    """Every term of ``all_of`` and, when ``any_of`` is not empty, one of it,
    each as a whole word of the lower-cased text.  Null text never matches."""
    cond = text.isNotNull()
    for term in all_of:
        cond = cond & mentions_any(text, [term])
    if any_of:
        cond = cond & mentions_any(text, list(any_of))
    return cond


def keyword_filter(
    posts: DataFrame,
    all_of: tuple[str, ...] | list[str] = REQUIRED_TERMS,
    any_of: tuple[str, ...] | list[str] = ANY_OF_TERMS,
    column: str = "text",
) -> DataFrame:
    return posts.filter(keyword_condition(F.col(column), all_of, any_of))


def not_repost_condition(is_repost: Column) -> Column:
    """Originals and posts with an unknown flag; texts are not compared."""
    return ~F.coalesce(is_repost, F.lit(False))


def exclude_reposts(posts: DataFrame) -> DataFrame:
    return posts.filter(not_repost_condition(F.col("is_repost")))


def language_filter(posts: DataFrame, lang: str = LANG) -> DataFrame:
    """Posts tagged exactly ``lang``; null tags fail."""
    return posts.filter(F.col("lang") == F.lit(lang))


def recent_filter(posts: DataFrame, as_of: dt.datetime, lookback: dt.timedelta) -> DataFrame:
    """Posts created in ``[as_of - lookback, as_of)``, in the timestamps' own
    wall-clock time; when they were fetched plays no part."""
    return posts.filter(recent_condition(as_of, lookback))


def recent_condition(as_of: dt.datetime, lookback: dt.timedelta) -> Column:
    return (F.col("created_at") >= wall_clock(as_of - lookback)) & (F.col("created_at") < wall_clock(as_of))


def wall_clock(instant: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with the same wall-clock reading as ``instant``."""
    return F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def search_condition(
    all_of: tuple[str, ...] | list[str] = REQUIRED_TERMS,
    any_of: tuple[str, ...] | list[str] = ANY_OF_TERMS,
    lang: str | None = LANG,
    include_reposts: bool = False,
) -> Column:
    """The search's clauses on one row's own values, for batch and stream."""
    cond = keyword_condition(F.col("text"), all_of, any_of)
    if lang is not None:
        cond = cond & (F.col("lang") == F.lit(lang))
    if not include_reposts:
        cond = cond & not_repost_condition(F.col("is_repost"))
    return cond


def latest_posts(posts: DataFrame, n: int = LATEST_N) -> DataFrame:
    """The ``n`` newest posts, ties by the greater ``post_id``.

    ``orderBy().limit()`` plans as a top-k: each partition keeps its best
    ``n`` rows and only those reach the final merge.
    """
    return posts.orderBy(F.col("created_at").desc(), F.col("post_id").desc()).limit(n)


def search_posts(
    posts: DataFrame,
    all_of: tuple[str, ...] | list[str] = REQUIRED_TERMS,
    any_of: tuple[str, ...] | list[str] = ANY_OF_TERMS,
    lang: str | None = LANG,
    include_reposts: bool = False,
    as_of: dt.datetime | None = None,
    lookback: dt.timedelta | None = None,
    limit: int | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """The whole search over landed posts.

    Posts are taken once per ``post_id`` (latest delivery) and kept when
    that delivery passes the keyword, language, repost and optional recency
    clauses; the optional cap then keeps the newest ``limit`` posts.  The
    clauses are evaluated before the deduplication shuffle, so failing
    deliveries cross it without their text (see
    :func:`~genrepulse.operators.posts.latest_delivery_where`).
    """
    cond = search_condition(all_of, any_of, lang, include_reposts)
    if as_of is not None or lookback is not None:
        if as_of is None or lookback is None:
            raise ValueError("recency needs both as_of and lookback")
        cond = cond & recent_condition(as_of, lookback)
    rows = latest_delivery_where(posts, cond) if dedupe else posts.filter(cond)
    if limit is not None:
        rows = latest_posts(rows, limit)
    return rows
