"""Post-level operators: one row per post, field selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_FIELDS = ("post_id", "text")


def latest_delivery(posts: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per ``post_id``: the delivery with the latest ``fetched_at``,
    then the greatest ``fetch_id``.

    Rows equal in ``post_id`` and ``fetch_id`` are copies, so any of them
    serves.  Plans as one shuffle on ``post_id``; Spark's window group limit
    also trims each partition to one row per key before the shuffle.  A post
    has a handful of deliveries at most, so no key is hot.
    """
    order = Window.partitionBy(key).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (
        posts.withColumn("_delivery", F.row_number().over(order))
        .filter(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def latest_delivery_where(posts: DataFrame, condition: Column, key: str = "post_id") -> DataFrame:
    """The rows of :func:`latest_delivery` that satisfy ``condition``.

    Same result as filtering after the deduplication, but ``condition`` is
    evaluated before the shuffle and rows that fail it travel with only the
    key and the ordering columns; their other columns are nulled.  Only the
    text of matching deliveries crosses the network, which matters when a
    search keeps a small share of wide posts.
    """
    passes = "_passes"
    narrow = {key, "fetched_at", "fetch_id"}
    flagged = posts.withColumn(passes, F.coalesce(condition, F.lit(False)))
    slim = flagged.select(
        *[F.col(c) if c in narrow else F.when(F.col(passes), F.col(c)).alias(c) for c in posts.columns],
        passes,
    )
    return latest_delivery(slim, key).filter(F.col(passes)).drop(passes)


def select_post_fields(posts: DataFrame, fields: tuple[str, ...] | list[str] = DEFAULT_FIELDS) -> DataFrame:
    """Keep only ``fields``; rows, repeats and nulls stay as they are."""
    return posts.select(*fields)
