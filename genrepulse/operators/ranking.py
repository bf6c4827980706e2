"""Rankings: top-k by count with a stated tie order, and rank numbers.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
keeps its own best ``k`` rows and only those are merged, so no full sort and
no single task sees the table.  Rank numbers are then assigned over those
``k`` rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genrepulse.functions.display import genre_link, ranking_label

TOP_K = 10
TOP_WORDS_K = 20


def _count_order(value: str, key: str):
    return [F.col(value).desc_nulls_last(), F.col(key).asc()]


def top_k(df: DataFrame, k: int, value: str, key: str) -> DataFrame:
    """The first ``k`` rows by ``value`` descending (nulls last), then ``key``
    ascending in code-point order."""
    return df.orderBy(*_count_order(value, key)).limit(k)


def ranked(df: DataFrame, k: int, value: str, key: str, rank: str = "rank") -> DataFrame:
    """:func:`top_k` with ``rank`` numbered from 1; ties get different ranks."""
    top = top_k(df, k, value, key)
    order = Window.orderBy(*_count_order(value, key))
    return top.select(F.row_number().over(order).cast("bigint").alias(rank), *df.columns)


def top_genres(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(genre, count)``: the ``k`` highest counts as stored."""
    return top_k(counts.select("genre", "count"), k, "count", "genre")


def ranked_genres(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(rank, genre, count)`` for the top ``k`` genres."""
    return ranked(counts.select("genre", "count"), k, "count", "genre")


def ranking_labels(ranking: DataFrame) -> DataFrame:
    """``(rank, genre, label, link)``: display text and detail-page link."""
    return ranking.select(
        "rank",
        "genre",
        ranking_label(F.col("genre"), F.col("count")).alias("label"),
        genre_link(F.col("genre")).alias("link"),
    )


def top_words(word_counts: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    """``(rank, word, views)``: the most frequent words, to curate the vocabulary."""
    return ranked(word_counts.select("word", "views"), k, "views", "word")
