"""Mention counts.

Every count here is a hash aggregate with a partial (map-side) step, so a hot
word, genre or author is combined inside each task before the shuffle and
skew in the keys does not reach a single reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_counts(words: DataFrame) -> DataFrame:
    """``(word, views)``: occurrences of every word, compared exactly, the
    empty word included."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("views"))


def genre_counts_exact(accepted: DataFrame) -> DataFrame:
    """``(word, count)``: occurrences per accepted spelling, spellings apart."""
    return accepted.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def genre_counts(accepted: DataFrame, by: tuple[str | Column, ...] = ()) -> DataFrame:
    """``(*by, genre, count)``: accepted words per genre (and ``by`` keys)."""
    return accepted.groupBy(*by, "genre").agg(F.count(F.lit(1)).alias("count"))


def posts_per_genre(accepted: DataFrame, key: str = "post_id") -> DataFrame:
    """``(genre, posts)``: distinct posts with at least one accepted word of
    the genre.  Repeats and spellings within a post count once."""
    return (
        accepted.select("genre", key)
        .distinct()
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def author_genre_mentions(accepted: DataFrame) -> DataFrame:
    """``(author_id, genre, count, posts)``: mentions and contributing posts
    per author and genre, to expose accounts that dominate the counts."""
    return accepted.groupBy("author_id", "genre").agg(
        F.count(F.lit(1)).alias("count"), F.countDistinct("post_id").alias("posts")
    )


def genre_share(counts: DataFrame) -> DataFrame:
    """``(genre, count, share)``: each genre's part of all mentions.

    The total is a scalar subquery: one global aggregate with a partial step
    in every task, evaluated once and used as a constant.  Pass materialized
    counts (checkpointed or read from a table): the subquery plans its own
    copy of the input, so a lazy pipeline would run twice.
    """
    total = counts.agg(F.sum("count")).scalar()
    return counts.select("genre", "count", (F.col("count") / total).alias("share"))


def genre_cooccurrence(accepted: DataFrame, key: str = "post_id") -> DataFrame:
    """``(genre_a, genre_b, posts)``: posts mentioning both genres.

    Each post is reduced to its sorted set of genres; identical sets are
    counted together first, and only the distinct sets (bounded by the
    vocabulary, not by the data) are expanded into their pairs.  No post
    emits pairs, and no pair table is built per post.
    """
    sets = accepted.groupBy(key).agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    set_counts = sets.groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(
        F.transform(
            F.col("genres"),
            lambda a, i: F.transform(
                F.slice(F.col("genres"), i + 2, F.size(F.col("genres")) - i - 1),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        set_counts.select(F.explode(pairs).alias("pair"), "n")
        .groupBy(F.col("pair.genre_a").alias("genre_a"), F.col("pair.genre_b").alias("genre_b"))
        .agg(F.sum("n").alias("posts"))
    )


def genre_trend(daily: DataFrame, days: int = 7) -> DataFrame:
    """``(genre, day, count, previous, change, moving_avg)`` from daily counts.

    ``previous`` is the genre's count of the calendar day before, 0 without
    mentions, and ``change`` the difference to it.  ``moving_avg`` is the mean
    count over the ``days`` calendar days ending with this one, days without
    mentions counting as zero; days before the first of the whole table don't
    count.  Windows hold one row per genre and day, however hot the genre.
    """
    by_day = Window.partitionBy("genre").orderBy(F.unix_date("day"))
    previous = F.coalesce(F.sum("count").over(by_day.rangeBetween(-1, -1)), F.lit(0))
    covered = F.date_diff("day", F.min("day").over(Window.partitionBy())) + 1
    return daily.select(
        "genre",
        "day",
        "count",
        previous.alias("previous"),
        (F.col("count") - previous).alias("change"),
        (F.sum("count").over(by_day.rangeBetween(-(days - 1), 0)) / F.least(covered, F.lit(days))).alias("moving_avg"),
    )


def author_share_by_genre(per_author: DataFrame) -> DataFrame:
    """``(genre, top_author, top_count, total, share)`` from per-author counts.

    The top author (most mentions, ties by the smaller id) and the total come
    from one partial aggregate per genre; no genre's authors are gathered in
    one place.
    """
    return per_author.groupBy("genre").agg(
        F.max_by("author_id", F.struct(F.col("count"), -F.col("author_id"))).alias("top_author"),
        F.max("count").alias("top_count"),
        F.sum("count").cast("bigint").alias("total"),
    ).withColumn("share", F.col("top_count") / F.col("total"))
