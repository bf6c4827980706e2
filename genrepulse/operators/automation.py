"""Tell accounts that post from a template, and count genres without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrepulse.functions.text import split_lines, split_words
from genrepulse.operators.joins import bounded_broadcast
from genrepulse.operators.tokens import vocabulary

OPENING_WORDS = 5
LEAST_POSTS = 20
LEAST_SHARE = 0.5


def mentions_by_opening(posts: DataFrame, genre_terms: DataFrame, words: int = OPENING_WORDS) -> DataFrame:
    """``(author_id, opening, genre, posts, mentions)`` of posts given once each.

    ``opening`` holds a post's first ``words`` words, empty ones included.
    ``posts`` counts the posts whose first word has the row's genre (null: none),
    so its sum over the genres is the number of posts.  One pass over the texts;
    a busy account is added up in each task before the shuffle.
    """
    lines = split_lines(F.col("text"))
    first_lines = F.transform(F.slice(lines, 1, words), lambda line: split_words(line))  # a line has a word at least
    openings = posts.select("author_id", F.slice(F.flatten(first_lines), 1, words).alias("opening"), lines.alias("lines"))
    every = openings.select("author_id", "opening", F.posexplode(F.flatten(F.transform("lines", lambda line: split_words(line)))).alias("at", "word"))
    return (
        every.join(bounded_broadcast(vocabulary(genre_terms)), "word", "left")
        .where((F.col("at") == 0) | F.col("genre").isNotNull())
        .groupBy("author_id", "opening", "genre")
        .agg(F.count_if(F.col("at") == 0).alias("posts"), F.count("genre").alias("mentions"))
    )


def automated_accounts(by_opening: DataFrame, least_posts: int = LEAST_POSTS, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(author_id, posts, opening, opening_posts)`` of accounts that post from a template.

    These have ``least_posts`` posts or more, and ``least_share`` of them or more
    begin with the same words, the ``opening``.  Posts without an author are
    nobody's.
    """
    openings = by_opening.where(F.col("author_id").isNotNull()).groupBy("author_id", "opening").agg(F.sum("posts").alias("n"))
    accounts = openings.groupBy("author_id").agg(F.sum("n").alias("posts"), F.max(F.struct("n", "opening")).alias("most"))
    repeats = (F.col("posts") >= least_posts) & (F.col("most.n") >= least_share * F.col("posts"))
    return accounts.where(repeats).select("author_id", "posts", "most.opening", F.col("most.n").alias("opening_posts"))


def human_counts(by_opening: DataFrame, automated: DataFrame) -> DataFrame:
    """``(genre, count, automated)``: mentions by people, and by the accounts ``automated``."""
    mentions = by_opening.where(F.col("genre").isNotNull()).groupBy("author_id", "genre").agg(F.sum("mentions").alias("n"))
    flags = automated.select("author_id", F.lit(True).alias("template"))
    template = F.coalesce("template", F.lit(False))
    return mentions.join(flags, "author_id", "left").groupBy("genre").agg(
        F.sum(F.when(template, 0).otherwise(F.col("n"))).alias("count"),
        F.sum(F.when(template, F.col("n")).otherwise(0)).alias("automated"),
    )
