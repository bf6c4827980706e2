"""Lines, words and the counting vocabulary.

A post's text is cut into lines at line breaks (the end of a post closes its
last line) and each line into words at single spaces.  A word is counted only
when it equals a vocabulary spelling exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrepulse.functions.text import split_lines as split_lines_expr
from genrepulse.functions.text import split_words as split_words_expr
from genrepulse.operators.joins import bounded_broadcast


def split_lines(posts: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per line: ``keep`` columns, ``line_no`` from 1, ``value``.

    Consecutive breaks give empty lines, a trailing break a final empty line,
    empty text one empty line and null text no row.
    """
    return posts.select(
        *keep, F.posexplode(split_lines_expr(F.col("text"))).alias("_pos", "value")
    ).select(*keep, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value")


def split_words(lines: DataFrame, keep: tuple[str, ...] = ("post_id", "line_no")) -> DataFrame:
    """Per line, the number of single-space pieces and the first piece."""
    tokens = split_words_expr(F.col("value"))
    return lines.select(
        *keep,
        F.size(tokens).cast("bigint").alias("n_tokens"),
        tokens.getItem(0).alias("first_token"),
    )


def explode_words(lines: DataFrame, keep: tuple[str, ...] = ("post_id", "line_no")) -> DataFrame:
    """One row per word of every line: ``keep`` columns, ``position`` from 1, ``word``."""
    return lines.select(
        *keep, F.posexplode(split_words_expr(F.col("value"))).alias("_pos", "word")
    ).select(*keep, (F.col("_pos") + 1).cast("bigint").alias("position"), "word")


def line_words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of every line with only ``keep`` and ``word``.

    The cheap form for counting: no positions are produced.
    """
    return lines.select(*keep, F.explode(split_words_expr(F.col("value"))).alias("word"))


def post_words(posts: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per word of every post (lines first, then single spaces)."""
    lines = posts.select(*keep, F.explode(split_lines_expr(F.col("text"))).alias("value"))
    return line_words(lines, keep)


def vocabulary(genre_terms: DataFrame) -> DataFrame:
    """``(word, genre)`` with the genre resolved: the term's genre, or the
    lower-cased word when it has none.  Null words can never match."""
    return genre_terms.filter(F.col("word").isNotNull()).select(
        "word", F.coalesce(F.col("genre"), F.lower(F.col("word"))).alias("genre")
    )


def accepted_words(words: DataFrame, genre_terms: DataFrame) -> DataFrame:
    """Words equal to a vocabulary spelling, with the spelling's genre.

    An inner equi-join on ``word`` against the size-checked vocabulary; with
    a broadcast there is no shuffle, so a hot word costs nothing extra.
    """
    return words.join(bounded_broadcast(vocabulary(genre_terms)), "word", "inner")


def vocabulary_filter(words: DataFrame, genre_terms: DataFrame) -> DataFrame:
    """Keep only words that equal a vocabulary spelling exactly (a semi-join)."""
    vocab = genre_terms.filter(F.col("word").isNotNull()).select("word")
    return words.join(bounded_broadcast(vocab), "word", "left_semi")
