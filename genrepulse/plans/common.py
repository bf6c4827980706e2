"""Building blocks the jobs share, and the shared parts of their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genrepulse.operators import search as search_ops
from genrepulse.operators.tokens import accepted_words, post_words
from genrepulse.sources import tables


def searched(spark: SparkSession, data_dir: str, **search_args) -> DataFrame:
    """Posts once per post_id that pass the search (defaults unless given)."""
    return search_ops.search_posts(tables.posts(spark, data_dir), **search_args)


def accepted_tokens(posts: DataFrame, genre_terms: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Words of ``posts`` that equal a vocabulary spelling, with their genre."""
    return accepted_words(post_words(posts, keep), genre_terms)


# Shared pieces of the DuckDB reference SQL (tables registered as views under
# their own names).  Whole-word matching uses the same letter/digit classes.
_ANY_OF = "|".join(search_ops.ANY_OF_TERMS)

SQL_POSTS_ONCE = """
posts_once AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM posts)
    WHERE rn = 1
)"""

SQL_KEYWORDS = (
    r"""text IS NOT NULL
        AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}])(music)($|[^\p{L}\p{N}])')
        AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}])("""
    + _ANY_OF
    + r""")($|[^\p{L}\p{N}])')"""
)

SQL_SEARCHED = f"""
searched AS (
    SELECT * FROM posts_once
    WHERE {SQL_KEYWORDS}
        AND lang = 'en' AND NOT coalesce(is_repost, false)
)"""

SQL_VOCAB = """
vocab AS (
    SELECT word, coalesce(genre, lower(word)) AS genre FROM genre_terms WHERE word IS NOT NULL
)"""

SQL_ACCEPTED_FROM = r"""
{name}_lines AS (
    SELECT *, unnest(string_split_regex(text, '\r\n|\r|\n')) AS line_value FROM {src}
),
{name}_words AS (
    SELECT *, unnest(string_split(line_value, ' ')) AS word_value FROM {name}_lines
),
{name} AS (
    SELECT w.*, v.word, v.genre FROM {name}_words w JOIN vocab v ON w.word_value = v.word
)"""

SQL_VALID_CATALOG = """
valid_catalog AS (
    SELECT genre, description FROM genres g
    WHERE genre IS NOT NULL AND length(genre) <= 30
        AND coalesce(length(description), 0) <= 5000
        AND (SELECT count(*) FROM genres h WHERE lower(h.genre) = lower(g.genre)) = 1
)"""


def sql_accepted(name: str, src: str) -> str:
    """CTE ``name``: accepted words (columns of ``src`` plus word, genre)."""
    return SQL_ACCEPTED_FROM.format(name=name, src=src)
