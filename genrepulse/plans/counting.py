"""Counting jobs: searched posts -> lines -> words -> vocabulary -> counts.

The token pipeline is one narrow stage per post (split, explode, broadcast
join with the vocabulary); only the final, partially aggregated counts are
shuffled.  Posts are taken once per post_id first, which is the only
shuffle of raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.operators import catalog as catalog_ops
from genrepulse.operators import counts as count_ops
from genrepulse.operators import ranking
from genrepulse.operators.posts import latest_delivery
from genrepulse.operators.search import latest_posts
from genrepulse.operators.tokens import explode_words, post_words, split_lines, split_words
from genrepulse.operators.tokens import vocabulary_filter as vocabulary_filter_op
from genrepulse.plans.common import (
    SQL_POSTS_ONCE,
    SQL_SEARCHED,
    SQL_VALID_CATALOG,
    SQL_VOCAB,
    accepted_tokens,
    searched,
    sql_accepted,
)
from genrepulse.session import scratch_path
from genrepulse.sources import tables
from genrepulse.store import CountsStore, open_store

# Recency of the "recent" ranking: the seven days before the end of the span.
RECENT_AS_OF = dt.datetime(2026, 3, 29)
RECENT_LOOKBACK = dt.timedelta(days=7)

_SEARCHED_ACCEPTED = f"WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}, {SQL_VOCAB}, {sql_accepted('accepted', 'searched')}"
_ONCE_WORDS = rf"""WITH {SQL_POSTS_ONCE},
once_lines AS (
    SELECT post_id, unnest(string_split_regex(text, '\r\n|\r|\n')) AS line_value FROM posts_once
),
once_words AS (SELECT post_id, unnest(string_split(line_value, ' ')) AS word FROM once_lines)"""


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre, count)`` over the default search (no store write)."""
    hits = searched(spark, data_dir)
    return count_ops.genre_counts(accepted_tokens(hits, tables.genre_terms(spark, data_dir)))


def count_into_store(spark: SparkSession, data_dir: str, store: CountsStore) -> DataFrame:
    """Count accepted words per genre over the searched posts and upsert the
    counts into ``store`` in one atomic commit: keys equal ignoring case are
    replaced (stored spelling kept), new keys added, other stored keys kept.
    Returns the counts, materialized once in the checkpoint folder."""
    counts = mention_counts(spark, data_dir).checkpoint()
    store.upsert(counts)
    return counts


def genre_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch counting job, into a store that starts as ``popular_genres``."""
    store = open_store(
        spark, scratch_path(spark, "genre_mention_counts"), tables.popular_genres(spark, data_dir)
    )
    return count_into_store(spark, data_dir, store)


GENRE_MENTION_COUNTS_SQL = f"""{_SEARCHED_ACCEPTED}
SELECT genre, count(*) AS count FROM accepted GROUP BY genre"""


def genre_counts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, count)`` per accepted spelling, spellings kept apart."""
    hits = searched(spark, data_dir)
    return count_ops.genre_counts_exact(accepted_tokens(hits, tables.genre_terms(spark, data_dir)))


GENRE_COUNTS_EXACT_SQL = f"""{_SEARCHED_ACCEPTED}
SELECT word, count(*) AS count FROM accepted GROUP BY word"""


def posts_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre, posts)``: distinct searched posts per genre."""
    hits = searched(spark, data_dir)
    return count_ops.posts_per_genre(accepted_tokens(hits, tables.genre_terms(spark, data_dir)))


POSTS_PER_GENRE_SQL = f"""{_SEARCHED_ACCEPTED}
SELECT genre, count(DISTINCT post_id) AS posts FROM accepted GROUP BY genre"""


def split_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, line_no, value)`` for every post once per post_id."""
    return split_lines(latest_delivery(tables.posts(spark, data_dir)))


SPLIT_LINES_SQL = rf"""WITH {SQL_POSTS_ONCE},
arr AS (SELECT post_id, string_split_regex(text, '\r\n|\r|\n') AS a FROM posts_once WHERE text IS NOT NULL)
SELECT post_id, unnest(generate_series(1, len(a))) AS line_no, unnest(a) AS value FROM arr"""


def split_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, line_no, n_tokens, first_token)`` per line."""
    return split_words(split_lines(latest_delivery(tables.posts(spark, data_dir))))


SPLIT_WORDS_SQL = rf"""WITH {SQL_POSTS_ONCE},
arr AS (SELECT post_id, string_split_regex(text, '\r\n|\r|\n') AS a FROM posts_once WHERE text IS NOT NULL),
lines AS (SELECT post_id, unnest(generate_series(1, len(a))) AS line_no, unnest(a) AS value FROM arr)
SELECT post_id, line_no, len(string_split(value, ' ')) AS n_tokens,
       string_split(value, ' ')[1] AS first_token FROM lines"""


def explode_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, line_no, position, word)`` for every word of every post."""
    return explode_words(split_lines(latest_delivery(tables.posts(spark, data_dir))))


EXPLODE_WORDS_SQL = rf"""WITH {SQL_POSTS_ONCE},
arr AS (SELECT post_id, string_split_regex(text, '\r\n|\r|\n') AS a FROM posts_once WHERE text IS NOT NULL),
lines AS (SELECT post_id, unnest(generate_series(1, len(a))) AS line_no, unnest(a) AS value FROM arr),
warr AS (SELECT post_id, line_no, string_split(value, ' ') AS w FROM lines)
SELECT post_id, line_no, unnest(generate_series(1, len(w))) AS position, unnest(w) AS word FROM warr"""


def all_post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, word)`` for every post once per post_id."""
    return post_words(latest_delivery(tables.posts(spark, data_dir)))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, views)`` over all posts once per post_id."""
    return count_ops.word_counts(all_post_words(spark, data_dir))


WORD_COUNTS_SQL = f"""{_ONCE_WORDS}
SELECT word, count(*) AS views FROM once_words GROUP BY word"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rank, word, views)``: the 20 most frequent words."""
    return ranking.top_words(word_counts(spark, data_dir))


TOP_WORDS_SQL = f"""{_ONCE_WORDS},
wc AS (SELECT word, count(*) AS views FROM once_words GROUP BY word)
SELECT row_number() OVER (ORDER BY views DESC, word) AS rank, word, views
FROM wc ORDER BY views DESC, word LIMIT 20"""


def vocabulary_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, word)``: every word occurrence equal to a vocabulary spelling."""
    words = all_post_words(spark, data_dir)
    return vocabulary_filter_op(words, tables.genre_terms(spark, data_dir)).select("post_id", "word")


VOCABULARY_FILTER_SQL = f"""{_ONCE_WORDS}
SELECT post_id, word FROM once_words WHERE word IN (SELECT word FROM genre_terms)"""


def genre_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, genre, count)`` by calendar day of creation."""
    hits = searched(spark, data_dir).withColumn("day", F.to_date("created_at"))
    accepted = accepted_tokens(hits, tables.genre_terms(spark, data_dir), keep=("post_id", "day"))
    return count_ops.genre_counts(accepted, by=("day",)).select("day", "genre", "count")


GENRE_COUNTS_BY_DAY_SQL = f"""{_SEARCHED_ACCEPTED}
SELECT CAST(created_at AS DATE) AS day, genre, count(*) AS count FROM accepted GROUP BY 1, 2"""


def lang_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(lang, genre, count)``: the search with its language clause lifted."""
    hits = searched(spark, data_dir, lang=None)
    accepted = accepted_tokens(hits, tables.genre_terms(spark, data_dir), keep=("post_id", "lang"))
    return count_ops.genre_counts(accepted, by=("lang",)).select("lang", "genre", "count")


LANG_GENRE_COUNTS_SQL = (
    f"WITH {SQL_POSTS_ONCE}, "
    + SQL_SEARCHED.replace("searched AS", "anylang AS").replace("AND lang = 'en' ", "")
    + f", {SQL_VOCAB}, {sql_accepted('accepted', 'anylang')}"
    + """
SELECT lang, genre, count(*) AS count FROM accepted GROUP BY lang, genre"""
)


def author_genre_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(author_id, genre, count, posts)``."""
    hits = searched(spark, data_dir)
    accepted = accepted_tokens(hits, tables.genre_terms(spark, data_dir), keep=("post_id", "author_id"))
    return count_ops.author_genre_mentions(accepted)


AUTHOR_GENRE_MENTIONS_SQL = f"""{_SEARCHED_ACCEPTED}
SELECT author_id, genre, count(*) AS count, count(DISTINCT post_id) AS posts
FROM accepted GROUP BY author_id, genre"""


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre, count, share)``."""
    return count_ops.genre_share(mention_counts(spark, data_dir).checkpoint())


GENRE_SHARE_SQL = f"""{_SEARCHED_ACCEPTED},
c AS (SELECT genre, count(*) AS count FROM accepted GROUP BY genre)
SELECT genre, count, count / (SELECT sum(count) FROM c) AS share FROM c"""


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre_a, genre_b, posts)`` over searched posts."""
    hits = searched(spark, data_dir)
    return count_ops.genre_cooccurrence(accepted_tokens(hits, tables.genre_terms(spark, data_dir)))


GENRE_COOCCURRENCE_SQL = f"""{_SEARCHED_ACCEPTED},
pg AS (SELECT DISTINCT post_id, genre FROM accepted)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS posts
FROM pg a JOIN pg b ON a.post_id = b.post_id AND a.genre < b.genre
GROUP BY 1, 2"""


def latest_hundred_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre, count)`` over the 100 newest searched posts only."""
    hits = latest_posts(searched(spark, data_dir))
    return count_ops.genre_counts(accepted_tokens(hits, tables.genre_terms(spark, data_dir)))


LATEST_HUNDRED_GENRE_COUNTS_SQL = (
    f"WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}, "
    + "latest AS (SELECT * FROM searched ORDER BY created_at DESC, post_id DESC LIMIT 100), "
    + f"{SQL_VOCAB}, {sql_accepted('accepted', 'latest')}"
    + """
SELECT genre, count(*) AS count FROM accepted GROUP BY genre"""
)


def recent_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rank, genre, count)``: top ten genres of the last seven days."""
    hits = searched(spark, data_dir, as_of=RECENT_AS_OF, lookback=RECENT_LOOKBACK)
    counts = count_ops.genre_counts(accepted_tokens(hits, tables.genre_terms(spark, data_dir)))
    return ranking.ranked_genres(counts)


RECENT_TOP_GENRES_SQL = (
    f"WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}, "
    + "recent AS (SELECT * FROM searched WHERE created_at >= TIMESTAMP '2026-03-22 00:00:00' "
    + "AND created_at < TIMESTAMP '2026-03-29 00:00:00'), "
    + f"{SQL_VOCAB}, {sql_accepted('accepted', 'recent')}"
    + """,
c AS (SELECT genre, count(*) AS count FROM accepted GROUP BY genre)
SELECT row_number() OVER (ORDER BY count DESC, genre) AS rank, genre, count
FROM c ORDER BY count DESC, genre LIMIT 10"""
)


def top_genres_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: ``(rank, genre, count, description)``, the ten most
    mentioned genres in searched posts with their catalog descriptions."""
    counts = mention_counts(spark, data_dir)
    catalog = catalog_ops.valid_catalog(tables.genres(spark, data_dir))
    return catalog_ops.describe_ranking(ranking.ranked_genres(counts), catalog)


TOP_GENRES_DESCRIBED_SQL = f"""{_SEARCHED_ACCEPTED}, {SQL_VALID_CATALOG},
c AS (SELECT genre, count(*) AS count FROM accepted GROUP BY genre),
r AS (SELECT row_number() OVER (ORDER BY count DESC, genre) AS rank, genre, count FROM c)
SELECT r.rank, r.genre, r.count,
       coalesce(nullif(v.description, ''), 'No data found') AS description
FROM r LEFT JOIN valid_catalog v ON lower(v.genre) = lower(r.genre)
WHERE r.rank <= 10"""


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre, count)``: counted genres with no catalog entry."""
    catalog = catalog_ops.valid_catalog(tables.genres(spark, data_dir))
    return catalog_ops.catalog_gaps(mention_counts(spark, data_dir), catalog)


CATALOG_GAPS_SQL = f"""{_SEARCHED_ACCEPTED}, {SQL_VALID_CATALOG},
c AS (SELECT genre, count(*) AS count FROM accepted GROUP BY genre)
SELECT genre, count FROM c
WHERE lower(genre) NOT IN (SELECT lower(genre) FROM valid_catalog)"""


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre, day, count, previous, change, moving_avg)``: daily mentions per
    genre in searched posts, against the previous day with mentions and the
    seven-day moving average, to tell rising genres from steady ones."""
    return count_ops.genre_trend(genre_counts_by_day(spark, data_dir))


GENRE_TREND_SQL = f"""{_SEARCHED_ACCEPTED},
d AS (SELECT genre, CAST(created_at AS DATE) AS day, count(*) AS count FROM accepted GROUP BY 1, 2)
SELECT genre, day, count,
       coalesce(sum(count) OVER yesterday, 0) AS previous,
       count - coalesce(sum(count) OVER yesterday, 0) AS change,
       sum(count) OVER week / least(7, date_diff('day', min(day) OVER (), day) + 1) AS moving_avg
FROM d
WINDOW yesterday AS (PARTITION BY genre ORDER BY day
                     RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       week AS (PARTITION BY genre ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def author_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre, top_author, top_count, total, share)``: how much of each
    genre's count its most active account contributes."""
    return count_ops.author_share_by_genre(author_genre_mentions(spark, data_dir))


AUTHOR_SHARE_BY_GENRE_SQL = f"""{_SEARCHED_ACCEPTED},
a AS (SELECT author_id, genre, count(*) AS count FROM accepted GROUP BY 1, 2)
SELECT genre, arg_max(author_id, (count, -author_id)) AS top_author, max(count) AS top_count,
       sum(count) AS total, max(count) / sum(count) AS share
FROM a GROUP BY genre"""
