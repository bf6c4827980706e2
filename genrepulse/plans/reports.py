"""Audit and approximate-statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genrepulse.operators import approx, audit
from genrepulse.operators.annotations import annotation_genre_counts as annotation_counts
from genrepulse.operators.posts import latest_delivery
from genrepulse.operators.search import search_condition
from genrepulse.operators.tokens import post_words
from genrepulse.plans.common import (
    SQL_KEYWORDS,
    SQL_POSTS_ONCE,
    SQL_SEARCHED,
    SQL_VOCAB,
    accepted_tokens,
    searched,
    sql_accepted,
)
from genrepulse.plans.counting import all_post_words, mention_counts
from genrepulse.sources import tables


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.fetch_audit(tables.fetch_log(spark, data_dir), tables.posts(spark, data_dir))


FETCH_AUDIT_SQL = """WITH d AS (
    SELECT fetch_id, count(*) AS rows, count(DISTINCT post_id) AS posts FROM posts GROUP BY fetch_id)
SELECT f.fetch_id, f.status, f.max_results, f.reported_count,
       coalesce(d.rows, 0) AS rows, coalesce(d.posts, 0) AS posts,
       coalesce(d.rows, 0) - coalesce(d.posts, 0) AS copies,
       coalesce(d.posts, 0) > f.max_results AS over_cap,
       CASE WHEN f.reported_count IS NULL THEN NULL ELSE f.reported_count <> coalesce(d.posts, 0) END AS mismatch
FROM fetch_log f LEFT JOIN d ON f.fetch_id = d.fetch_id"""


def search_precision_by_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(fetch_id, posts, matching, precision)``: how much of each fetch the
    search clauses (keywords, English, no repost) actually match."""
    return audit.search_precision(tables.posts(spark, data_dir), search_condition())


SEARCH_PRECISION_BY_FETCH_SQL = f"""SELECT fetch_id, count(*) AS posts, sum(m) AS matching,
       sum(m) / count(*) AS precision
FROM (SELECT fetch_id, post_id,
             max(CASE WHEN {SQL_KEYWORDS} AND lang = 'en' AND NOT coalesce(is_repost, false)
                      THEN 1 ELSE 0 END) AS m
      FROM posts GROUP BY fetch_id, post_id)
GROUP BY fetch_id"""


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_posts(latest_delivery(tables.posts(spark, data_dir)))


LATE_POSTS_SQL = f"""WITH {SQL_POSTS_ONCE},
l AS (SELECT post_id, created_at, fetched_at,
             CAST(trunc((epoch_us(fetched_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag_seconds
      FROM posts_once)
SELECT *, CASE WHEN created_at > fetched_at THEN 'future' ELSE 'late' END AS kind
FROM l WHERE created_at > fetched_at OR lag_seconds > 86400"""


def count_update_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.count_update_replays(tables.count_updates(spark, data_dir))


COUNT_UPDATE_REPLAYS_SQL = """WITH s AS (
    SELECT query_id, batch_id, count(*) AS rows,
           count(DISTINCT emitted_at) AS deliveries,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM count_updates c2
                       WHERE c2.query_id = c.query_id AND c2.batch_id = c.batch_id)) AS copies
    FROM count_updates c GROUP BY query_id, batch_id),
w AS (SELECT query_id, batch_id, max(nv) > 1 AS conflicting FROM (
        SELECT query_id, batch_id, word, count(DISTINCT views) AS nv FROM count_updates GROUP BY 1, 2, 3)
      GROUP BY 1, 2)
SELECT s.*, w.conflicting FROM s JOIN w USING (query_id, batch_id)
WHERE deliveries > 1 OR copies > 0"""


def search_without_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = searched(spark, data_dir)
    return audit.search_without_mentions(hits, accepted_tokens(hits, tables.genre_terms(spark, data_dir)))


SEARCH_WITHOUT_MENTIONS_SQL = f"""WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}, {SQL_VOCAB},
{sql_accepted('accepted', 'searched')}
SELECT post_id, text FROM searched WHERE post_id NOT IN (SELECT post_id FROM accepted)"""


def unmatched_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    words = post_words(searched(spark, data_dir))
    return audit.unmatched_spellings(words, tables.genre_terms(spark, data_dir))


UNMATCHED_SPELLINGS_SQL = rf"""WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}, {SQL_VOCAB},
l AS (SELECT unnest(string_split_regex(text, '\r\n|\r|\n')) AS v FROM searched),
w AS (SELECT unnest(string_split(v, ' ')) AS token FROM l),
c AS (SELECT token, count(*) AS occurrences FROM w
      WHERE token NOT IN (SELECT word FROM vocab) GROUP BY token),
f AS (SELECT lower(word) AS folded, min(genre) AS genre FROM vocab GROUP BY 1)
SELECT c.token, f.genre, c.occurrences FROM c
JOIN f ON lower(regexp_replace(c.token, '^[^\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+$', '', 'g')) = f.folded"""


def store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.store_diff(tables.popular_genres(spark, data_dir), mention_counts(spark, data_dir))


STORE_DIFF_SQL = f"""WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}, {SQL_VOCAB},
{sql_accepted('accepted', 'searched')},
c AS (SELECT genre, count(*) AS count FROM accepted GROUP BY genre)
SELECT coalesce(s.genre, c.genre) AS genre, s.count AS stored, c.count AS computed,
       CASE WHEN c.genre IS NULL THEN 'stale' WHEN s.genre IS NULL THEN 'new'
            WHEN s.count = c.count THEN 'same' ELSE 'changed' END AS status
FROM popular_genres s FULL OUTER JOIN c ON lower(s.genre) = lower(c.genre)"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct(all_post_words(spark, data_dir), "word")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_words(all_post_words(spark, data_dir))


def approx_posts_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = searched(spark, data_dir)
    return approx.approx_posts_per_genre(accepted_tokens(hits, tables.genre_terms(spark, data_dir)))


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(latest_delivery(tables.posts(spark, data_dir)))


def annotation_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(entity, posts)``: posts per genre entity of the service's own
    annotations, each post once."""
    return annotation_counts(latest_delivery(tables.posts(spark, data_dir)))


ANNOTATION_GENRE_COUNTS_SQL = f"""WITH {SQL_POSTS_ONCE},
a AS (SELECT post_id, unnest(annotations) AS a FROM posts_once)
SELECT a.entity AS entity, count(DISTINCT post_id) AS posts FROM a
WHERE a.domain = 'Music Genre' AND a.entity IS NOT NULL GROUP BY 1"""
