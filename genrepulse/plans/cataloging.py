"""Catalog and front-page jobs: lookups, listings, rankings of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genrepulse.operators import catalog as catalog_ops
from genrepulse.operators import counts as count_ops
from genrepulse.operators import ranking
from genrepulse.operators.description_cache import replay_description_cache
from genrepulse.plans.common import SQL_VALID_CATALOG, SQL_VOCAB
from genrepulse.session import scratch_path
from genrepulse.sources import tables
from genrepulse.sources.catalog import load_catalog
from genrepulse.store import open_store

DESCRIBE_KEY = "rock"


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.valid_catalog(tables.genres(spark, data_dir))


def catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.catalog_names(_catalog(spark, data_dir))


CATALOG_NAMES_SQL = f"WITH {SQL_VALID_CATALOG} SELECT genre FROM valid_catalog"


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.catalog_listing(_catalog(spark, data_dir))


CATALOG_LISTING_SQL = f"""WITH {SQL_VALID_CATALOG}
SELECT coalesce(string_agg(genre, ', ' ORDER BY genre), '') AS listing FROM valid_catalog"""


def describe_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.describe_genre(_catalog(spark, data_dir), DESCRIBE_KEY)


DESCRIBE_GENRE_SQL = f"""WITH {SQL_VALID_CATALOG}
SELECT coalesce(nullif((SELECT max(description) FROM valid_catalog
                         WHERE lower(genre) = lower('{DESCRIBE_KEY}')), ''),
                'No data found') AS description"""


def description_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.description_table(_catalog(spark, data_dir))


DESCRIPTION_FALLBACK_SQL = f"""WITH {SQL_VALID_CATALOG}
SELECT genre, coalesce(nullif(description, ''), 'No data found') AS shown FROM valid_catalog"""


def describe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.describe_requests(tables.genre_requests(spark, data_dir), _catalog(spark, data_dir))


DESCRIBE_REQUESTS_SQL = f"""WITH {SQL_VALID_CATALOG}
SELECT r.request_id, r.genre, coalesce(nullif(v.description, ''), 'No data found') AS description
FROM genre_requests r LEFT JOIN valid_catalog v ON lower(v.genre) = lower(r.genre)"""


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committed contents of a counts store whose first version is the
    ``popular_genres`` table."""
    store = open_store(
        spark, scratch_path(spark, "store_scan"), tables.popular_genres(spark, data_dir), commit_initial=True
    )
    return store.read()


STORE_SCAN_SQL = "SELECT genre, count FROM popular_genres"


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_genres(tables.popular_genres(spark, data_dir))


TOP_GENRES_SQL = """SELECT genre, count FROM popular_genres
ORDER BY count DESC NULLS LAST, genre LIMIT 10"""


def ranked_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.ranked_genres(tables.popular_genres(spark, data_dir))


RANKED_GENRES_SQL = """SELECT row_number() OVER (ORDER BY count DESC NULLS LAST, genre) AS rank, genre, count
FROM popular_genres ORDER BY count DESC NULLS LAST, genre LIMIT 10"""


def ranking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.ranking_labels(ranking.ranked_genres(tables.popular_genres(spark, data_dir)))


RANKING_LABELS_SQL = f"""WITH r AS ({RANKED_GENRES_SQL})
SELECT rank, genre, genre || ' (' || coalesce(CAST(count AS VARCHAR), 'null') || ' views)' AS label,
       '/genre/' || genre AS link FROM r"""


def describe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = tables.popular_genres(spark, data_dir)
    return catalog_ops.describe_ranking(ranking.ranked_genres(counts), _catalog(spark, data_dir))


DESCRIBE_RANKING_SQL = f"""WITH {SQL_VALID_CATALOG}, r AS ({RANKED_GENRES_SQL})
SELECT r.rank, r.genre, r.count, coalesce(nullif(v.description, ''), 'No data found') AS description
FROM r LEFT JOIN valid_catalog v ON lower(v.genre) = lower(r.genre)"""


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.overview_report(tables.popular_genres(spark, data_dir), _catalog(spark, data_dir))


OVERVIEW_REPORT_SQL = f"""WITH {SQL_VALID_CATALOG}, r AS ({RANKED_GENRES_SQL})
SELECT 'top' AS section, rank AS position, genre, count FROM r
UNION ALL
SELECT 'all', row_number() OVER (ORDER BY genre), genre, NULL FROM valid_catalog"""


def vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.vocabulary_check(tables.genre_terms(spark, data_dir), _catalog(spark, data_dir))


VOCABULARY_CHECK_SQL = rf"""WITH {SQL_VALID_CATALOG}, {SQL_VOCAB},
flags AS (
    SELECT v.word, v.genre,
        v.word LIKE '% %' AS has_space,
        regexp_matches(v.word, '^[\s\x{{85}}\p{{Z}}]|[\s\x{{85}}\p{{Z}}]$') AS edge_space,
        NOT EXISTS (SELECT 1 FROM valid_catalog c WHERE lower(c.genre) = lower(v.genre)) AS no_catalog,
        EXISTS (SELECT 1 FROM vocab o WHERE lower(o.word) = lower(v.word) AND o.genre <> v.genre) AS same_lower
    FROM vocab v)
SELECT word, genre, 'has_space' AS issue FROM flags WHERE has_space
UNION ALL SELECT word, genre, 'edge_space' FROM flags WHERE edge_space
UNION ALL SELECT word, genre, 'no_catalog' FROM flags WHERE no_catalog
UNION ALL SELECT word, genre, 'same_lower' FROM flags WHERE same_lower"""


def request_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.request_key_stats(tables.genre_requests(spark, data_dir), _catalog(spark, data_dir))


REQUEST_KEY_STATS_SQL = f"""WITH {SQL_VALID_CATALOG}
SELECT r.genre, count(DISTINCT r.request_id) AS requests, count(DISTINCT r.client_id) AS clients,
       coalesce(bool_or(v.genre IS NOT NULL), false) AS found
FROM genre_requests r LEFT JOIN valid_catalog v ON lower(v.genre) = lower(r.genre)
GROUP BY r.genre"""


def top_requested_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.top_requested_genres(tables.genre_requests(spark, data_dir), _catalog(spark, data_dir))


TOP_REQUESTED_GENRES_SQL = f"""WITH {SQL_VALID_CATALOG},
c AS (SELECT v.genre, count(DISTINCT r.request_id) AS requests
      FROM genre_requests r JOIN valid_catalog v ON lower(v.genre) = lower(r.genre) GROUP BY v.genre)
SELECT row_number() OVER (ORDER BY requests DESC, genre) AS rank, genre, requests
FROM c ORDER BY requests DESC, genre LIMIT 10"""


def load_genre_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog rows, write accepted rows as the catalog table and
    rejected rows with their reason to a quarantine table; returns every row
    with its verdict, read back from what was published."""
    return load_catalog(tables.genres(spark, data_dir), scratch_path(spark, "genre_catalog"))


_CATALOG_REASONS_SQL = """SELECT genre, description,
    CASE WHEN genre IS NULL THEN 'null_key'
         WHEN length(genre) > 30 THEN 'key_too_long'
         WHEN coalesce(length(description), 0) > 5000 THEN 'description_too_long'
         WHEN (SELECT count(*) FROM genres h WHERE lower(h.genre) = lower(g.genre)) > 1 THEN 'duplicate_key'
    END AS reason
FROM genres g"""
LOAD_GENRE_CATALOG_SQL = f"""SELECT genre, description, reason IS NULL AS accepted, reason
FROM ({_CATALOG_REASONS_SQL})"""


def request_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(genre, day, count, previous, change, moving_avg)``: detail-page
    requests per catalog genre and day, against the previous day with
    requests and the seven-day moving average."""
    daily = catalog_ops.requests_per_day(tables.genre_requests(spark, data_dir), _catalog(spark, data_dir))
    return count_ops.genre_trend(daily)


REQUEST_TREND_SQL = f"""WITH {SQL_VALID_CATALOG},
d AS (SELECT v.genre, CAST(r.requested_at AS DATE) AS day, count(DISTINCT r.request_id) AS count
      FROM genre_requests r JOIN valid_catalog v ON lower(v.genre) = lower(r.genre) GROUP BY 1, 2)
SELECT genre, day, count,
       coalesce(sum(count) OVER yesterday, 0) AS previous,
       count - coalesce(sum(count) OVER yesterday, 0) AS change,
       sum(count) OVER week / least(7, date_diff('day', min(day) OVER (), day) + 1) AS moving_avg
FROM d
WINDOW yesterday AS (PARTITION BY genre ORDER BY day
                     RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       week AS (PARTITION BY genre ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def description_cache_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which logged requests a 30-second description cache answers, and which reach the database."""
    catalog = _catalog(spark, data_dir)
    return replay_description_cache(tables.genre_requests(spark, data_dir), catalog)
