"""Jobs that set right what was counted or requested wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.operators.automation import automated_accounts, human_counts, mentions_by_opening
from genrepulse.operators.catalog import valid_catalog
from genrepulse.operators.ranking import ranked
from genrepulse.operators.redirects import find_redirects
from genrepulse.operators.replays import counts_without_replays
from genrepulse.plans.common import SQL_POSTS_ONCE, SQL_SEARCHED, SQL_VOCAB, searched, sql_accepted
from genrepulse.session import scratch_path
from genrepulse.sources import tables
from genrepulse.store import CountsStore, open_store
from genrepulse.store.versioned import publish


def repair_counts(store: CountsStore, lines: DataFrame, genre_terms: DataFrame) -> DataFrame:
    """``(genre, counted, count)``; ``store`` then holds ``count`` for each of these genres.

    The counts come from the lines alone, so a second repair leaves the same store.
    """
    counts = counts_without_replays(lines, genre_terms).checkpoint()
    store.upsert(counts.select("genre", "count"))
    return counts


def repair_replayed_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Genre counts of the line stream before and after leaving out replayed and copied lines."""
    path = work or scratch_path(spark, "repair_replayed_counts")
    store = open_store(spark, path, tables.popular_genres(spark, data_dir))
    return repair_counts(store, tables.feed_lines(spark, data_dir), tables.genre_terms(spark, data_dir))


REPAIR_REPLAYED_COUNTS_SQL = f"""WITH {SQL_VOCAB},
once AS (SELECT fetch_id, received_at, value, count(*) AS copies FROM feed_lines GROUP BY ALL),
marked AS (SELECT *, EXISTS (
               SELECT 1 FROM once e WHERE e.fetch_id = o.fetch_id AND e.value = o.value
                   AND e.received_at = o.received_at - INTERVAL 10 MINUTE) AS replay FROM once o),
words AS (SELECT copies, replay, unnest(string_split(value, ' ')) AS word FROM marked)
SELECT genre, CAST(sum(copies) AS BIGINT) AS counted, count(*) FILTER (NOT replay) AS count
FROM words JOIN vocab USING (word) GROUP BY genre"""


def request_redirects(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """``(genre, requests, target)``: requested keys without a page, and the page that was meant.

    Those with a target are published as the table ``redirects``, which replaces
    the one before.
    """
    found = find_redirects(tables.genre_requests(spark, data_dir), valid_catalog(tables.genres(spark, data_dir))).checkpoint()
    redirects = found.where(F.col("target").isNotNull())
    publish(spark, work or scratch_path(spark, "request_redirects"), {"redirects": redirects})
    return found


def human_genre_ranking(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """``(rank, genre, count, automated)``: the ten genres that people mention most.

    Accounts that post from a template are left out of ``count`` and are
    published, with their posts and opening, as the table ``automated_accounts``.
    """
    mentions = mentions_by_opening(searched(spark, data_dir), tables.genre_terms(spark, data_dir)).checkpoint()
    automated = automated_accounts(mentions).checkpoint()
    publish(spark, work or scratch_path(spark, "human_genre_ranking"), {"automated_accounts": automated})
    return ranked(human_counts(mentions, automated).where("count > 0"), 10, "count", "genre")


HUMAN_GENRE_RANKING_SQL = rf"""WITH {SQL_POSTS_ONCE}, {SQL_SEARCHED}, {SQL_VOCAB}, {sql_accepted("accepted", "searched")},
openings AS (
    SELECT author_id, flatten(list_transform(
        string_split_regex(text, '\r\n|\r|\n'), lambda line: string_split(line, ' ')))[1:5] AS opening FROM searched),
repeated AS (SELECT author_id, opening, count(*) AS n FROM openings GROUP BY ALL),
bots AS (SELECT author_id FROM repeated GROUP BY author_id HAVING sum(n) >= 20 AND 2 * max(n) >= sum(n)),
counts AS (SELECT genre, count(*) FILTER (author_id NOT IN (FROM bots)) AS count,
                  count(*) FILTER (author_id IN (FROM bots)) AS automated FROM accepted GROUP BY genre)
SELECT row_number() OVER (ORDER BY count DESC, genre) AS rank, genre, count, automated
FROM counts WHERE count > 0 ORDER BY rank LIMIT 10"""
