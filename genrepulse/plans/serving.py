"""The running service: genres counted as lines arrive, and a ranking to look up.

Everything the service keeps is in one work folder: the stream's checkpoint, the
counts store and the published ranking.  Stopped in any way and started again on
that folder, it goes on where it was.  Others read the ranking from the same
folder while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from genrepulse.operators.catalog import valid_catalog
from genrepulse.plans.common import SQL_VALID_CATALOG
from genrepulse.plans.streams import STREAM_GENRE_UPSERT_SQL
from genrepulse.session import scratch_path
from genrepulse.sources import tables
from genrepulse.store import CountsStore, open_store
from genrepulse.streaming import queries as q
from genrepulse.streaming.sources import read_line_stream, table_glob


def _store(spark: SparkSession, data_dir: str, work: str) -> CountsStore:
    return open_store(spark, f"{work}/store", tables.popular_genres(spark, data_dir))


def start_live_ranking(
    spark: SparkSession, data_dir: str, work: str, landed: str | None = None, until_stopped: bool = True
) -> StreamingQuery:
    """Start counting the lines under ``landed`` (default: the ``feed_lines`` table).

    With ``until_stopped`` the query waits for new lines until its ``stop`` is
    called; otherwise it ends when it has read those that are there.
    """
    lines = read_line_stream(spark, landed or table_glob(data_dir, "feed_lines"))
    catalog = valid_catalog(tables.genres(spark, data_dir)).checkpoint()
    with q.state_partitions(spark, spark.sparkContext.defaultParallelism):
        return q.start_ranked_store(
            lines,
            tables.genre_terms(spark, data_dir),
            _store(spark, data_dir, work),
            catalog,
            f"{work}/ranking",
            f"{work}/checkpoint",
            available_now=not until_stopped,
        )


def current_genre_ranking(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """The described top ten of the store in ``work``, whether or not the service runs."""
    return q.stored_ranking(_store(spark, data_dir, work), valid_catalog(tables.genres(spark, data_dir)))


def live_genre_ranking(
    spark: SparkSession,
    data_dir: str,
    work: str | None = None,
    landed: str | None = None,
    until_stopped: bool = False,
) -> DataFrame:
    """``(rank, genre, count, description)`` once the lines are counted.

    With ``until_stopped`` that is when the process is interrupted.
    """
    work = work or scratch_path(spark, "live_genre_ranking")
    query = start_live_ranking(spark, data_dir, work, landed, until_stopped)
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return current_genre_ranking(spark, data_dir, work)


LIVE_GENRE_RANKING_SQL = f"""WITH {SQL_VALID_CATALOG},
held AS ({STREAM_GENRE_UPSERT_SQL}),
r AS (SELECT row_number() OVER (ORDER BY count DESC NULLS LAST, genre) AS rank, genre, count FROM held)
SELECT r.rank, r.genre, r.count, coalesce(nullif(v.description, ''), 'No data found') AS description
FROM r LEFT JOIN valid_catalog v ON lower(v.genre) = lower(r.genre) WHERE r.rank <= 10"""
