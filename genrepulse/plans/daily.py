"""The daily job: take in newly fetched posts and publish the day's genre chart.

Stored posts hold one row per post, and stored genre counts belong to them.  A
post that is delivered again replaces its stored row.  So a run counts only the
posts it touches, before and after, and adds the difference to the stored counts.

A run publishes counts and charts together as one version numbered by its day,
and merges the posts after that.  A run that stopped in between is finished by
running the same day again; a day that is done changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrepulse.operators.posts import latest_delivery
from genrepulse.operators.ranking import ranked_genres
from genrepulse.operators.search import search_condition
from genrepulse.plans.common import SQL_KEYWORDS, SQL_VOCAB, accepted_tokens, sql_accepted
from genrepulse.schemas import COUNTS
from genrepulse.session import scratch_path
from genrepulse.sources import tables
from genrepulse.sources.posts import BucketedPostsTable, rejected_condition
from genrepulse.store.versioned import latest_version, publish, read_published

CHARTS = T.StructType([T.StructField("run_day", T.DateType()), T.StructField("rank", T.LongType()), *COUNTS.fields])
WRITER = "daily charts"
EPOCH = dt.date(1970, 1, 1)


class DailyCharts:
    """Stored posts, genre counts and charts under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, genre_terms: DataFrame, buckets: int = 16) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.genre_terms = genre_terms
        self.posts = BucketedPostsTable(spark, f"{self.root}/posts", buckets, layered=True)
        self._published = latest_version(spark, f"{self.root}/charts")

    def counts(self) -> DataFrame:
        """``(genre, count)`` over the stored posts."""
        return self._read("counts", COUNTS)

    def charts(self) -> DataFrame:
        """``(run_day, rank, genre, count)`` of all days."""
        return self._read("charts", CHARTS)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_published(self.spark, f"{self.root}/charts", name, schema, self._published)

    def _changes(self, received: DataFrame) -> DataFrame:
        """``(genre, count)`` to add to the stored counts, negative to take back.

        Of each received post the stored row is taken back and the winning one
        added; where the stored row wins, it does neither.
        """
        # Of the stored posts only keys and the texts that count are shuffled.
        text = F.when(search_condition(), F.col("text")).alias("text")
        slim = lambda posts: posts.select("post_id", "fetched_at", "fetch_id", text)
        delivered = received.select("post_id").distinct()
        replaced = latest_delivery(slim(self.posts.deliveries()).join(delivered, "post_id", "left_semi"))
        rows = replaced.withColumn("stored", F.lit(1)).unionByName(slim(received).withColumn("stored", F.lit(0)))
        newest = Window.partitionBy("post_id").orderBy(F.desc("fetched_at"), F.desc("fetch_id"), F.desc("stored"))
        wins = (F.row_number().over(newest) == 1).cast("int")
        counted = rows.withColumn("times", wins - F.col("stored")).where("times <> 0")
        mentions = accepted_tokens(counted, self.genre_terms, keep=("times",))
        return mentions.groupBy("genre").agg(F.sum("times").alias("count"))

    def run(self, day: dt.date, received: DataFrame) -> bool:
        """Take in the rows ``received`` on ``day``; False if that day is done.

        Days are run in order.
        """
        number = (day - EPOCH).days
        merged = self.posts.last_batch(WRITER)
        if merged >= number:
            return False
        if self._published is not None and merged < self._published < number:
            raise ValueError(f"the run of {EPOCH + dt.timedelta(self._published)} has to be finished first")
        received = received.where(~rejected_condition())
        if self._published != number:
            added = self.counts().unionByName(self._changes(received)).groupBy("genre").agg(F.sum("count").alias("count"))
            counts = added.where(F.col("count") > 0).coalesce(1).checkpoint()  # a row for each genre
            chart = ranked_genres(counts).select(F.lit(day).alias("run_day"), "rank", "genre", "count")
            charts = self.charts().unionByName(chart).coalesce(1)
            publish(self.spark, f"{self.root}/charts", {"counts": counts, "charts": charts}, version=number)
            self._published = number
        self.posts.merge(received, number, WRITER)
        return True


def daily_genre_charts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """``(run_day, rank, genre, count)``: the ten top genres after each day's posts.

    Runs every day of the ``posts`` table that ``work`` has not seen.
    """
    posts = tables.posts(spark, data_dir)
    charts = DailyCharts(spark, work or scratch_path(spark, "daily_genre_charts"), tables.genre_terms(spark, data_dir))
    fetched = F.col("fetched_at").cast("date")
    for row in posts.select(fetched.alias("day")).distinct().orderBy("day").toLocalIterator():  # a row for each day
        start = F.lit(row.day).cast("timestamp_ntz")
        charts.run(row.day, posts.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < start + F.expr("INTERVAL 1 DAY"))))
    return charts.charts()


DAILY_GENRE_CHARTS_SQL = f"""WITH days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS run_day FROM posts),
stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.run_day, p.*, row_number() OVER (
            PARTITION BY d.run_day, post_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM days d JOIN posts p ON CAST(p.fetched_at AS DATE) <= d.run_day) WHERE rn = 1),
found AS (SELECT * FROM stored WHERE {SQL_KEYWORDS} AND lang = 'en' AND NOT coalesce(is_repost, false)),
{SQL_VOCAB},
{sql_accepted("accepted", "found")},
counts AS (SELECT run_day, genre, count(*) AS count FROM accepted GROUP BY run_day, genre),
r AS (SELECT run_day, row_number() OVER (PARTITION BY run_day ORDER BY count DESC, genre) AS rank, genre, count FROM counts)
SELECT run_day, rank, genre, count FROM r WHERE rank <= 10"""
