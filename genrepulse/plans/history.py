"""Genre counts in daily runs, with a look back at each day of the last week.

The counts after a day's run are a version numbered by its date.  Version 0 is
what the store held before the first run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrepulse.operators.counts import genre_counts
from genrepulse.operators.tokens import accepted_words, line_words
from genrepulse.plans.common import SQL_VOCAB
from genrepulse.schemas import COUNTS
from genrepulse.session import scratch_path
from genrepulse.sources import tables
from genrepulse.store.history import pinned, published_versions, remove_versions
from genrepulse.store.versioned import publish, read_published

EPOCH = dt.date(1970, 1, 1)
SHOWN_DAYS = 7
#: ``counted`` is what the runs counted; null where ``count`` is still from before them.
STORED = T.StructType([*COUNTS.fields, T.StructField("counted", T.LongType())])


def versions_by_day(versions: list[int], days: int = SHOWN_DAYS) -> dict[int, list[int]]:
    """For each version that the last ``days`` days need, the days that it shows."""
    shown: dict[int, list[int]] = {}
    last = versions[-1] if versions else 0
    for day in range(last - days + 1, last + 1) if last else ():
        shown.setdefault(max(v for v in versions if v <= day), []).append(day)
    return shown


class CountsByDay:
    """Counts under ``root`` as each day's run left them; one writer at a time.

    A version goes when no shown day needs it.  An object removes only versions
    that it published itself; those of an earlier process stay, and
    :meth:`left_over` lists them for whoever looks after the storage.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: set[int] = set()
        self._versions = published_versions(spark, self.root)
        if not self._versions:
            self._publish(initial.select("genre", "count", F.lit(None).cast("bigint").alias("counted")), 0)

    def _publish(self, counts: DataFrame, version: int) -> None:
        publish(self.spark, self.root, {"counts": counts.coalesce(1)}, version)  # a row for each genre
        self._own.add(version)
        self._versions.append(version)

    def run(self, day: dt.date, lines: DataFrame, genre_terms: DataFrame) -> bool:
        """Count the ``lines`` received on ``day``; False if that day or a later one is done.

        A genre counted for the first time replaces the count from before the
        runs, keys matched ignoring case and spelled as stored.
        """
        number = (day - EPOCH).days
        if number <= self._versions[-1]:
            return False
        found = genre_counts(accepted_words(line_words(lines), genre_terms))
        new = found.groupBy(F.lower("genre").alias("key")).agg(F.min("genre").alias("spelled"), F.sum("count").alias("new"))
        stored = read_published(self.spark, self.root, "counts", STORED, self._versions[-1])
        both = stored.withColumn("key", F.lower("genre")).join(new, "key", "full_outer")
        counted = F.when(F.col("new").isNull(), F.col("counted")).otherwise(F.coalesce("counted", F.lit(0)) + F.col("new"))
        merged = both.select(F.coalesce("genre", "spelled").alias("genre"), "count", counted.alias("counted"))
        self._publish(merged.withColumn("count", F.coalesce("counted", "count")), number)
        obsolete = self._own & set(self.left_over())
        self._versions = [version for version in self._versions if version not in obsolete]
        self._own = (self._own - obsolete) | remove_versions(self.spark, self.root, obsolete)
        return True

    def left_over(self) -> list[int]:
        """Versions that no shown day needs."""
        return sorted((set(self._versions) | self._own) - versions_by_day(self._versions).keys())

    def week(self) -> DataFrame:
        """``(day, genre, count)``: the counts at the end of each of the seven days up to the last run.

        Written down at once, so later runs don't disturb it.
        """
        with pinned(self.spark, self.root) as versions:
            shown = [
                read_published(self.spark, self.root, "counts", STORED, version).select(
                    F.explode(F.array(*(F.lit(EPOCH + dt.timedelta(day)) for day in days))).alias("day"), "genre", "count"
                )
                for version, days in versions_by_day(versions).items()
            ]
            empty = self.spark.createDataFrame([], T.StructType([T.StructField("day", T.DateType()), *COUNTS.fields]))
            return reduce(DataFrame.unionByName, shown, empty).checkpoint()


def store_week_history(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """``(day, genre, count)``: the counts store at the end of each of the last seven days.

    Runs every day of ``feed_lines`` that ``work`` has not seen.
    """
    lines, terms = tables.feed_lines(spark, data_dir), tables.genre_terms(spark, data_dir)
    store = CountsByDay(spark, work or scratch_path(spark, "store_week_history"), tables.popular_genres(spark, data_dir))
    received = F.col("received_at")
    days = lines.where(received.isNotNull()).select(received.cast("date").alias("day")).distinct().orderBy("day")
    for row in days.toLocalIterator():  # a row for each day
        start = F.lit(row.day).cast("timestamp_ntz")
        store.run(row.day, lines.where((received >= start) & (received < start + F.expr("INTERVAL 1 DAY"))), terms)
    return store.week()


STORE_WEEK_HISTORY_SQL = f"""WITH {SQL_VOCAB},
words AS (SELECT CAST(received_at AS DATE) AS received, unnest(string_split(value, ' ')) AS word FROM feed_lines),
last AS (SELECT CAST(max(received_at) AS DATE) AS day FROM feed_lines),
days AS (SELECT day - CAST(back AS INTEGER) AS day FROM last, range(7) AS r(back)),
counted AS (SELECT day, genre, count(*) AS count FROM days JOIN words ON received <= day JOIN vocab USING (word) GROUP BY ALL),
before AS (SELECT day, genre, count FROM days, popular_genres)
SELECT coalesce(b.day, c.day) AS day, coalesce(b.genre, c.genre) AS genre,
       CASE WHEN c.genre IS NOT NULL THEN c.count ELSE b.count END AS count
FROM before b FULL OUTER JOIN counted c ON b.day = c.day AND lower(b.genre) = lower(c.genre)"""
