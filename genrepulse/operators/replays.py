"""Genre counts of received lines, without those that were received again.

A connection that is replayed sends all its lines once more after a fixed time,
and a row that is landed twice is stored twice.  Both look like new lines to a
job that counts what arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrepulse.operators.tokens import accepted_words, line_words

REPLAYED_AFTER = "10 minutes"


def counts_without_replays(lines: DataFrame, genre_terms: DataFrame, after: str = REPLAYED_AFTER) -> DataFrame:
    """``(genre, counted, count)``: accepted words in all rows, and in the rows that are new.

    Of equal rows one is new.  None is when the same line of the same connection
    was there exactly ``after`` earlier, itself a replay or not.  A line without
    a time replays nothing.

    Each row is grouped at its own time and marks the time of its replay, so one
    aggregate finds copies and replays, and no line is joined with another.
    """
    at = F.col("received_at")
    own = F.struct(at.alias("at"), F.lit(1).alias("rows"))
    replay = F.when(at.isNotNull(), F.struct((at + F.expr(f"INTERVAL {after}")).alias("at"), F.lit(0).alias("rows")))
    distinct = (
        lines.select("fetch_id", "value", F.inline(F.array_compact(F.array(own, replay))))
        .groupBy("fetch_id", "value", "at")
        .agg(F.sum("rows").alias("rows"), F.min("rows").alias("new"))  # new: 0 with a mark, else 1
        .where("rows > 0")
    )
    words = accepted_words(line_words(distinct, keep=("rows", "new")), genre_terms)
    return words.groupBy("genre").agg(F.sum("rows").alias("counted"), F.sum("new").cast("bigint").alias("count"))
