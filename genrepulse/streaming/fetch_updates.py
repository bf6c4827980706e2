"""Running word totals after each fetch of the line stream.

A fetch is a batch of its own, but far too small for a micro-batch of its own.
So a micro-batch takes all fetches that have landed, numbers them in order of
arrival, and works out the totals after each of them at once.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrepulse.operators.tokens import line_words
from genrepulse.store.versioned import publish, read_published
from genrepulse.streaming.queries import WORD_VIEWS_SCHEMA, FolderSink

UPDATES = T.StructType([T.StructField("batch_id", T.LongType()), *WORD_VIEWS_SCHEMA.fields])
_LAST = T.StructType([T.StructField("last", T.LongType())])

#: Called as ``handler(batch_id, rows)`` with the changed words and their totals.
FetchHandler = Callable[[int, pd.DataFrame], None]


def keep_quiet(batch_id: int, rows: pd.DataFrame) -> None:
    """The handler of those who only want the stored rows."""


class FetchUpdatesSink(FolderSink):
    """Hands each fetch's changed words to ``handler`` and keeps them under ``root``.

    The handler runs once for each fetch, on the executors, several at a time.
    Work that is repeated after a failure reaches it with the same id and rows.
    A fetch that goes on in a later micro-batch is another batch there.
    """

    def __init__(self, root: str, handler: FetchHandler = keep_quiet) -> None:
        super().__init__(root)
        self.handler = handler

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, handler = batch.sparkSession, self.handler
        totals, last = spark.createDataFrame([], WORD_VIEWS_SCHEMA), -1
        if batch_id > 0:
            totals = read_published(spark, self.root, "totals", WORD_VIEWS_SCHEMA, batch_id - 1)
            last = read_published(spark, self.root, "last", _LAST, batch_id - 1).first()["last"]

        arrived = batch.groupBy("fetch_id").agg(F.min("received_at").alias("at"))
        place = F.row_number().over(Window.orderBy("at", "fetch_id"))  # a row for each fetch
        fetches = arrived.select("fetch_id", (place + F.lit(last)).cast("bigint").alias("batch_id"))
        counts = line_words(batch, keep=("fetch_id",)).groupBy("fetch_id", "word").agg(F.count(F.lit(1)).alias("n"))
        so_far = F.sum("n").over(Window.partitionBy("word").orderBy("batch_id"))
        updates = (
            counts.join(fetches, "fetch_id")
            .select("batch_id", "word", so_far.alias("added"))
            .join(totals, "word", "left")
            .select("batch_id", "word", (F.col("added") + F.coalesce("views", F.lit(0))).alias("views"))
        )

        def deliver(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            handler(int(key[0]), rows)
            return rows

        path = f"{self.root}/updates/run={batch_id}"
        updates.groupBy("batch_id").applyInPandas(deliver, UPDATES).write.mode("overwrite").parquet(path)

        written = spark.read.schema(UPDATES).parquet(path).select("word", "views")
        totals = written.unionByName(totals).groupBy("word").agg(F.max("views").alias("views"))
        numbered = fetches.agg(F.coalesce(F.max("batch_id"), F.lit(last)).cast("bigint").alias("last"))
        publish(spark, self.root, {"totals": totals, "last": numbered}, version=batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """``(batch_id, word, views)`` of all fetches so far."""
        return spark.read.schema(UPDATES).parquet(f"{self.root}/updates").select(*UPDATES.fieldNames())
