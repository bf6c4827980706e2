"""Count genres in a post stream, each post as it was first delivered.

A post may come again, in the same micro-batch or a later one, and not always in
the order of its deliveries.  So the state keeps each post's earliest delivery
so far.  When an earlier one turns up, the text that was counted is taken back,
and the counts end up the same however the stream was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from genrepulse.operators.tokens import accepted_words, post_words
from genrepulse.schemas import COUNTS
from genrepulse.store import CountsStore, merge_counts
from genrepulse.store.versioned import publish, read_published
from genrepulse.streaming.queries import FolderSink, qualifying_posts, start_count_updates

_LAST = (1 << 63) - 1
_COUNTED = "post_id long, text string, known boolean, batch_id long"


def first_deliveries(posts: DataFrame) -> DataFrame:
    """``(post_id, text, known, new)`` of every post that a micro-batch delivers.

    The first delivery has the earliest ``fetched_at``, then the smallest
    ``fetch_id``, nulls last.  ``known`` posts came in an earlier batch too, and
    ``new`` tells whether the first delivery came in this one.  The state holds
    one text for each post.
    """
    at = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', fetched_at)")
    order = [F.coalesce(at, F.lit(_LAST)).alias("at"), F.coalesce("fetch_id", F.lit(_LAST)).alias("fetch")]
    # In a stream this is the time of the batch, the same for all its rows.
    rows = posts.select("post_id", *order, F.current_timestamp().alias("batch"), "text")
    delivered = rows.groupBy("post_id").agg(
        F.min(F.struct("at", "fetch", "batch", "text")).alias("first"),
        F.min("batch").alias("since"),
        F.max("batch").alias("now"),
    )
    known, new = F.col("since") < F.col("now"), F.col("first.batch") == F.col("now")
    return delivered.select("post_id", "first.text", known.alias("known"), new.alias("new"))


class FirstMentionsSink(FolderSink):
    """Adds each batch's changes to the totals so far and commits these to ``store``.

    ``root`` keeps the totals after each batch, so a batch that is run again
    starts from the same ones, and the texts that each batch counted, to take
    them back from.  A genre whose last mention was taken back gets
    the count from before the stream, or goes if there was none.
    """

    def __init__(self, store: CountsStore, genre_terms: DataFrame, writer: str, root: str) -> None:
        super().__init__(root)
        self.store = store
        self.genre_terms = genre_terms
        self.writer = writer

    def _texts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """``(text, times)``: texts to count (1) and to take back (-1)."""
        counted = spark.read.schema(_COUNTED).parquet(f"{self.root}/counted")
        now = counted.where(F.col("batch_id") == batch_id)
        texts = now.select("text", F.lit(1).alias("times"))
        replaced = now.where("known").select(F.col("post_id").alias("replaced"))
        if replaced.isEmpty():
            return texts
        before = counted.where(F.col("batch_id") < batch_id).join(
            replaced, F.col("post_id").eqNullSafe(F.col("replaced")), "left_semi"
        )
        taken_back = before.groupBy("post_id").agg(F.max_by("text", "batch_id").alias("text"))
        return texts.unionByName(taken_back.select("text", F.lit(-1).alias("times")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Written before anything else: a batch keeps its state only if it is computed.
        batch.where("new").drop("new").write.mode("overwrite").parquet(f"{self.root}/counted/batch_id={batch_id}")
        last = self.store.last_batch(self.writer)
        if last is not None and batch_id <= last:
            return
        spark = batch.sparkSession
        words = accepted_words(post_words(self._texts(spark, batch_id), keep=("times",)), self.genre_terms)
        changes = words.groupBy("genre").agg(F.sum("times").alias("count"))
        before = self.store.read()
        if batch_id > 0:
            before = read_published(spark, self.root, "before", COUNTS, batch_id - 1)
            known = read_published(spark, self.root, "totals", COUNTS, batch_id - 1).where("count > 0")
            changes = changes.unionByName(known).groupBy("genre").agg(F.sum("count").alias("count"))
        publish(spark, self.root, {"totals": changes, "before": before}, version=batch_id)

        totals = read_published(spark, self.root, "totals", COUNTS, batch_id)
        before = read_published(spark, self.root, "before", COUNTS, batch_id)
        gone = totals.groupBy(F.lower("genre").alias("gone")).agg(F.sum("count").alias("left")).where("left = 0").select("gone")
        same = F.lower("genre") == F.col("gone")
        others = self.store.read().join(gone, same, "left_anti").unionByName(before.join(gone, same, "left_semi"))
        self.store.commit(merge_counts(others, totals.where("count > 0")), self.writer, batch_id)


def start_first_mentions(
    posts: DataFrame, genre_terms: DataFrame, store: CountsStore, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``store`` current with the genres of searched posts, each counted as first delivered."""
    sink = FirstMentionsSink(store, genre_terms, checkpoint, root)
    return start_count_updates(first_deliveries(qualifying_posts(posts)), sink, checkpoint, available_now)
