"""Jobs that land posts, learn from annotations and look for glued words."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from genrepulse.operators.annotations import labelled_posts, train_genre_classifier
from genrepulse.operators.counts import word_counts
from genrepulse.operators.fusion import fused_words
from genrepulse.operators.posts import latest_delivery
from genrepulse.operators.suggestions import typical_words
from genrepulse.operators.tokens import line_words
from genrepulse.plans.common import SQL_POSTS_ONCE
from genrepulse.session import scratch_path
from genrepulse.sources import tables
from genrepulse.sources.posts import read_posts_table, start_post_ingest
from genrepulse.streaming.sources import table_glob

log = logging.getLogger(__name__)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model_path", T.StringType()),
        T.StructField("held_out_accuracy", T.DoubleType()),
        T.StructField("majority_accuracy", T.DoubleType()),
    ]
)


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the post files into a table with one row per post_id."""
    root = scratch_path(spark, "ingest_posts")
    query = start_post_ingest(spark, table_glob(data_dir, "posts"), f"{root}/posts", f"{root}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_posts_table(spark, f"{root}/posts")


INGEST_POSTS_SQL = f"""WITH {SQL_POSTS_ONCE}
SELECT * FROM posts_once WHERE post_id IS NOT NULL AND created_at IS NOT NULL"""


def genre_annotation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, predicted)`` for held-out labelled posts.

    Trains on the service's genre annotations, saves the fitted model and
    writes its held-out accuracy next to it (``<root>/metrics``).
    """
    root = scratch_path(spark, "genre_annotation_classifier")
    posts = latest_delivery(tables.posts(spark, data_dir))
    result = train_genre_classifier(posts, model_path=f"{root}/model")
    spark.createDataFrame(
        [(f"{root}/model", float(result.accuracy), float(result.baseline))], METRICS_SCHEMA
    ).write.mode("overwrite").parquet(f"{root}/metrics")
    return result.predictions


def feed_fused_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token, first_part, second_part, genre, occurrences)``: line-stream
    tokens that glue a vocabulary spelling to a neighbouring post's word."""
    counts = word_counts(line_words(tables.feed_lines(spark, data_dir)))
    return fused_words(counts, tables.genre_terms(spark, data_dir))


def suggest_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the counting vocabulary lacks, the most typical of each annotated genre."""
    labelled = labelled_posts(latest_delivery(tables.posts(spark, data_dir))).checkpoint()
    return typical_words(labelled, tables.genre_terms(spark, data_dir))


SUGGEST_VOCABULARY_SQL = rf"""WITH {SQL_POSTS_ONCE},
tagged AS (
    SELECT post_id, text, list_distinct([a.entity FOR a IN annotations
        IF a.domain = 'Music Genre' AND a.entity IS NOT NULL]) AS entities
    FROM posts_once WHERE text IS NOT NULL),
labelled AS (SELECT post_id, text, entities[1] AS entity FROM tagged WHERE len(entities) = 1),
lines AS (SELECT post_id, entity, unnest(string_split_regex(text, '\r\n|\r|\n')) AS line FROM labelled),
words AS (SELECT DISTINCT post_id, entity, unnest(string_split(line, ' ')) AS word FROM lines),
w AS (SELECT word, count(*) AS n FROM words GROUP BY word),
e AS (SELECT entity, count(*) AS n FROM labelled GROUP BY entity),
cells AS (
    SELECT b.entity, b.word, b.n AS posts, w.n AS wn, e.n AS en, (SELECT count(*) FROM labelled) AS t
    FROM (SELECT entity, word, count(*) AS n FROM words GROUP BY ALL) b JOIN w USING (word) JOIN e USING (entity)),
scored AS (
    SELECT entity, word, posts, round(2 * (
        posts * ln(posts * t / (wn::DOUBLE * en))
        + CASE WHEN wn > posts THEN (wn - posts) * ln((wn - posts) * t / (wn::DOUBLE * (t - en))) ELSE 0 END
        + CASE WHEN en > posts THEN (en - posts) * ln((en - posts) * t / ((t - wn)::DOUBLE * en)) ELSE 0 END
        + CASE WHEN t - wn - en + posts > 0
               THEN (t - wn - en + posts) * ln((t - wn - en + posts) * t / ((t - wn)::DOUBLE * (t - en))) ELSE 0 END
    ), 6) AS score
    FROM cells WHERE posts * t > wn * en AND word NOT IN (SELECT word FROM genre_terms WHERE word IS NOT NULL)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY score DESC, word) AS rank FROM scored)
SELECT entity, rank, word, posts, score FROM ranked WHERE rank <= 10"""
