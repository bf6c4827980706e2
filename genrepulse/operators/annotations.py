"""The search service's genre annotations: counts, and a text classifier
trained on them.

The classifier is a Spark ML pipeline: a SQL stage counts the whole-word
mentions of each genre term in the text (the same matching rule as the
search), and a random forest learns the annotated entity from those counts.
The feature set is fixed by the terms, so the model does not grow with the
data, and training is distributed across the partitions of the labelled
posts.  Bag-of-words features were tried and did worse: most words are
noise shared by every genre.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrepulse.operators.search import ANY_OF_TERMS

log = logging.getLogger(__name__)

GENRE_DOMAIN = "Music Genre"
HOLDOUT_MODULUS = 5
NUM_TREES = 20
MAX_DEPTH = 8
SEED = 7


def genre_entities(annotations: Column, domain: str = GENRE_DOMAIN) -> Column:
    """Distinct non-null entities of ``domain`` in an annotation list."""
    tagged = F.filter(annotations, lambda a: (a["domain"] == F.lit(domain)) & a["entity"].isNotNull())
    return F.array_distinct(F.transform(tagged, lambda a: a["entity"]))


def annotation_genre_counts(posts: DataFrame) -> DataFrame:
    """``(entity, posts)``: posts carrying each genre entity, each post once."""
    return (
        posts.select("post_id", F.explode(genre_entities(F.col("annotations"))).alias("entity"))
        .groupBy("entity")
        .agg(F.countDistinct("post_id").alias("posts"))
    )


def labelled_posts(posts: DataFrame) -> DataFrame:
    """``(post_id, text, label)`` for posts with text and exactly one genre entity."""
    entities = genre_entities(F.col("annotations"))
    return posts.filter(F.col("text").isNotNull() & (F.size(entities) == 1)).select(
        "post_id", "text", entities.getItem(0).alias("label")
    )


def holdout_condition(modulus: int = HOLDOUT_MODULUS) -> Column:
    return F.pmod(F.col("post_id"), F.lit(modulus)) == 0


@dataclass
class GenreClassifier:
    model: PipelineModel
    labels: list[str]
    accuracy: float
    baseline: float
    predictions: DataFrame


def _term_counts_sql(terms: tuple[str, ...]) -> str:
    counts = ", ".join(
        "regexp_count(lower(text), '(?<![\\\\p{L}\\\\p{N}])"
        + re.escape(term.lower()).replace("\\", "\\\\").replace("'", "\\'")
        + f"(?![\\\\p{{L}}\\\\p{{N}}])') AS `_term_{i}`"
        for i, term in enumerate(terms)
    )
    return f"SELECT *, {counts} FROM __THIS__"


def _pipeline(terms: tuple[str, ...]) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=_term_counts_sql(terms)),
            VectorAssembler(inputCols=[f"_term_{i}" for i in range(len(terms))], outputCol="features"),
            RandomForestClassifier(
                featuresCol="features", labelCol="label_index", numTrees=NUM_TREES, maxDepth=MAX_DEPTH, seed=SEED
            ),
        ]
    )


def train_genre_classifier(
    posts: DataFrame, model_path: str | None = None, terms: tuple[str, ...] = ANY_OF_TERMS
) -> GenreClassifier:
    """Train on labelled posts with ``post_id mod 5 != 0`` and predict the
    held-out ones from their text.

    Returns the fitted model, its held-out accuracy, the accuracy of always
    answering the most common training label, and ``(post_id, predicted)``
    for the held-out posts.  The model is saved to ``model_path`` if given.
    """
    labelled = labelled_posts(posts)
    # Tree training aggregates over every partition on each pass; one
    # partition per core (merged without a shuffle) keeps passes cheap.
    cores = posts.sparkSession.sparkContext.defaultParallelism
    train = labelled.filter(~holdout_condition()).coalesce(cores).persist()
    test = labelled.filter(holdout_condition())
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(train)
    model = _pipeline(tuple(terms)).fit(indexer.transform(train))
    if model_path:
        model.write().overwrite().save(model_path)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = to_label.transform(model.transform(test)).select("post_id", "label", "predicted").persist()
    top_label = indexer.labels[0]
    stats = scored.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(top_label)).cast("double")).alias("baseline"),
    ).first()
    train.unpersist()
    log.info("genre classifier held-out accuracy %.3f (majority %.3f)", stats["accuracy"], stats["baseline"])
    return GenreClassifier(
        model, list(indexer.labels), stats["accuracy"], stats["baseline"], scored.select("post_id", "predicted")
    )
