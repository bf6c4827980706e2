"""Load the genre catalog: validate, publish accepted rows, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrepulse.operators.catalog import validate_catalog
from genrepulse.store.versioned import publish, read_published

CATALOG_TABLE = "catalog"
QUARANTINE_TABLE = "quarantine"
CATALOG_SCHEMA = T.StructType(
    [T.StructField("genre", T.StringType()), T.StructField("description", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType(CATALOG_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def load_catalog(genres: DataFrame, root: str) -> DataFrame:
    """Publish the valid rows of ``genres`` as the catalog under ``root`` and
    the others, with their reason, as the quarantine, in one version.

    Returns ``(genre, description, accepted, reason)`` for every input row,
    read back from the published tables.
    """
    spark = genres.sparkSession
    verdicts = validate_catalog(genres)
    publish(
        spark,
        root,
        {
            CATALOG_TABLE: verdicts.filter("accepted").select("genre", "description"),
            QUARANTINE_TABLE: verdicts.filter(~F.col("accepted")).select("genre", "description", "reason"),
        },
    )
    return read_catalog(spark, root).select(
        "genre", "description", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    ).unionByName(
        read_published(spark, root, QUARANTINE_TABLE, QUARANTINE_SCHEMA).select(
            "genre", "description", F.lit(False).alias("accepted"), "reason"
        )
    )


def read_catalog(spark, root: str) -> DataFrame:
    """The published catalog ``(genre, description)``; empty before the first load."""
    return read_published(spark, root, CATALOG_TABLE, CATALOG_SCHEMA)
