"""Publish a set of tables together as one atomic version.

Used for tables replaced as a whole on every run (the catalog and its
quarantine).  Each run writes ``<root>/data/<version>/<name>`` for every
table, then one marker file ``<root>/commits/<version>``; readers take the
highest version with a marker, so a rerun replaces and never appends, and a
half-written version is never seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrepulse.session import is_missing_path

MARKER_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest published version under ``root``, or None."""
    try:
        markers = (
            spark.read.schema(MARKER_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(f"{root.rstrip('/')}/commits")
        )
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    return markers.agg(F.max("version")).first()[0]


def publish(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], version: int | None = None
) -> int:
    """Write ``tables`` as ``version`` (default: the next one) under ``root``
    and publish it.  Publishing a version again replaces it, so a replayed
    streaming batch that passes its batch id as the version is harmless."""
    root = root.rstrip("/")
    if version is None:
        current = latest_version(spark, root)
        version = 0 if current is None else current + 1
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/data/{version}/{name}")
    spark.createDataFrame([(version,)], MARKER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{root}/commits/{version}"
    )
    return version


def read_published(
    spark: SparkSession, root: str, name: str, schema: T.StructType, version: int | None = None
) -> DataFrame:
    """Table ``name`` of ``version`` (default: the latest published one); empty if none."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/data/{version}/{name}")
