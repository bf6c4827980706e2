"""Replayable streaming sources with declared schemas.

Files are the replayable source: the file source records which files each
micro-batch read in the checkpoint, so a restarted query reads exactly the
files it had not committed.  A socket source cannot replay, so it is not
offered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from genrepulse import schemas

LINE_ONLY = T.StructType([T.StructField("value", T.StringType())])


def _reader(spark: SparkSession, schema: T.StructType, fmt: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def read_line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One row per received line.

    ``parquet`` files carry ``(fetch_id, received_at, value)``; ``text``
    files give ``(value)``, one row per line.  ``path`` is a folder or a glob.
    """
    schema = LINE_ONLY if fmt == "text" else schemas.FEED_LINES
    return _reader(spark, schema, fmt, max_files_per_trigger).load(path)


def read_post_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed post files (``parquet`` or ``json``) as a stream, declared schema."""
    return _reader(spark, schemas.POSTS, fmt, max_files_per_trigger).load(path)


def read_request_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Logged genre detail requests as a stream, declared schema."""
    return _reader(spark, schemas.GENRE_REQUESTS, fmt, max_files_per_trigger).load(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the file of table ``name``; the file source
    needs a folder or a glob, not a single file path."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
