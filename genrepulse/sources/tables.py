"""Batch readers for the landed tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genrepulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (see :data:`genrepulse.schemas.TABLES`) from ``data_dir``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_updates")


def genre_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_requests")


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genres")


def genre_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_terms")


def popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "popular_genres")
