"""Keyed count upserts into a relational table over JDBC.

Spark's JDBC writer inserts rows but has no upsert.  So each micro-batch is
written in parallel, through at most ``max_connections`` connections, into a
staging table, and then one set-based statement per batch, run by the
caller's ``execute`` function in one transaction, merges the staging rows
into the target and records the batch as applied.  Keys and counts travel
as data in the staging table; statement text holds only table names, so a
key with a quote in it is stored unchanged.  Keys longer than the target's
key column are not written; they are returned so the caller can report
them.

``execute(statements)`` must run the given statements in one transaction on
the target database (for example through a connection pool of the calling
service).  The statements below use standard ``MERGE``; databases without it
need their own dialect, passed as ``merge_sql``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Width of the key column of the database table.
MAX_KEY_LENGTH = 30

Executor = Callable[[Sequence[str]], None]

MERGE_SQL = """MERGE INTO {target} t
USING (SELECT genre, count FROM {staging}) s
ON LOWER(t.genre) = LOWER(s.genre)
WHEN MATCHED THEN UPDATE SET count = s.count
WHEN NOT MATCHED THEN INSERT (genre, count) VALUES (s.genre, s.count)"""

RECORD_SQL = """INSERT INTO {applied} (writer, batch_id)
SELECT DISTINCT writer, batch_id FROM {staging}"""


@dataclass
class JdbcCountsTable:
    """A relational counts table ``target`` at ``url``, with a staging table
    and a table of applied ``(writer, batch_id)`` pairs next to it."""

    url: str
    target: str
    execute: Executor
    properties: dict[str, str] = field(default_factory=dict)
    staging: str | None = None
    applied: str | None = None
    max_connections: int = 4
    max_key_length: int = MAX_KEY_LENGTH
    merge_sql: str = MERGE_SQL

    def __post_init__(self) -> None:
        self.staging = self.staging or f"{self.target}_staging"
        self.applied = self.applied or f"{self.target}_applied"

    def statements(self) -> list[str]:
        """The per-batch statements, in order, for one transaction."""
        return [
            self.merge_sql.format(target=self.target, staging=self.staging),
            RECORD_SQL.format(applied=self.applied, staging=self.staging),
        ]

    def _reader(self, spark, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self.properties)

    def is_applied(self, spark, writer: str, batch_id: int) -> bool:
        applied = self._reader(spark, self.applied)
        return not applied.filter((F.col("writer") == writer) & (F.col("batch_id") == batch_id)).isEmpty()

    def upsert(self, updates: DataFrame, writer: str, batch_id: int) -> DataFrame:
        """Merge ``(genre, count)`` rows as batch ``batch_id`` of ``writer``.

        Returns the rows not written because their key is null or too long.
        A batch already applied is skipped (and nothing is returned).
        """
        spark = updates.sparkSession
        if self.is_applied(spark, writer, batch_id):
            return updates.limit(0).select("genre", "count")
        valid = F.col("genre").isNotNull() & (F.length("genre") <= self.max_key_length)
        rows = updates.select("genre", "count").persist()
        try:
            (
                rows.filter(valid)
                .withColumn("writer", F.lit(writer))
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .coalesce(self.max_connections)
                .write.mode("overwrite")
                .option("truncate", "true")
                .option("createTableColumnTypes", f"genre VARCHAR({self.max_key_length}), writer VARCHAR(200)")
                .jdbc(self.url, self.staging, properties=self.properties)
            )
            self.execute(self.statements())
            return rows.filter(~valid).checkpoint()
        finally:
            rows.unpersist()

    def read(self, spark) -> DataFrame:
        """The target table as committed."""
        return self._reader(spark, self.target).select("genre", "count")
