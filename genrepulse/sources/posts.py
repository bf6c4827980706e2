"""Land raw post files as a table with one row per post.

New files are picked up by the file stream source, which records the files
it has read in its checkpoint, so a restarted run skips them.  Each
micro-batch splits its rows into rejected ones (no post_id or no
created_at), kept in a quarantine folder, and valid ones, which are merged
into the posts table by post_id: among all deliveries of a post the one
with the latest ``fetched_at``, then the greatest ``fetch_id`` wins.  The
table is bucketed by a hash of post_id, and a merge rewrites only the
buckets the batch touches.  Each merge is published as a version of its own
that names the stream and batch it came from, so a replayed batch cannot apply
twice, a stream with a new checkpoint is not mistaken for a replay, and
readers never see half a merge.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from genrepulse import schemas
from genrepulse.session import is_missing_path
from genrepulse.operators.posts import latest_delivery
from genrepulse.streaming.sources import read_post_stream

def read_post_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed post files (``parquet`` or ``json``) with the declared schema;
    extra fields are ignored and nothing is inferred."""
    return spark.read.schema(schemas.POSTS).format(fmt).load(path)


def rejected_condition() -> F.Column:
    return F.col("post_id").isNull() | F.col("created_at").isNull()


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("data_version", T.LongType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("writer", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
DEFAULT_BUCKETS = 64


class BucketedPostsTable:
    """The posts table, one row per post_id, split into hash buckets of
    post_id and versioned per bucket.

    ``<root>/data/<version>/_bucket=<b>/`` holds bucket ``b`` as written by
    ``version``; ``<root>/manifests/<version>/`` is one file listing, for every
    bucket, the version folder that holds it, and the last batch of every writer.  A merge rewrites only the
    buckets its rows fall in and then writes the manifest, which publishes
    the whole version at once.  Readers take the highest manifest.

    With ``layered=True`` a merge writes only its own rows, into buckets of its own,
    and readers pick the latest delivery.  That suits many merges that each touch
    every bucket: what they write grows with the rows they bring, not with the table.

    The table has one writer at a time.  An object looks for the newest manifest
    once and then knows its own merges; open another to see those of others.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS, layered: bool = False) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.layered = layered
        self._known: list[Row] | None = None

    def bucket_of(self, post_id: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(post_id), F.lit(self.buckets)).cast("int")

    def _newest_manifest(self) -> list[Row]:
        """Rows of the newest manifest: where each bucket is, and each writer's last batch.

        Older manifests are listed but not read, so this costs the same after
        any number of merges.
        """
        if self._known is None:
            self._known = self._find_manifest()
        return self._known

    def _find_manifest(self) -> list[Row]:
        try:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.root}/manifests")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return []
        named = F.regexp_extract("path", r"/manifests/(\d+)/[^/]+$", 1).try_cast("bigint")
        version = files.select(named.alias("version")).agg(F.max("version")).first()[0]
        if version is None:
            return []
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifests/{version}").collect()

    def manifest(self) -> tuple[int | None, dict[int, int]]:
        """The latest version and its bucket -> data version map (at most
        ``buckets`` small rows)."""
        rows = self._newest_manifest()
        return (rows[0]["version"] if rows else None), _placement(rows)

    def _paths(self, placement: dict[int, int], buckets) -> list[str]:
        return [f"{self.root}/data/{placement[b]}/_bucket={b}" for b in sorted(buckets) if b in placement]

    def read(self) -> DataFrame:
        return latest_delivery(self.deliveries()) if self.layered else self.deliveries()

    def deliveries(self) -> DataFrame:
        """The stored rows; in a layered table one for each merge that brought the post."""
        _, placement = self.manifest()
        paths = self._paths(placement, placement.keys())
        if not paths:
            return self.spark.createDataFrame([], schemas.POSTS)
        return self.spark.read.schema(schemas.POSTS).parquet(*paths)

    def merge(self, rows: DataFrame, batch_id: int, writer: str = "") -> bool:
        """Merge ``rows`` (post deliveries), batch ``batch_id`` of ``writer``.

        False when that batch or a later one of the writer is already merged.
        A table written with another number of buckets is dealt out anew.
        """
        manifest = self._newest_manifest()
        last = _last_batches(manifest)
        if last.get(writer, -1) >= batch_id:
            return False
        placement = _placement(manifest)
        version = manifest[0]["version"] + 1 if manifest else 0
        bucket = self.bucket_of(F.col("post_id")) + F.lit(version * self.buckets if self.layered else 0)
        incoming = rows.select(*schemas.POSTS.fieldNames()).withColumn("_bucket", bucket)
        if placement and not self.layered and manifest[0]["buckets"] != self.buckets:
            old, kept = self.read(), {}
            touched = range(self.buckets)
        else:
            touched = [r[0] for r in incoming.select("_bucket").distinct().collect()]
            old_paths = self._paths(placement, touched)
            old = self.spark.read.schema(schemas.POSTS).parquet(*old_paths) if old_paths else None
            kept = placement
        if old is not None:
            incoming = old.withColumn("_bucket", self.bucket_of(F.col("post_id"))).unionByName(incoming)
        data = f"{self.root}/data/{version}"
        latest_delivery(incoming).repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(data)
        if len(touched) == self.buckets and not kept:  # some of the new buckets may be empty
            written = self.spark.read.parquet(data)
            touched = [r[0] for r in written.select("_bucket").distinct().collect()] if "_bucket" in written.columns else []
        placement = {**kept, **{b: version for b in touched}}
        entries = [(version, b, v, self.buckets, None, None) for b, v in sorted(placement.items())]
        last[writer] = batch_id
        entries += [(version, None, None, self.buckets, w, n) for w, n in sorted(last.items())]
        written = self.spark.createDataFrame(entries, MANIFEST_SCHEMA)
        written.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifests/{version}")
        self._known = [Row(*MANIFEST_SCHEMA.fieldNames())(*entry) for entry in entries]
        return True

    def last_batch(self, writer: str) -> int:
        """The last merged batch of ``writer``, -1 before its first."""
        return _last_batches(self._newest_manifest()).get(writer, -1)


def _placement(manifest: list[Row]) -> dict[int, int]:
    return {r["bucket"]: r["data_version"] for r in manifest if r["bucket"] is not None}


def _last_batches(manifest: list[Row]) -> dict[str, int]:
    last: dict[str, int] = {}
    for r in manifest:
        if r["writer"] is not None:
            last[r["writer"]] = max(r["batch_id"], last.get(r["writer"], r["batch_id"]))
    return last


class PostTableSink:
    """``foreachBatch`` handler that quarantines invalid rows and merges the
    rest into the bucketed posts table under ``root``."""

    def __init__(self, root: str, writer: str, buckets: int = DEFAULT_BUCKETS) -> None:
        self.root = root.rstrip("/")
        self.writer = writer
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = BucketedPostsTable(batch.sparkSession, f"{self.root}/table", self.buckets)
        if table.last_batch(self.writer) >= batch_id:
            return
        current, _ = table.manifest()
        version = 0 if current is None else current + 1
        batch.filter(rejected_condition()).write.mode("overwrite").parquet(f"{self.root}/quarantine/version={version}")
        table.merge(batch.filter(~rejected_condition()), batch_id, self.writer)


def start_post_ingest(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest every post file under ``landing`` that ``checkpoint`` has not seen.

    ``max_files_per_trigger`` bounds what one merge takes of a backlog.
    """
    stream = read_post_stream(spark, landing, fmt, max_files_per_trigger)
    sink = PostTableSink(root, checkpoint, buckets)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_posts_table(spark: SparkSession, root: str) -> DataFrame:
    """The ingested posts table: one row per post_id."""
    return BucketedPostsTable(spark, f"{root.rstrip('/')}/table").read()


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows rejected by ingestion, with the batch that rejected them."""
    return spark.read.schema(schemas.POSTS).parquet(f"{root.rstrip('/')}/quarantine")
