"""Global shuffle of a corpus into shards of equal row counts.

Training reads shards front to back, so each must be a uniform sample of the
corpus in random order.  A corpus larger than memory is shuffled in two
passes: records scatter into memory-sized buckets by a seeded hash, then each
bucket is permuted in memory (``shuffle`` is a Fisher-Yates permutation).  The
buckets laid end to end are a random order of the whole corpus, and cutting
that order into equal runs gives the shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.llm.common import as_record, corpus_table, named, unpack
from genrepulse.session import scratch_path

#: Text held by one bucket.  A task permutes one bucket in memory; raise it
#: with the executors' memory to keep the number of tasks low.
BUCKET_BYTES = 32 << 20


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    key: list[str] | None = None,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in it).

    Row counts of any two shards differ by at most one; with fewer rows than
    shards the last shards stay empty.  ``size`` is a row's size in bytes and
    only decides the number of buckets.  ``key`` names the columns that are
    hashed (default: all); name an id and few columns are read to count the
    buckets.  Rows equal in every key column share a bucket, so give columns
    that tell most rows apart.  The order depends on rows, seed and bucket
    size alone, not on the cluster.  Nulls hash like any value, repeated rows
    are each placed, and an empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    buckets = max(1, math.ceil((total or 0) / bucket_bytes))
    hashed = F.xxhash64(F.lit(seed), *[named(c) for c in key or df.columns])
    bucket = F.pmod(hashed, F.lit(buckets)).cast("int")

    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select(
        "bucket",
        F.expr("sum(n) OVER (ORDER BY bucket) - n").alias("start"),
    )

    # One partition per bucket.  The sort fixes the order in which the rows of
    # a bucket meet the permutation, so a task that runs again repeats it.
    tie = F.xxhash64(F.lit(seed + 1), *[named(c) for c in df.columns])
    permuted = (
        df.select(bucket.alias("bucket"), hashed.alias("hashed"), tie.alias("tie"), as_record(df))
        .repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("bucket", "hashed", "tie")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .join(F.broadcast(starts), "bucket")  # one small row for each bucket
        .select("start", F.posexplode(F.shuffle("records", F.lit(seed))).alias("at", "record"))
    )

    # The first `longer` shards hold one row more than the others.
    short, longer = divmod(rows, shards)
    edge = longer * (short + 1)
    place = F.col("start") + F.col("at")
    in_longer = place < edge
    past = place - edge
    return unpack(
        permuted,
        df.columns,
        {
            "shard": F.when(in_longer, F.floor(place / (short + 1)))
            .otherwise(longer + F.floor(past / max(short, 1)))
            .cast("int"),
            "slot": F.when(in_longer, place % (short + 1)).otherwise(past % max(short, 1)).cast("long"),
        },
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard, its rows in slot order.

    A bucket falls into few shards, so no further shuffle is needed and each
    shard has about as many files as it has buckets.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def text_bytes(text: Column) -> Column:
    """Bytes of a text in UTF-8, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 40 shards of equal row counts and list what these hold."""
    documents = corpus_table(spark, data_dir, "documents")
    size = text_bytes(F.col("text")) + 16
    placed = shuffle_into_shards(documents, 40, size, key=["doc_id"])
    path = scratch_path(spark, "document-shards")
    write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
