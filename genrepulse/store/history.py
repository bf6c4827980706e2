"""Keep the versions of a table that someone still needs, and remove the others.

A version is obsolete for its owner before it is for its readers: a query reads
files long after it was planned.  So a reader pins what it begins to read::

    with pinned(spark, root) as versions:
        read_published(spark, root, "counts", schema, versions[-1]).collect()

Removal first withdraws the version's marker, then looks for pins, and leaves
the files while there are any.  A reader pins first and looks for the markers
again after that.  Whichever comes second sees the other, so no pinned version
loses its files.  The pin of a reader that was killed stays and keeps its
versions until someone deletes it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from genrepulse.session import is_missing_path
from genrepulse.store.versioned import MARKER_SCHEMA


def _folder(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path``, and ``path`` as it takes it."""
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(context._jsc.hadoopConfiguration()), location


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """All published versions under ``root``, ascending; markers are listed, not read."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/commits")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return []
    return sorted({int(found[1]) for found in (re.search(r"/commits/(\d+)/[^/]+$", file) for file in markers.inputFiles()) if found})


@contextmanager
def pinned(spark: SparkSession, root: str) -> Iterator[list[int]]:
    """The published versions, whose files stay until the block ends."""
    while True:
        versions = published_versions(spark, root)
        files, pin = _folder(spark, f"{root}/readers/{versions[0] if versions else 0}-{uuid.uuid4().hex}")
        files.mkdirs(pin)
        try:
            if published_versions(spark, root)[: len(versions)] == versions:
                yield versions
                return
        finally:
            files.delete(pin, True)


def _oldest_pinned(spark: SparkSession, root: str) -> int | None:
    files, readers = _folder(spark, f"{root}/readers")
    if not files.exists(readers):
        return None
    return min((int(pin.getPath().getName().split("-")[0]) for pin in files.listStatus(readers)), default=None)


def remove_versions(spark: SparkSession, root: str, versions: Iterable[int]) -> set[int]:
    """Withdraw ``versions``; return those whose files had to stay for a reader.

    Call it again with these later.  Pass only versions that this process has
    published itself.
    """
    versions = set(versions)
    for version in versions:
        files, marker = _folder(spark, f"{root}/commits/{version}")
        files.delete(marker, True)
    oldest = _oldest_pinned(spark, root)
    kept = {version for version in versions if oldest is not None and version >= oldest}
    for version in versions - kept:
        files, data = _folder(spark, f"{root}/data/{version}")
        files.delete(data, True)
    return kept
