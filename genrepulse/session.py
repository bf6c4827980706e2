"""Session settings and the shared work folder.

Jobs that keep state (stores, streaming checkpoints, landed files) place it
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  A machine-local temporary folder would be lost with the
machine, so the library never picks one itself.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings that suit these jobs on any cluster size: AQE re-plans shuffles at
# run time (coalescing small partitions, splitting skewed ones), timestamps are
# wall-clock values without a zone, Arrow moves batches to Python, and
# streaming state (every distinct word, every seen post id) lives in RocksDB
# on local disk with its changes checkpointed, not on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "genrepulse",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the cluster names none: state written elsewhere would not
    survive the loss of an executor or of the driver's machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/genrepulse/{name}-{uuid.uuid4().hex}"
