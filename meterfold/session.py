"""Session settings and shared storage locations.

Jobs that persist tables (exports, incremental stores, stream checkpoints)
write under the session's checkpoint folder, which on a cluster must be
shared storage named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PYTHON_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings that suit these jobs; applied by ``build_session`` only.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    PYTHON_BATCH_LIMIT: "8m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "meterfold", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def limit_python_batches(spark: SparkSession) -> None:
    """Bound the bytes handed to Python at once, unless the session has its own bound.

    Batches are otherwise counted in rows, so long texts would need more memory.
    """
    if spark.conf.get(PYTHON_BATCH_LIMIT, None) is None:
        spark.conf.set(PYTHON_BATCH_LIMIT, RECOMMENDED_CONF[PYTHON_BATCH_LIMIT])


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if the session has none.

    A cluster must name shared storage in ``spark.checkpoint.dir``; only a
    local session falls back to a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="meterfold-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep its rows in the shared folder and go on from there.

    Works in a session without a checkpoint folder too. In a session made by
    ``build_session`` Spark removes the rows once nothing refers to them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "meterfold", job, uuid.uuid4().hex)
