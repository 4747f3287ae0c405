"""Session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, which matters more than the initial partition count; on a cluster
    give ``shuffle_partitions`` a value sized for the largest shuffle and let
    adaptive execution shrink it. Streaming state lives in RocksDB so that a
    large deduplication state spills to disk instead of the executor heap.
    Checkpoints that gated loads take are removed by Spark once nothing
    refers to them. Times are UTC so that date labels do not depend on the
    machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        # A repeated key is valid JSON; the last value counts.
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Job outputs that are not given an explicit location, and lineage cuts,
    go below it. When the setting is absent on a local session, a fresh
    temporary folder becomes the checkpoint folder; on a cluster an absent
    setting is an error, since a machine-local folder would not be shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared work folder."""
    return f"{shared_dir(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


@contextmanager
def work_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder below the shared work folder, deleted when the block ends."""
    path = run_dir(spark, job)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
