"""Session settings and the shared folder the jobs write to.

Jobs that persist something (listings tables, model bundles, streaming
checkpoints, lineage cuts) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; a
machine-local temporary folder is only made when the session runs in local
mode and the setting is absent.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

APP_NAME = "gavel"


def build_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffles at run
    time; skew-join splitting guards the one hot search term; timestamps are
    read and bucketed in UTC; streaming state lives in RocksDB, off the heap;
    Spark removes the lineage checkpoints it wrote once nothing refers to them.
    """
    builder = SparkSession.builder.appName(APP_NAME)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Read from the session. Only a local-mode session without the setting gets
    a fresh folder of its own, which is also registered as the checkpoint
    folder so that ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="gavel-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage "
        "that every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def dataset_key(tables_dir: str) -> str:
    """A short stable name for a folder of input tables."""
    path = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def table_state(spark: SparkSession, path: str) -> str:
    """A short name for the present content of a stored table: its files' names, sizes and times.

    Results that were stored for one state are not returned for another.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(str(tuple(files.agg(F.count("*"), F.sum(mark)).first())).encode()).hexdigest()[:12]


def stream_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a streaming job keeps its table and checkpoint, so that its next run goes on from there."""
    return "/".join([shared_dir(spark), "gavel", "streams", dataset_key(tables_dir), job])


def new_run_dir(spark: SparkSession, job: str, tables_dir: str | None = None) -> str:
    """A fresh output folder for one run of one job.

    Runs never overwrite each other's folders, so a rerun after a failure
    starts clean without deleting anything.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    parts = [shared_dir(spark), "gavel", "runs"]
    if tables_dir is not None:
        parts.append(dataset_key(tables_dir))
    parts.append(f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")
    return "/".join(parts)


def model_store(spark: SparkSession, tables_dir: str, name: str = "sale_model") -> str:
    """Where the bundles trained from one folder of tables are kept."""
    return "/".join([shared_dir(spark), "gavel", "models", dataset_key(tables_dir), name])
