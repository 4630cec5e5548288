"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC session time, adaptive
# execution with partition coalescing and skew-join splitting (hot products and
# reviewers), and Arrow for the pandas batch paths.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reviewlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    local master with neither set, a fresh scratch folder is created and
    registered; on a cluster an unset value is an error, because a node-local
    folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if path and not context_dir:
        spark.sparkContext.setCheckpointDir(path)
    path = path or context_dir
    if path:
        return path.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="reviewlake-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job writes its tables: ``reviewlake.output.dir`` if set, else a new
    folder under the checkpoint root."""
    base = spark.conf.get("reviewlake.output.dir", None)
    if base:
        return f"{base.rstrip('/')}/{job}"
    return work_dir(spark, job)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Cuts the lineage of a table that later steps read several times, so a lost
    executor or a second read does not recompute the upstream shuffles.
    """
    from pyspark.sql import functions as F
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    # Fresh column ids: the checkpointed relation keeps the upstream ids, which
    # would clash when it is joined back with tables of the same lineage.
    return saved.select(*[F.col(c).alias(c) for c in saved.columns])
