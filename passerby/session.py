"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time, and broadcast joins stay behind Spark's own
# size check (``autoBroadcastJoinThreshold``), falling back to sort-merge.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Wide demographic rows (over 100 fields) still get whole-stage codegen.
    "spark.sql.codegen.maxFields": "400",
    # Shuffle partitions are coalesced at run time towards this size, so a
    # generous partition count costs little on small inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "passerby", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def cluster_shuffle_partitions(input_bytes: int, target_bytes: int = 128 << 20, floor: int = 200,
                               ceiling: int = 8192) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    The measures shuffle only partially aggregated rows, far smaller than the
    scan, so one partition per ``target_bytes`` of input is a generous upper
    bound; adaptive execution coalesces the excess.  The ceiling keeps the
    map-output bookkeeping (mappers times reducers) manageable on very large
    inputs, where the few full-width shuffles (row-level joins) still get
    partitions of a few gigabytes at most.
    """
    return min(ceiling, max(floor, -(-input_bytes // target_bytes)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required.  When it is absent in a local session a fresh folder under the
    system temporary directory is made and recorded in the session, so later
    calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="passerby-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so it works on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

