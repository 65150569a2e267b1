"""Session-level settings the jobs rely on: checkpoint folder and output location."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Session setting naming the folder under which written tables go; defaults to the warehouse.
LAKE_DIR_CONF = "spark.petstar.lake.dir"
# Byte budget below which a dimension's join keys are broadcast instead of shuffled.
BROADCAST_LIMIT_CONF = "spark.petstar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder.

    The cluster names it in `spark.checkpoint.dir`; only when that is unset (local runs)
    a folder under the warehouse is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(lake_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return configured


def lake_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    root = spark.conf.get(LAKE_DIR_CONF, None)
    if not root:
        root = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "petstar")
    return root


def source_lake(spark: SparkSession, source_dir: str) -> str:
    """Output folder for tables derived from one source folder (one per distinct source)."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(lake_root(spark), digest)


def new_output(spark: SparkSession, source_dir: str, name: str) -> str:
    """A folder that no other run writes to, for tables derived from `source_dir`."""
    return os.path.join(source_lake(spark, source_dir), name, uuid.uuid4().hex)


def modified_at(spark: SparkSession, path: str) -> int:
    """When `path` was last written, in milliseconds."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).getModificationTime()


def broadcast_limit(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_LIMIT_CONF, None)
    return int(value) if value is not None else DEFAULT_BROADCAST_LIMIT


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS or object store alike)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
