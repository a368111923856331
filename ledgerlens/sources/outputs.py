"""Versioned output folders under the cluster's shared checkpoint folder.

Jobs that write never delete.  Each run writes a new version folder
``<base>/<name>/v=<epoch-millis>-<uuid>``; a version is committed once Spark
has written its ``_SUCCESS`` marker, and readers take the newest committed
version.  A rerun therefore replaces what readers see, a half-written run is
never visible, and an older version stays readable until someone prunes it.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_root(spark: SparkSession, job: str, source: str, base: str | None = None) -> str:
    """A folder for ``job`` run over ``source``; different inputs never share state."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{(base or shared_root(spark)).rstrip('/')}/ledgerlens/{job}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def version_name() -> str:
    """A fresh version folder name; names sort by creation time."""
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def new_version(base: str, name: str) -> str:
    return f"{base}/{name}/{version_name()}"


def committed_versions(spark: SparkSession, base: str, name: str, marker: str = "_SUCCESS") -> list[str]:
    """Committed version folders of ``name``, oldest first."""
    folder = f"{base}/{name}"
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v="):
            path = child.toString()
            if fs.exists(_fs(spark, f"{path}/{marker}")[1]):
                out.append(path)
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, base: str, name: str, marker: str = "_SUCCESS") -> str | None:
    versions = committed_versions(spark, base, name, marker)
    return versions[-1] if versions else None


def write_version(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``name`` and return its folder."""
    path = new_version(base, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    path = latest_version(spark, base, name)
    return spark.read.parquet(path) if path else None
