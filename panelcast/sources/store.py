"""A table store for derived tables and fitted models.

Stored results live under a root folder in the cluster's shared file system.
The root is the session setting ``spark.panelcast.store`` when present,
else a ``panelcast`` folder inside the session's checkpoint directory
(``spark.checkpoint.dir``). Each result is keyed by a name and a
fingerprint of its inputs (file paths, sizes and modification times) and
parameters, so a stored table is reused only for the same inputs and
settings and is recomputed when they change.

Writes go to a fresh attempt folder and are published by writing a small
marker file last, so a job lost half-way never leaves a table that looks
complete.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.panelcast.store"
_DONE = "_PUBLISHED"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, model metadata) through Hadoop FS."""
    fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, modification time) of the plain files in a folder."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().getName(), int(s.getModificationTime())) for s in fs.listStatus(jpath) if s.isFile()]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise RuntimeError(
        "No checkpoint directory: set spark.checkpoint.dir (or spark.panelcast.store) "
        "to a folder on the cluster's shared file system"
    )


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/panelcast"


def fingerprint(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """Hash of the input files' paths, sizes and modification times and of the parameters."""
    parts = []
    for p in paths:
        fs, jpath = _jvm_fs(spark, p)
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            parts.append([p, int(summary.getLength()), int(summary.getFileCount()), int(status.getModificationTime())])
        else:
            parts.append([p, None])
    payload = json.dumps({"inputs": parts, "params": params or {}}, sort_keys=True, default=str)
    return hashlib.sha1(payload.encode("utf-8")).hexdigest()[:16]


class Store:
    """Named, fingerprinted tables under the store root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")

    def location(self, name: str, key: str) -> str:
        return f"{self.root}/{name}/{key}"

    def published(self, name: str, key: str) -> str | None:
        """Folder of the latest published copy of (name, key), or None."""
        base = self.location(name, key)
        markers = [(t, n) for n, t in list_files(self.spark, base) if n.startswith(_DONE + ".")]
        if not markers:
            return None
        latest = max(markers)[1]
        return f"{base}/{latest[len(_DONE) + 1:]}"

    def publish(self, name: str, key: str, attempt: str) -> str:
        """Mark a fully written attempt as the current copy (the marker is written last)."""
        base = self.location(name, key)
        write_text(self.spark, f"{base}/{_DONE}.{attempt}", attempt)
        return f"{base}/{attempt}"

    def new_attempt(self, name: str, key: str) -> tuple[str, str]:
        attempt = "data-" + uuid.uuid4().hex[:12]
        return attempt, f"{self.location(name, key)}/{attempt}"

    def materialize(
        self,
        name: str,
        key: str,
        build,
        partition_by: list[str] | None = None,
        fmt: str = "parquet",
    ) -> DataFrame:
        """Return the stored table for (name, key), building and storing it if absent.

        ``build`` is a zero-argument callable returning the DataFrame to store.
        """
        found = self.published(name, key)
        if found is None:
            attempt, path = self.new_attempt(name, key)
            writer = build().write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.format(fmt).save(path)
            found = self.publish(name, key, attempt)
        return self.spark.read.format(fmt).load(found)

    def replace(
        self,
        name: str,
        key: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        fmt: str = "parquet",
    ) -> DataFrame:
        """Write ``df`` as a fresh copy of (name, key), publish it and read it back."""
        attempt, path = self.new_attempt(name, key)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(path)
        return self.spark.read.format(fmt).load(self.publish(name, key, attempt))


def materialize_if_absent(
    spark: SparkSession,
    name: str,
    inputs: list[str],
    params: dict,
    build,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Reuse a stored table computed from the same inputs and parameters, else build and store it."""
    store = Store(spark)
    return store.materialize(name, fingerprint(spark, inputs, params), build, partition_by)
