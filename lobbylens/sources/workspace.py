"""Per-run output folders under the session's shared checkpoint folder.

Jobs that write tables (lake, facts, reports, streaming checkpoints) put
them in a fresh folder under ``spark.checkpoint.dir``, which a cluster points
at shared storage.  Only a local session without that setting gets a
temporary folder; a cluster session without it is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local temporary folder only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lobbylens-checkpoints-"))
    return sc.getCheckpointDir()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


class Workspace:
    """A new folder for one run of one job; it may delete only what lies inside it."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        base = root or checkpoint_root(spark)
        self.path = f"{base.rstrip('/')}/lobbylens-runs/{job}-{uuid.uuid4().hex[:12]}"

    def table(self, name: str) -> str:
        """Path of a table inside this run's folder."""
        return f"{self.path}/{name}"

    def owns(self, path: str) -> bool:
        """Whether ``path`` lies inside this run's folder."""
        return os.path.normpath(path).startswith(os.path.normpath(self.path) + os.sep)

    def exists(self, path: str) -> bool:
        hpath, fs = _hadoop_path(self.spark, path)
        return bool(fs.exists(hpath))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty when it does not exist)."""
        hpath, fs = _hadoop_path(self.spark, path)
        if not fs.exists(hpath):
            return []
        return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]

    def delete(self, path: str) -> None:
        """Delete a folder this run created; anything outside the run's folder is refused."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not created by this run")
        hpath, fs = _hadoop_path(self.spark, path)
        fs.delete(hpath, True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small marker file (progress records)."""
        hpath, fs = _hadoop_path(self.spark, path)
        out = fs.create(hpath, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str | None:
        hpath, fs = _hadoop_path(self.spark, path)
        if not fs.exists(hpath):
            return None
        stream = fs.open(hpath)
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)
