"""Where jobs write, and small file-system helpers on Hadoop's FileSystem API.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session).  Only when it is unset and
Spark runs in local mode is a fresh local folder created and set, as for
tests on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="decaysel-checkpoints-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` into the session's checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def starts_with_mark(spark: SparkSession, path: str) -> bool:
    """Whether the file at ``path`` begins with the UTF-8 form of U+FEFF."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return False
    file = fs.open(p)
    try:
        return [file.read() for _ in range(3)] == [0xEF, 0xBB, 0xBF]
    finally:
        file.close()


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Writes a small file atomically: to a hidden sibling, then renamed into place."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(content.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise OSError(f"could not publish {path}")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Renames ``src`` to ``dst`` (atomic on HDFS-like stores), making its parent; False if ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run created itself (never an argument or setting)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
