"""Minimal file-system calls through the cluster's Hadoop FileSystem.

Paths may be local, HDFS or object-store URIs; whatever the session's Hadoop
configuration can open.  Only small control files (manifests) go through
here; data is always written and read by Spark.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name, then rename it into place.

    Fails if ``path`` already exists, so a name is never reused.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise IOError(f"could not publish {path}")


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file whole, unless ``path`` exists; of several writers one succeeds.

    Needs a file system whose rename does not overwrite, as HDFS has.  Local files are linked
    into place, because a local rename overwrites.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    try:
        if str(fs.getUri().getScheme()) == "file":
            source, target = (jvm.java.io.File(x.toUri().getPath()).toPath() for x in (tmp, p))
            jvm.java.nio.file.Files.createLink(target, source)
            return True
        return bool(fs.rename(tmp, p))
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    finally:
        if fs.exists(tmp):
            fs.delete(tmp, False)
