"""Small files and folders on whatever storage Spark writes to."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def storage(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in its terms."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder, even an empty one."""
    files, target = storage(spark, path)
    return bool(files.exists(target))


def read_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a small file, or None if there is no such file."""
    files, target = storage(spark, path)
    if not files.exists(target):
        return None
    java = spark._jvm.java.io
    stream = files.open(target)
    try:
        return java.BufferedReader(java.InputStreamReader(stream)).readLine()
    finally:
        stream.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a small file of one line, in place of any earlier one."""
    files, target = storage(spark, path)
    stream = files.create(target, True)
    try:
        stream.write(bytearray(line.encode()))
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that only one writer can create; whether it was this one.

    The file is complete as soon as it is there. A local path is linked to a finished
    file. Elsewhere Spark's own checkpoint writer does it, which streaming queries rely
    on for their commit logs on any storage.
    """
    files, target = storage(spark, path)
    files.mkdirs(target.getParent())
    if files.getScheme() == "file":
        final = target.toUri().getPath()
        written = f"{final}.{uuid.uuid4().hex}"
        with open(written, "w", encoding="utf-8") as out:
            out.write(text)
        try:
            os.link(written, final)
        except FileExistsError:
            return False
        finally:
            os.remove(written)
        return True
    log = (spark._jvm.org.apache.spark.sql.execution.streaming.checkpointing
           .CheckpointFileManager.create(target.getParent(), spark._jsc.hadoopConfiguration()))
    try:
        stream = log.createAtomic(target, False)
        stream.write(bytearray(text.encode()))
        stream.close()
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's files and folders; none if there is no such folder."""
    files, target = storage(spark, folder)
    if not files.exists(target):
        return []
    return [found.getPath().getName() for found in files.listStatus(target)]
