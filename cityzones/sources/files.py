"""Small storage helpers on the Hadoop FileSystem of the session (any scheme)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_part_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Rename the single data file in each ``key=value`` sub-folder of ``folder`` to ``<value><suffix>``.

    Meant for output this process has just written; returns the new paths.
    """
    fs, root = _fs_path(spark, folder)
    jvm = spark.sparkContext._jvm
    renamed = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        sub = status.getPath()
        name = sub.getName()
        if "=" not in name:
            continue
        value = name.split("=", 1)[1]
        parts = [f.getPath() for f in fs.listStatus(sub) if f.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            continue
        target = jvm.org.apache.hadoop.fs.Path(sub, value + suffix)
        if fs.exists(target):
            fs.delete(target, False)
        fs.rename(parts[0], target)
        renamed.append(target.toString())
    return renamed


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, p = _fs_path(spark, folder)
    return [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that it appears whole or not at all; fails if there is one."""
    fs, target = _fs_path(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"{path} was written by another run")
