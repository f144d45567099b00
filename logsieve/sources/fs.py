"""Small file-system helpers over Hadoop's FileSystem API (any Hadoop URI)."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as every machine reads it: with the cluster's file system where it names
    none, and as a plain path where that is the local one."""
    fs, p = _fs_and_path(spark, path)
    whole = str(fs.makeQualified(p).toString())
    return "/" + whole[len("file:"):].lstrip("/") if whole.startswith("file:") else whole


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True for an existing folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def require(spark: SparkSession, paths: list[str]) -> None:
    """Raise FileNotFoundError naming the first input path that does not exist."""
    for path in paths:
        if not exists(spark, path):
            raise FileNotFoundError(path)


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted."""
    fs, p = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def modified(spark: SparkSession, path: str) -> int:
    """Latest modification time (ms) of a file or of the files under a folder."""
    fs, p = _fs_and_path(spark, path)
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return int(status.getModificationTime())
    it = fs.listFiles(p, True)
    latest = int(status.getModificationTime())
    while it.hasNext():
        latest = max(latest, int(it.next().getModificationTime()))
    return latest


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file whole, unless ``path`` exists; True if created."""
    if exists(spark, path):
        return False
    sc = spark.sparkContext
    fs, target = _fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    draft = sc._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), sc._jsc.hadoopConfiguration())
    no_overwrite = sc._gateway.new_array(getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), no_overwrite)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        return False
    return True


def data_size(spark: SparkSession, path: str) -> list[int]:
    """Number and total bytes of the data files below a folder."""
    fs, p = _fs_and_path(spark, path)
    files, size, found = 0, 0, fs.listFiles(p, True)
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files, size = files + 1, size + int(status.getLen())
    return [files, size]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, with all it holds."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
