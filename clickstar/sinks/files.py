"""File-system helpers over Hadoop's FileSystem API, so paths may live on any
store Spark can write (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` ([] when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    source = fs.open(jpath)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def rename(spark: SparkSession, path: str, target: str) -> bool:
    """Give a file or folder a name that is still free; False if the file system refuses."""
    fs, jpath = _fs_and_path(spark, path)
    jtarget = _fs_and_path(spark, target)[1]
    fs.mkdirs(jtarget.getParent())
    return bool(fs.rename(jpath, jtarget))
