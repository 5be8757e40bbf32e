"""Helpers for any Hadoop-compatible file system. None of them delete or overwrite data."""

from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    bytes: int


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = locate(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = locate(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = locate(spark, location)
    return file_system.makeQualified(path).toString()


def read_first_bytes(spark: SparkSession, file: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, decompressing it if its extension matches a codec."""
    file_system, path = locate(spark, file)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(path)
    with closing(
        codec.createInputStream(file_system.open(path))
        if codec
        else file_system.open(path)
    ) as stream:
        return bytes(stream.readNBytes(count))


def list_top_level_files(spark: SparkSession, folder: str) -> list[str]:
    """List the data files in a folder, non-recursively."""
    file_system, pattern = locate(spark, f"{folder}/[^_.]*.*")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(pattern) or ()
        if status.isFile()
    ]


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, path = locate(spark, location)
    file_system.createNewFile(path)


def create_folder(spark: SparkSession, location: str) -> None:
    file_system, path = locate(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    file_system, path = locate(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        locate(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def folder_size(spark: SparkSession, location: str) -> FolderSize:
    """Return the recursive file count and size of a folder, including metadata files."""
    file_system, path = locate(spark, location)
    summary = file_system.getContentSummary(path)
    return FolderSize(summary.getFileCount(), summary.getLength())
