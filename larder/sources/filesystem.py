"""File system utilities that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return an iterator over the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` to ``target``, overwriting it. Fails if ``target`` is a directory.

    The copy is written to a temporary file next to the target and then renamed, so a failure
    leaves the existing file intact.
    """
    source_fs, source_path = _get_filesystem_and_path(spark, source)
    target_fs, target_path = _get_filesystem_and_path(spark, target)
    if target_fs.isDirectory(target_path):
        raise IsADirectoryError(f"{target} is a directory, so it is not overwritten")
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(
        target_path.getParent(), f"_{target_path.getName()}.{uuid.uuid4().hex}"
    )
    with (
        closing(source_fs.open(source_path)) as reader,
        closing(target_fs.create(temp_path)) as writer,
    ):
        reader.transferTo(writer)
    if not target_fs.rename(temp_path, target_path):
        # HDFS requires the OVERWRITE option to rename over an existing file.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            target_fs.getUri(), target_fs.getConf()
        )
        context.rename(temp_path, target_path, options)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. ``target`` must not exist, but its parent directory must."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def move_into(spark: SparkSession, paths: Iterable[str], folder: str) -> None:
    """Move files or directories into ``folder``, preserving their names."""
    fs, target_dir = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(target_dir)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for path in paths:
        if not fs.rename(
            path_class(path), path_class(target_dir, posixpath.basename(path))
        ):
            raise OSError(f"Could not move {path} into {folder}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
