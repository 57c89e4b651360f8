"""Hadoop file system helpers and atomic table publishing."""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table to a hidden staging path, then rename it to ``path``.

    An interrupted run never leaves a partial table, and an existing table is never overwritten.
    """
    staging_path = staging_path_for(rows.sparkSession, path)
    rows.write.partitionBy(*partition_by).parquet(staging_path)
    rename(rows.sparkSession, staging_path, path)


def staging_path_for(spark: SparkSession, path: str) -> str:
    """Return a unique, hidden staging path next to ``path``, raising if ``path`` exists."""
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    return f"{fs.makeQualified(target).getParent().toString()}/_draft-{uuid4().hex}"


def publish_missing(folder: str, source: str, **tables: DataFrame) -> None:
    """Publish the tables that are missing from ``folder``, so that an interrupted run can resume.

    A marker file ties the folder to ``source``, an identifier for the input, so that a rerun cannot
    mix tables from different inputs.
    """
    spark = next(iter(tables.values())).sparkSession
    marker = f"_source-{source}"
    existing = list_folder(spark, folder)
    if marker not in existing and any(
        n.startswith("_source-") or n in tables for n in existing
    ):
        raise FileExistsError(
            f"{folder} was made from other input; choose a new output folder"
        )
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{marker}")
    fs.createNewFile(marker_path)
    for name, df in tables.items():
        if name not in existing:
            publish(df, f"{folder}/{name}")


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging folder ``draft`` to its final ``path``."""
    fs, target = resolve_hadoop_path(spark, path)
    fs.mkdirs(fs.makeQualified(target).getParent())
    if not fs.rename(resolve_hadoop_path(spark, draft)[1], target):
        raise OSError(f"could not rename {draft} to {path}")
