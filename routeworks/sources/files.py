"""Path and marker file utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def entries(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a folder. A file yields its own name; a missing path yields an empty list."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants, comparing fully qualified paths."""
    qualified_path, qualified_folder = (
        file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for file_system, hadoop_path in (
            resolve_hadoop_path(spark, path),
            resolve_hadoop_path(spark, folder),
        )
    )
    return qualified_path.startswith(qualified_folder)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder, raising `OSError` if the target exists or the rename fails."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {path} to {target}")


@dataclass(frozen=True)
class CommitLog:
    """A folder of versioned commit files (`0.json`, `1.json`, ...), each committing previously written data."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest commit's version and content, or `(-1, {})` if the log is empty."""
        matches = (
            re.fullmatch(r"([0-9]+)\.json", name)
            for name in entries(self.spark, self.folder)
        )
        version = max((int(match[1]) for match in matches if match), default=-1)
        if version < 0:
            return version, {}
        file_system, hadoop_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{version}.json"
        )
        with closing(file_system.open(hadoop_path)) as stream:
            return version, json.loads(stream.readAllBytes())

    def write(self, version: int, content: dict) -> None:
        """Write a commit file atomically, raising `OSError` if another writer has already committed this version."""
        temp_path = f"{self.folder}/{version}-{uuid.uuid4().hex}.draft"
        file_system, hadoop_path = resolve_hadoop_path(self.spark, temp_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        move(self.spark, temp_path, f"{self.folder}/{version}.json")
