"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from reshelve.errors import ConcurrentWriteError


class Folder:
    """A folder accessed with Spark's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def make_subfolder(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of this folder or `subfolder`; empty if it is missing."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._entry(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._entry("")).getLength()

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Write a new JSON file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(content), "utf-8"))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by someone else"
            )


class VersionFiles:
    """A commit log of small JSON files numbered from 1. The last one is the current version."""

    def __init__(self, folder: Folder, prefix: str):
        self._folder = folder
        self._prefix = prefix

    def _name(self, number: int) -> str:
        return f"{self._prefix}/{number:010d}.json"

    def has(self, number: int) -> bool:
        return self._folder.has(self._name(number))

    def last_number(self) -> int:
        """Return the latest version number, or 0. Exponential search avoids listing a long log."""
        latest, step = 0, 1
        while step:
            if self.has(latest + step):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def read(self, number: int) -> dict:
        return self._folder.read_json(self._name(number))

    def publish(self, number: int, content: dict) -> None:
        self._folder.publish_json(self._name(number), content)
