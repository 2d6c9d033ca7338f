"""Helpers for managing small metadata files through Spark's Hadoop FileSystem API."""

import json
import time
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PARTIAL_FILE_ERRORS = ("ChecksumException", "EOFException")


class Files:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )

    def size(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def file_sizes(self, folder: str) -> list[int]:
        return [entry.getLen() for entry in self._fs.listStatus(self._path(folder))]

    def seconds_since_written(self, path: str) -> float:
        return (
            time.time()
            - self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000
        )

    def write_json(self, path: str, value: Any) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Return the parsed JSON, or None if the file is missing or partially written."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_FILE_ERRORS:
                return None
            raise
        finally:
            stream.close()

    def claim(self, path: str) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        try:
            return self._fs.createNewFile(self._path(path))
        except Py4JJavaError:
            if self.exists(path):
                return False
            raise

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def remove_own(self, folder: str) -> None:
        """Recursively delete `folder`. Use only on directories the caller created in this run."""
        self._fs.delete(self._path(folder), True)

    def remove_own_at_exit(self, folder: str) -> None:
        """Like `remove_own`, but defer the deletion until the application exits."""
        self._fs.deleteOnExit(self._path(folder))

    def move(self, path: str, destination: str) -> None:
        """Rename `path` to `destination`, which must not already exist."""
        if self.exists(destination):
            raise FileExistsError(destination)
        self.make_folder(destination.rpartition("/")[0])
        self._rename(path, destination)

    def move_contents(self, folder: str, destination: str) -> None:
        """Move the contents of `folder` into `destination`, keeping any existing files."""
        if not self.exists(destination):
            self._rename(folder, destination)
            return
        for name in self.names(folder):
            self._rename(f"{folder}/{name}", f"{destination}/{name}")

    def _rename(self, source: str, destination: str) -> None:
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")
