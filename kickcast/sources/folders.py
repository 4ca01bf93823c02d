"""Utilities for small files on the file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(
        self, name: str, text: str, followed_by: Folder | None = None
    ) -> None:
        """Create a file atomically, never overwriting an existing one.

        Any Spark part files in ``followed_by`` are appended after ``text``, in order.
        """
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
            if followed_by:
                followed_by._copy_parts(stream)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def subfolder_until_exit(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        name = self._make_subfolder()
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def removable_subfolder(self) -> tuple[str, Callable[[], bool]]:
        """Create a subdirectory; return its path and a cleanup function that deletes it."""
        name = self._make_subfolder()
        return f"{self.path}/{name}", lambda: self._files.delete(
            self._child(name), True
        )

    def _copy_parts(self, output_stream) -> None:
        for part_file in self._files.globStatus(self._child("part-*")):
            input_stream = self._files.open(part_file.getPath())
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()

    def _make_subfolder(self) -> str:
        name = f"kickcast-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        return name

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
