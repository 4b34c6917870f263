"""File operations not covered by DataFrame readers and writers, for any file system that Spark supports."""

import os
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names_in(self, directory: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> bool:
        """Atomically create a small file. Return False if it already exists or a concurrent writer creates it first.

        An HDFS rename fails if the target exists. A local rename would overwrite it, so local paths use a hard link.
        """
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if self._system.getScheme() == "file":
                return self._link(temp_path, target_path)
            return not self.exists(path) and self._system.rename(temp_path, target_path)
        finally:
            self._system.delete(temp_path, False)

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def make_temporary_folder(
        self, parent: str, prefix: str
    ) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named directory and return its path and a cleanup callback.

        The directory is deleted when the callback is invoked or the application exits.
        """
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        hadoop_path = self._path(temp_dir)
        self._system.mkdirs(hadoop_path)
        self._system.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._system.delete(hadoop_path, True)
            self._system.cancelDeleteOnExit(hadoop_path)

        return temp_dir, cleanup

    def _link(self, source_path: Any, link_path: Any) -> bool:
        try:
            os.link(
                *(
                    self._system.makeQualified(path).toUri().getPath()
                    for path in (source_path, link_path)
                )
            )
        except FileExistsError:
            return False
        return True
