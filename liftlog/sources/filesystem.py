"""File utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def unique_path(folder: str, prefix: str) -> str:
    return join_path(folder, f"{prefix}-{uuid.uuid4().hex}")


class FileSystem:
    """Wrapper around the session's Hadoop file systems, resolved by path or URI."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted, non-hidden names in a folder, or an empty list if it is missing."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> None:
        """Create a text file atomically by writing to a temporary path and renaming it."""
        temp_path = unique_path(path.rpartition("/")[0], "_draft")
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique folder path under `parent` and delete it recursively on exit."""
        folder = unique_path(parent, prefix)
        try:
            yield folder
        finally:
            fs, hadoop_path = self._resolve(folder)
            fs.delete(hadoop_path, True)

    @contextmanager
    def new_version(self, parent: str, name: str) -> Iterator[str]:
        """Yield a staging folder and rename it to `name` when the block succeeds.

        Any previous version is archived under `_earlier`. If the block fails, nothing changes.
        """
        path = join_path(parent, name)
        archive_folder = join_path(parent, "_earlier")
        with self.temporary_folder(parent, "_draft") as staging_folder:
            yield staging_folder
            if self.exists(path):
                self.make_folder(archive_folder)
                self.rename(path, unique_path(archive_folder, name))
            self.rename(staging_folder, path)
