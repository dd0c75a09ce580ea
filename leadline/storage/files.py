"""Minimal file operations needed for commits, on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._new: list[str] = []
        self.path = self._fs.makeQualified(root).toString()

    def resolve(self, relative_path: str) -> str:
        """Return the fully qualified path, for use with Spark readers and writers."""
        return f"{self.path}/{relative_path}"

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match the pattern, in sorted order."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        ]

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(relative_path))

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of the files under a path."""
        return self._fs.getContentSummary(self._path(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file; fail if it already exists."""
        with self.creating(relative_path) as temp_path:
            stream = self._fs.create(self._hadoop_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def creating(self, relative_path: str) -> Iterator[str]:
        """Yield a hidden temporary path, then rename it to the target, which must not exist."""
        target = self._path(relative_path)
        temp_path = self._hadoop_path(
            target.getParent(), f"_pending-{uuid.uuid4().hex}"
        )
        yield temp_path.toString()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, True)
            raise FileExistsError(f"could not create {self.resolve(relative_path)}")

    def new_subfolder(self, prefix: str) -> str:
        """Reserve a unique path and track it for cleanup by ``remove_new_subfolders``."""
        relative_path = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._new.append(relative_path)
        return relative_path

    def keep_new_subfolders(self) -> None:
        """Exclude the subdirectories reserved so far from cleanup."""
        self._new.clear()

    def remove_new_subfolders(self) -> None:
        """Delete the subdirectories that this instance reserved and still tracks for cleanup."""
        while self._new:
            self._fs.delete(self._path(self._new.pop()), True)

    def _path(self, relative_path: str):
        return self._hadoop_path(self.resolve(relative_path))
