"""File operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem for its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI with mount points resolved, for use by other processes and libraries."""
        base_path = self._files.makeQualified(self._path)
        missing_parts = []
        while not (base_path.isRoot() or self._files.exists(base_path)):
            base_path, missing_parts = base_path.getParent(), [
                base_path.getName(),
                *missing_parts,
            ]
        return "/".join(
            [
                self._files.resolvePath(base_path).toUri().toASCIIString().rstrip("/"),
                *map(quote, missing_parts),
            ]
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def create_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()


class ManagedFolder(Location):
    """A directory that this object creates and can safely delete. Raises ``FileExistsError`` if the path exists."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} is already there")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_entry(self, name: str) -> bool:
        """Delete an entry, then the directory itself if it is empty. Return True if the directory was deleted."""
        self._files.delete(self._path.suffix(f"/{name}"), True)
        return not self.names() and self._files.delete(self._path, False)


class TemporaryFolder(ManagedFolder):
    """A temporary directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/capshare-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._files.cancelDeleteOnExit(self._path)
