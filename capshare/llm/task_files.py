"""Byte-range file I/O for tasks, which Spark's own readers and writers do not offer.

Tasks use Arrow's file systems: a shared mount, HDFS, S3, Google Cloud Storage or Azure. Folders are given as Spark
paths, which ``resolve_task_uri`` converts to Arrow URIs. Tasks take credentials from their own environment.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlencode

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

from capshare.session import pickle_module_by_value
from capshare.sources.files import Location

pickle_module_by_value(__name__)

_GZIP_LEVEL = 3
# Hadoop URI schemes that map to Arrow's s3 scheme.
_S3_SCHEMES = ("s3", "s3a", "s3n")


def resolve_task_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Spark path to the equivalent Arrow URI, resolving mount tables such as ``viewfs``."""
    return to_arrow_uri(
        Location(spark, folder).uri(), spark._jsc.hadoopConfiguration().get
    )


def to_arrow_uri(uri: str, get_hadoop_conf: Callable[[str], str | None]) -> str:
    """Convert a Hadoop URI to an Arrow URI, adding the S3 region and endpoint as query parameters."""
    scheme, _, path = uri.partition("://")
    if scheme not in _S3_SCHEMES:
        return uri

    def get_bucket_conf(name: str) -> str:
        return (
            get_hadoop_conf(f"fs.s3a.bucket.{path.split('/')[0]}.{name}")
            or get_hadoop_conf(f"fs.s3a.{name}")
            or ""
        )

    protocol, _, endpoint = get_bucket_conf("endpoint").rpartition("://")
    options = {
        "region": get_bucket_conf("endpoint.region"),
        "endpoint_override": endpoint,
        "scheme": protocol,
    }
    return f"s3://{path}?{urlencode({name: value for name, value in options.items() if value})}".removesuffix(
        "?"
    )


def tasks_can_reach(spark: SparkSession, folder: str) -> bool:
    """Check whether Arrow can access a folder created by Spark."""
    try:
        fs, path = FileSystem.from_uri(resolve_task_uri(spark, folder))
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


class GzipMemberWriter(NamedTuple):
    """Writes a file of gzip members, each of which can be read independently."""

    name: str
    stream: pa.NativeFile

    def append(self, data: bytes) -> tuple[int, int]:
        """Write ``data`` as a new gzip member and return its offset and length."""
        return self.stream.tell(), self.stream.write(
            gzip.compress(data, _GZIP_LEVEL, mtime=0)
        )


@contextmanager
def new_member_file(folder: str, suffix: str) -> Iterator[GzipMemberWriter]:
    """Open a uniquely named file, so that a retried task never overwrites an earlier attempt's output.

    The file becomes part of the output only once a table committed by Spark references it.
    """
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    file_name = uuid.uuid4().hex + suffix
    with fs.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=1 << 20
    ) as stream:
        yield GzipMemberWriter(file_name, stream)


class GzipMemberReader:
    """Reads gzip members from the files in a folder. Keeps the last file open and caches the last member read."""

    def __init__(self, folder: str) -> None:
        self._files, self._path = FileSystem.from_uri(folder)
        self._name = self._file = self._offset = self._member = None

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        if file_name != self._name:
            self.close()
            self._name, self._file, self._offset = (
                file_name,
                self._files.open_input_file(f"{self._path}/{file_name}"),
                None,
            )
        if offset != self._offset:
            self._offset, self._member = offset, gzip.decompress(
                self._file.read_at(length, offset)
            )
        return self._member

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
