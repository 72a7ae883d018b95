"""Directory and marker-file operations on the Hadoop file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory on local disk, HDFS or an object store. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri_path(self) -> str:
        """Return the absolute path, percent-encoded as in ``_metadata.file_path``."""
        return self._system.makeQualified(self._handle).toUri().getRawPath()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def modified(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._handle).getModificationTime()

    def head(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of content, decompressing according to the file extension."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._handle
        )
        raw_stream = self._system.open(self._handle)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def children(self) -> list[Location]:
        """List directory entries sorted by name, skipping hidden ones as Spark's readers do."""
        return self.glob("[!_.]*")

    def glob(self, pattern: str) -> list[Location]:
        """List entries under this directory that match a glob such as ``*/day=*``, sorted by path."""
        statuses = self._system.globStatus(
            Location(self.spark, f"{escape_glob(self.path)}/{pattern}")._handle
        )
        paths = sorted(
            statuses[index].getPath().toString() for index in range(len(statuses or ()))
        )
        depth = pattern.count("/") + 1
        return [self / "/".join(path.split("/")[-depth:]) for path in paths]

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created in the current run."""
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._handle)
