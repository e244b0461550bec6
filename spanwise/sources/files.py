"""File operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: Location | str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Location:
    """A file or directory. Handles only paths and small metadata files, never row data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._java = spark.sparkContext._jvm
        self._path_of = getattr(self._java, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._text = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        # Jobs build several paths per file, so bypass __init__ to avoid JVM calls.
        child = object.__new__(Location)
        child.spark, child._java, child._path_of = self.spark, self._java, self._path_of
        child._fs, child._text = self._fs, f"{self._text.rstrip('/')}/{name}"
        return child

    @cached_property
    def _path(self) -> JavaObject:
        return self._path_of(self._text)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def parquet_rows(self) -> int:
        """Return the row count from the Parquet file footer."""
        reader_cls = getattr(self._java, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader_cls.open(self._fs.getConf(), self._path)) as reader:
            return reader.getRecordCount()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """List directory entries in sorted order, excluding those Spark treats as hidden."""
        return sorted(self._entries())

    def empty_files(self, names: Iterable[str] | None = None) -> list[str]:
        """List the zero-byte files in this directory, checking only ``names`` if given."""
        if names is None:
            entries = self._entries()
        else:
            entries = {
                name: self._fs.getFileStatus((self / name)._path) for name in names
            }
        return [
            name
            for name, status in entries.items()
            if not status.getLen() and status.isFile()
        ]

    def files(self) -> Iterator[Location]:
        """Yield this file, or recursively yield this directory's non-hidden files in name order."""
        if self.is_file():
            yield self
        else:
            for name in self.names():
                yield from (self / name).files()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def set_modified(self, epoch_seconds: int) -> None:
        self._fs.setTimes(self._path, epoch_seconds * 1000, -1)

    def read(self, max_bytes: int = 2**31 - 1) -> bytes:
        """Read up to ``max_bytes`` into memory. The default is only suitable for small files."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def open(self, decompress: bool = False) -> io.BufferedReader:
        """Open a stream to inspect the file's start. ``decompress`` picks a codec by extension."""
        stream = self._fs.open(self._path)
        if decompress:
            codec_factory_cls = getattr(
                self._java, "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )
            stream = (
                codec_factory_cls(self._fs.getConf())
                .getCodec(self._path)
                .createInputStream(stream)
            )
        return io.BufferedReader(_JavaStream(stream))

    def create(self, content: str | bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def _entries(self) -> dict[str, JavaObject]:
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }


class TemporaryDirectory(Location):
    """A new, uniquely named directory that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class _JavaStream(io.RawIOBase):
    def __init__(self, stream: JavaObject) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()
