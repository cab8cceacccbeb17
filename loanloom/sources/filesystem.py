"""File utilities for any storage that Spark supports (local, HDFS or an object store)."""

import uuid
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(self._conf)

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )

    def data_files(self, path: str) -> dict[str, int]:
        """Map each file at or under ``path`` to its size. Like Spark, skip names starting with ``_`` or ``.``."""
        sizes = {}
        for status in (
            self._fs.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            entry = status.getPath().toString()
            if not entry.rpartition("/")[2].startswith(("_", ".")):
                sizes |= (
                    self.data_files(entry)
                    if status.isDirectory()
                    else {entry: status.getLen()}
                )
        return sizes

    def read_start(self, path: str, size: int) -> bytes:
        """Read the first ``size`` bytes of a file, decompressing it based on its extension."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        raw_stream = self._fs.open(hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(size))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        parent_dir, _, name = path.rpartition("/")
        temp_path = self._path(f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        )
