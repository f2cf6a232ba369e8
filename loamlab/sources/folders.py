"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def scan_files(
    spark: SparkSession, path: str, extensions: Collection[str]
) -> DataFrame:
    """Recursively read matching files from `path` into `file_bytes`. `file_id` is a stable hash of the file path."""
    suffixes = ",".join(sorted(extensions))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option(
        "pathGlobFilter", f"*.{{{suffixes},{suffixes.upper()}}}"
    ).load(path)
    return files.selectExpr(
        "xxhash64(path) AS file_id", "path AS file_path", "content AS file_bytes"
    )


def read_first_record(spark: SparkSession, uri: str) -> str:
    """Read through the first non-blank line of a text file, continuing until double quotes are balanced."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    codec = getattr(jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory")(
        hadoop_conf
    ).getCodec(path)
    with closing(path.getFileSystem(hadoop_conf).open(path)) as stream:
        reader = getattr(jvm, "java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        record = ""
        for line in iter(getattr(jvm, "java.io.BufferedReader")(reader).readLine, None):
            record += f"{line}\n"
            if record.strip() and record.count('"') % 2 == 0:
                break
        return record


class Folder:
    """A folder on a local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List entry names matching a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, raising FileExistsError instead of overwriting an existing one."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run.")

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller created."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/loamlab-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
