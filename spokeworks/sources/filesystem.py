"""Directory listing and small metadata file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeworks.session import create_local_df


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def holds(self, path: str) -> bool:
        """Return whether a fully qualified path is this directory or one of its descendants."""
        return f"{path}/".startswith(f"{self.uri()}/")

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def hidden_files(self) -> list[str]:
        """Return the names of files starting with ``.`` or ``_``, which Spark's readers skip."""
        entries = self._fs.globStatus(self._hadoop_path(self._path, "[._]*")) or []
        return [entry.getPath().getName() for entry in entries if entry.isFile()]

    def stamp(self) -> str:
        """Return a fingerprint of size, file count and modification time, to detect a replaced input."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{summary.getLength()}-{summary.getFileCount()}-{modified_at}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a file containing ``text``. Raises ``FileExistsError`` if the path already exists."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def temporary_folder(self) -> str:
        """Create a temporary subdirectory that is deleted on application exit."""
        temp_dir = self._hadoop_path(self._path, f"interim-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()


def decode_file_name(name: Column) -> Column:
    """Decode a URI-encoded file name from Spark's file metadata."""
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of every file in a directory, with a ``reason`` for those that Spark won't read.

    A scan returns no rows for empty or hidden files, so this uses Spark's file listing and keeps it in the JVM.
    """
    jvm = spark._jvm
    input_files = spark.read.format("binaryFile").load(path)._jdf.inputFiles()
    path_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
    paths = spark._jsparkSession.createDataset(
        path_seq, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    names = DataFrame(paths.toDF(), spark).select(
        decode_file_name(F.substring_index("value", "/", -1)), F.lit(None)
    )
    hidden = [
        (name, "a name that starts with . or _ hides the file")
        for name in Location(spark, path).hidden_files()
    ]
    return create_local_df(spark, hidden, "file_name string, reason string").union(
        names
    )
