"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OWNERSHIP_FOLDER = "_ledgermatch"

# Reader options that include every file. By default, a stream skips files over a week older than the latest one.
ALL_FILES = {"recursiveFileLookup": True, "maxFileAge": "365000d"}


def claim_output_folder(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path `<output_dir>/<name>` after checking that it is safe to overwrite.

    An ownership marker is created before an output is first written. An existing folder without a
    marker raises `FileExistsError`, so a mistyped `output_dir` cannot destroy data.
    """
    path = f"{output_dir}/{name}"
    markers = Folder(spark, f"{output_dir}/{OWNERSHIP_FOLDER}")
    if name not in markers.names():
        if Folder(spark, path).exists():
            raise FileExistsError(
                f"{path} exists and is not an output of an earlier run"
            )
        markers.publish_text(name, "")
    return path


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _locate(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether this path, or the entry `name` under it, exists."""
        return self._files.exists(self._locate(name))

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._locate()).toString()

    def create(self) -> Folder:
        """Make this folder if it does not exist."""
        self._files.mkdirs(self._locate())
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            path.rpartition("/")[2]
            for path in self._paths(self._files.listStatus(self._locate()))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def walk(self) -> list[tuple[str, list[str]]]:
        """Recursively list files at this path or glob, including hidden ones, with their relative path components."""
        files, depth = [], 0
        while statuses := self._files.globStatus(self._locate("*/" * depth)):
            for path, status in zip(self._paths(statuses), self._texts(statuses)):
                if f"{path}; isDirectory=true" not in status:
                    files.append((path, path.rsplit("/", depth)[1:]))
            depth += 1
        return files

    def _paths(self, statuses) -> list[str]:
        return self._texts(
            self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )

    def _texts(self, array) -> list[str]:
        """Fetch all elements of a JVM array as strings in a single call."""
        return (
            self.spark._jvm.scala.Predef.genericWrapArray(array)
            .mkString("\0")
            .split("\0")
            if array
            else []
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Move the entry `name` to `destination`, which must not already exist."""
        target = self._to_path(destination)
        if self._files.exists(target):
            raise FileExistsError(destination)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._locate(name), target):
            raise OSError(f"could not move {self.path}/{name} to {destination}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/ledgermatch-scratch-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._locate())

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.cancelDeleteOnExit(self._locate())
        self._files.delete(self._locate(), True)
