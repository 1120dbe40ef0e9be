"""Lightweight file operations using the cluster's Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_claimed_paths: set[str] = set()


class Folder:
    """A directory on HDFS, an object store or a local disk.

    Deleting a directory requires claiming ownership of it, and a new claim is only allowed on a path
    that does not exist yet. This prevents the library from deleting anything it did not create.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def require_absent(self) -> None:
        """Fail fast if the path already exists, to avoid overwriting data."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def is_marked(self) -> bool:
        """Return whether the directory has a ``_SUCCESS`` marker from a completed Spark write."""
        return self._fs.exists(self._hadoop_path.suffix("/_SUCCESS"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._hadoop_path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def make(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def read_text(self, name: str) -> str:
        """Return the contents of a small file in the directory."""
        stream = self._fs.open(self._hadoop_path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small file, failing if it already exists."""
        temp_path = self._hadoop_path.suffix(f"/_{uuid4().hex}")
        target_path = self._hadoop_path.suffix(f"/{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} already exists")

    def claim(self) -> Folder:
        """Register the path as owned by this process. It must not exist yet."""
        self.require_absent()
        _claimed_paths.add(self.path)
        return self

    def claim_on_record(self) -> Folder:
        """Claim the directory with a sibling ownership marker, or reuse the marker from an earlier attempt of the run."""
        if self.is_on_record():
            _claimed_paths.add(self.path)
        else:
            self.claim()
            self._fs.create(self._record(), False).close()
        return self

    def is_on_record(self) -> bool:
        return self._fs.exists(self._record())

    def claim_until_exit(self) -> Folder:
        """Claim and create the directory, and register it for deletion on application exit."""
        self.claim().make()
        self._fs.deleteOnExit(self._hadoop_path)
        return self

    def discard(self) -> None:
        """Delete the directory if this process claimed it; otherwise do nothing."""
        if self.path in _claimed_paths:
            self._fs.delete(self._hadoop_path, True)
            _claimed_paths.discard(self.path)

    def _record(self) -> JavaObject:
        return self._hadoop_path.getParent().suffix(
            f"/_BEGUN_{self._hadoop_path.getName()}"
        )
