"""Small-file I/O and directory listing on any Hadoop file system (local, HDFS, object store)."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._at(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file, even with concurrent writers."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.partial")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._at(name)):
            raise OSError(f"could not create {self / name}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
