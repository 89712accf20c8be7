"""Small-file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child(pattern))
        ]

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob, keyed by percent-encoded URI."""
        entries = self._files.globStatus(self._child(pattern))
        files = (entry for entry in entries if entry.isFile())
        return {file.getPath().toUri().toString(): file.getLen() for file in files}

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None if nothing matches."""
        entries = self._files.globStatus(self._child(pattern))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def check_writable(self) -> None:
        """Create the directory if needed and write a probe file to fail fast on write errors."""
        probe_path = self._child(f"_probe-{uuid4().hex}")
        self._files.create(probe_path, False).close()
        self._files.delete(probe_path, False)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
