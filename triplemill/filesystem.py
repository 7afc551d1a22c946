"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system of a path, for listings, marker files and renames."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size_in_bytes(self, path: str) -> int:
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def size_of_matches(self, pattern: str) -> int:
        """Return the total size in bytes of the files and directories matching a glob pattern."""
        matches = self._hadoop.globStatus(self._path(pattern)) or ()
        return sum(
            self._hadoop.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and host, so it resolves the same on every machine."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Convert a qualified path to the escaped URI that Spark's file scans report."""
        return self._path(path).toUri().toString()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.pending"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"Could not rename {source} to {target}")

    def remove_file(self, path: str) -> None:
        """Delete a single file written by the caller."""
        self._hadoop.delete(self._path(path), False)


class TemporaryFolder:
    """A new, uniquely named directory that is deleted no later than application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/triplemill-{uuid4().hex}"
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._hadoop = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._hadoop.mkdirs(self._folder)
        self._hadoop.deleteOnExit(self._folder)

    def remove(self, entry: str) -> None:
        """Recursively delete one entry of the directory without waiting for exit."""
        self._hadoop.delete(self._folder.suffix(f"/{entry}"), True)
