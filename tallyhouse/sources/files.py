"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.errors import WriteConflictError


class Folder:
    """A directory on HDFS, an object store or local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(location))
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._file_system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._file_system.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a Hadoop glob pattern."""
        matches = self._file_system.globStatus(self._path(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.location) + 1 :] for match in matches
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of the file or directory ``name``."""
        return self._file_system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._file_system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename newly written output to its final path, which must not already exist."""
        path = self._path(target)
        self._file_system.mkdirs(path.getParent())
        if self._file_system.exists(path) or not self._file_system.rename(
            self._path(source), path
        ):
            raise WriteConflictError(f"{self / target} was written by another job")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Only pass paths the caller created in this run."""
        self._file_system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._path_class(self / name)
