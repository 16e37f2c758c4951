"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so every scheme and credential that works for
``spark.read`` works here too.
"""

from functools import cached_property, lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any storage accessible to the Spark session."""

    def __init__(self, spark: SparkSession, uri: str, parent: "Location | None" = None):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._files = (
            parent._files
            if parent
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}", self)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the absolute, unescaped path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob."""
        return bool(self._files.globStatus((self / pattern)._path))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.uri} was written by someone else")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def merge_into(self, target: "Location") -> None:
        """Recursively move this directory's contents into ``target``, preserving relative paths."""
        if target.exists() and self._files.getFileStatus(self._path).isDirectory():
            for name in self.names():
                (self / name).merge_into(target / name)
        else:
            self.move_to(target)

    @cached_property
    def _path(self):
        return _path_class(self.spark._jvm)(self.uri)


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only kind of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}", parent)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


@lru_cache(maxsize=1)
def _path_class(jvm):
    return getattr(jvm, "org.apache.hadoop.fs.Path")
