"""File system operations not provided by the DataFrame reader and writer APIs."""

from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on any Hadoop-compatible file system accessible to the session."""

    spark: SparkSession
    path: str

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._file_system.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def total_size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def rename(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the path recursively. Only use this on data written in the current run."""
        self._file_system.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
