"""File and directory operations on any file system configured in Spark."""

import re
import uuid
from contextlib import closing
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Location:
    """A path on HDFS, an object store or a local disk, for listings and small metadata files.

    PySpark has no file system API, so this class wraps Hadoop's through the JVM gateway.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._new_text = getattr(spark._jvm, "scala.collection.mutable.StringBuilder")
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return self._on_same_file_system(f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def literal_path(self) -> str:
        """The path with glob characters such as `[`, `{`, `*` and `?` escaped for Spark readers."""
        return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", self.path)

    def absolute(self) -> "Location":
        """Return the fully qualified location, which resolves identically in every process."""
        qualified = self._file_system.makeQualified(self._hadoop_path)
        return self._on_same_file_system(qualified.toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"Could not create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it is missing."""
        paths = self._listing().toString().split("\0")
        return sorted(path.rpartition("/")[2] for path in paths if path)

    def entries(self) -> DataFrame:
        """Return the `name` of each direct child, keeping the entire listing in the JVM.

        Spark's file sources would skip empty files and names that start with `_` or `.`.
        """
        jvm = self.spark._jvm
        paths = (
            getattr(jvm, "java.util.regex.Pattern")
            .compile("\0")
            .splitAsStream(self._listing())
        )
        encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
        dataset = self.spark._jsparkSession.createDataset(paths.toList(), encoder)
        paths_df = DataFrame(dataset.toDF(), self.spark).filter("value <> ''")
        return paths_df.select(F.substring_index("value", "/", -1).alias("name"))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        fs = self._file_system
        destination = target._hadoop_path
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(self._hadoop_path, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_file = self._on_same_file_system(f"{self.path}.unfinished")
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    @property
    def _hadoop_path(self):
        return self._new_path(self.path)

    def _listing(self):
        """Return NUL-delimited entry paths, joined in the JVM to avoid per-entry Py4J calls."""
        directory = self._hadoop_path
        builder = self._new_text()
        if self._file_system.exists(directory):
            paths = self._paths_of(self._file_system.listStatus(directory))
            self._as_sequence(paths).addString(builder, "\0")
        return builder

    def _on_same_file_system(self, path: str) -> "Location":
        location = copy(self)
        location.path = path
        return location


class TemporaryFolder:
    """A randomly named subdirectory that is deleted when the application exits."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location.make_folder()
        self._made = self.location._hadoop_path
        self.location._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self.location._file_system.delete(self._made, True)
        self.location._file_system.cancelDeleteOnExit(self._made)
