"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Path:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "Path":
        return Path(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the normalized, fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> Iterator[str]:
        """Lazily yield the directory's entry names, or nothing if it does not exist."""
        if self.exists():
            entries = self._files.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def touch(self) -> None:
        """Create an empty file unless the path exists."""
        self._files.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Create a small file with the given content."""
        stream = self._files.create(self._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: "Path") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current job."""
        self._files.delete(self._path, True)
