"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Methods take relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._locate(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._system.exists(self._locate(self.path, name))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.has(folder):
            return []
        statuses = self._system.listStatus(self._locate(self.path, folder))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, folder: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._system.getContentSummary(
            self._locate(self.path, folder)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._locate(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file via a temp file and rename, so readers never see it partially."""
        temp_path = self._locate(self.path, f".{uuid4().hex}")
        target_path = self._locate(self.path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # Only FileContext supports renaming over an existing file.
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = SparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(temp_path, target_path, options)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory. The destination must not already exist."""
        destination = self._locate(self.path, new_name)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._locate(self.path, name), destination):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")


class TempFolder(Folder):
    """A uniquely named temp directory under `parent`. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/emberwind-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._locate(self.path), True)
