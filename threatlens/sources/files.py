"""Hadoop file system operations that Spark's readers and writers don't provide."""

import uuid
from copy import copy

from pyspark import SparkContext
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(location))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoragePath":
        child = copy(self)
        child._path = self._new_path(self._path, name)
        return child

    @property
    def is_on_mounted_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def parent_exists(self) -> bool:
        parent = self._fs.makeQualified(self._path).getParent()
        return parent is not None and self._fs.exists(parent)

    def list_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this path is not a directory."""
        if not self._fs.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def newest_file_time(self) -> int:
        """Return the latest file modification time in this directory in epoch milliseconds, or 0 if it has no files."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return max(
            (status.getModificationTime() for status in statuses if status.isFile()),
            default=0,
        )

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def switch_to(self, text: str) -> None:
        """Overwrite a small file by renaming a temporary file, so readers never see a partial write."""
        temp_file = copy(self)
        temp_file._path = self._path.suffix(f".{uuid.uuid4().hex}")
        temp_file.create(text)
        rename_enum = getattr(SparkContext._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = SparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = getattr(SparkContext._jvm, "org.apache.hadoop.fs.FileContext")
        context_cls.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(
            temp_file._path, self._path, options
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def move_to(self, target: "StoragePath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}")

    def remove(self) -> None:
        """Delete recursively. Use only on data that the calling job has just written."""
        self._fs.delete(self._path, True)

    def remove_if_empty(self) -> None:
        if not self.list_names():
            self._fs.delete(self._path, False)
