"""Basic file operations on any file system that Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path that is resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self._text.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )

    def fingerprint(self) -> list[int]:
        """Return the file count, total size and latest modification time for change detection."""
        summary = self._files.getContentSummary(self._path)
        statuses = [
            self._files.getFileStatus(self._path),
            *self._files.listStatus(self._path),
        ]
        last_modified = max(status.getModificationTime() for status in statuses)
        return [summary.getFileCount(), summary.getLength(), last_modified]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def create_folder(self) -> ManagedFolder:
        """Create this folder, raising if it already exists."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(f"could not create the new folder {self}")
        return ManagedFolder(self.spark, self._text)


class ManagedFolder(HadoopPath):
    """A folder created by this run. This is the only path type that supports deletion."""

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
