"""Hadoop file system operations that the DataFrame API does not provide."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system. All path arguments are relative to this folder."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(root).toString()

    def url(self, path: str) -> str:
        """Return the fully qualified URL of `path`, for Spark's readers and writers."""
        return f"{self.location}/{path}" if path else self.location

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str = "") -> list[str]:
        """Return the sorted entry names directly under `path`, or `[]` if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            child.getPath().getName() for child in self._fs.listStatus(self._path(path))
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self.location.startswith("file:"):
                # A local rename would overwrite an existing target, whereas a hard link fails.
                os.link(temp_path.toUri().getPath(), self._path(path).toUri().getPath())
            elif self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
                raise FileExistsError(self.url(path))
        finally:
            self._fs.delete(temp_path, False)

    def move(self, path: str, new_path: str) -> None:
        """Move a file or folder, failing if the destination already exists."""
        target = self._path(new_path)
        self._fs.mkdirs(target.getParent())
        if self.exists(new_path) or not self._fs.rename(self._path(path), target):
            raise OSError(f"Could not move {self.url(path)} to {self.url(new_path)}.")

    def _path(self, path: str):
        return self._new_path(self.url(path))


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder of `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path(""))
        self._fs.deleteOnExit(self._path(""))

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path(""), True)
        self._fs.cancelDeleteOnExit(self._path(""))
