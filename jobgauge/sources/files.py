"""File system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(self._settings)
        self.location = self.qualify(location)

    def qualify(self, location: str) -> str:
        """Return ``location`` as a fully qualified URI, independent of the working directory."""
        path = self._path(location)
        return path.getFileSystem(self._settings).makeQualified(path).toString()

    def names(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        path = self._inside(subdir)
        if not self._system.exists(path):
            return []
        return [status.getPath().getName() for status in self._system.listStatus(path)]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        target_path = self._inside(name)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name} was written by another job")

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory that the caller has just written and does not need."""
        self._system.delete(self._inside(name), True)

    def _inside(self, name: str):
        return self._path(f"{self.location}/{name}")
