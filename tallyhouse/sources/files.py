"""List directories and manage small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the session's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.location))
            .toUri()
            .toASCIIString()
        )

    def subfolder(self, name: str) -> "Folder":
        """Return a subdirectory, which need not exist yet."""
        return Folder(self._spark, f"{self.location}/{name}")

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it does not exist."""
        path = self._path(subfolder)
        if not self._files.exists(path):
            return []
        names = (entry.getPath().getName() for entry in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        target = self._path(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.location}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        target = self._path(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise FileExistsError(f"{self.location}/{new_name}")

    def remove(self, name: str) -> None:
        """Delete a subdirectory recursively. Callers should only delete paths they created."""
        self._files.delete(self._path(name), True)

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")
