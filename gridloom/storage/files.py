"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder whose files can be listed, read and created, but never modified or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob pattern, sorted by path."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the target already exists."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )
        if not self._files.exists(target_path):
            raise OSError(f"could not create {self.path(name)}")
        return created

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))

    def _matches(self, pattern: str):
        return self._files.globStatus(self._locate(pattern)) or []
