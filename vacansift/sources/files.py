"""Read and write small files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(self.path, name)

    def exists(self, name: str = ".") -> bool:
        """Return whether the named file, or by default the directory itself, exists."""
        return self._files.exists(self._child(name))

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def read_text(self, name: str) -> str | None:
        """Return a file's contents, or None if it does not exist."""
        path = self._child(name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.tmp")
        path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(path) or not self._files.rename(temp_path, path):
            raise FileExistsError(f"another writer has created {self.path}/{name}")

    def size_of(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()


class TemporaryFolder(Folder):
    """A new, randomly named subdirectory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._created = self._hadoop_path(self.path)
        self._files.mkdirs(self._created)
        self._files.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.cancelDeleteOnExit(self._created)
        self._files.delete(self._created, True)
