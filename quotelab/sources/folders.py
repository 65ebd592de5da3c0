"""Read and write small text files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop_path(f"{self.root}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified directory path, including the file system scheme."""
        return self._system.makeQualified(self._path("")).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern, in sorted order."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def read_last(self, pattern: str) -> str | None:
        """Return the contents of the matching file whose name sorts last, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        if not matches:
            return None
        stream = self._system.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        tmp_path = self._path(f"{name}.tmp")
        stream = self._system.create(tmp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(tmp_path, self._path(name)):
            raise OSError(
                f"could not publish {self.root}/{name}; is another job writing there?"
            )
