"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last matching path, or None, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists. Return whether it was renamed."""
        target_path = self._path(target)
        return not self._system.exists(target_path) and self._system.rename(
            self._path(source), target_path
        )

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        temp_dir = self._path(path)
        if self._system.exists(temp_dir):
            raise FileExistsError(path)
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)

    def _glob(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
