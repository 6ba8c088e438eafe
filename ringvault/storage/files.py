"""File system operations that the DataFrame reader and writer do not provide."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def any_file(self, path: str) -> str | None:
        """Return the path of one file in a directory without a full listing, or None if empty."""
        entries = self._fs.listStatusIterator(self._path(path))
        return entries.next().getPath().toString() if entries.hasNext() else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, path: str, target: str) -> None:
        if not self._fs.rename(self._path(path), self._path(target)):
            raise OSError(f"could not move {path} to {target}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories created by the current job."""
        self._fs.delete(self._path(path), True)
