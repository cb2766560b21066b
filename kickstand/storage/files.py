"""File operations missing from the DataFrame API, for any Hadoop-compatible file system.

None of these operations deletes or overwrites a file.
"""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Snappy, Spark's default codec, does not compress random IDs.
PARQUET_CODEC = "zstd"


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str = ".") -> bool:
        return self._files.exists(self._child(path))

    def names(self, path: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        return sorted(entry.getPath().getName() for entry in self._entries(path))

    def sizes(self, path: str = ".") -> dict[str, int]:
        """Return the size in bytes of each entry in a subdirectory."""
        return {
            entry.getPath().getName(): entry.getLen() for entry in self._entries(path)
        }

    def read_bytes(self, path: str, max_bytes: int = 2**31 - 1) -> bytes:
        stream = self._files.open(self._child(path))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.partial"
        stream = self._files.create(self._child(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, src: str, dst: str) -> None:
        """Move a file or directory, raising `FileExistsError` if the destination exists."""
        target = self._child(dst)
        if self._files.exists(target):
            raise FileExistsError(dst)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(src), target):
            raise OSError(f"cannot move {src} to {dst}")

    def ensure_moved(self, src: str, dst: str) -> None:
        """Move idempotently, tolerating a move already made by an earlier or concurrent run."""
        try:
            self.move(src, dst)
        except (OSError, Py4JJavaError):
            if self.exists(src) and not self.exists(dst):
                raise

    def _entries(self, path: str) -> list:
        return (
            list(self._files.listStatus(self._child(path))) if self.exists(path) else []
        )

    def _child(self, path: str):
        return self._path_type(self._root, path)
