"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, subfolder: str = ".") -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        folder = self._child(subfolder)
        if not self._system.exists(folder):
            return []
        names = (entry.getPath().getName() for entry in self._system.listStatus(folder))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists.

        Concurrent creation of the same file is only safe on file systems where rename fails if
        the target exists, such as HDFS.
        """
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)


class TemporaryFolder(Folder):
    """Context manager for a randomly named folder that is deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._path = f"{parent}/temporary-{uuid4().hex}"
        super().__init__(spark, self._path)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._root, True)
