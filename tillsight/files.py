"""Helpers for small-file I/O, listings and renames on the Hadoop file system that Spark is configured for."""

import threading
import uuid

from pyspark.sql import SparkSession

# Local renames overwrite the destination, so lock to prevent a race between the existence check and the rename.
_rename_lock = threading.Lock()


class HadoopDirectory:
    """A directory on a Hadoop file system. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self, name: str) -> str:
        """Return the fully qualified URI of ``name``, including the file system scheme."""
        return self._file_system.makeQualified(self._resolve(name)).toUri().toString()

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._resolve(name))

    def names_in(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._resolve(subdir))
            if self.exists(subdir)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if ``new_name`` already exists."""
        with _rename_lock:
            if self.exists(new_name) or not self._file_system.rename(
                self._resolve(name), self._resolve(new_name)
            ):
                raise FileExistsError(f"{self.path}/{new_name}")


class TempDirectory(HadoopDirectory):
    """A randomly named temporary directory under ``parent``, deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tillsight-{uuid.uuid4().hex}")
        self._own = self._hadoop_path(self.path)
        self._file_system.mkdirs(self._own)
        self._file_system.deleteOnExit(self._own)

    def release(self) -> None:
        self._file_system.delete(self._own, True)
        self._file_system.cancelDeleteOnExit(self._own)
