"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The URI-encoded path, as reported by file scans."""
        return self._new_path(self.path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._fs.exists(self._child(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        entries = self._fs.listStatus(self._location) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def move_to(self, target: "Folder") -> None:
        """Rename this folder or file. Raises ``FileExistsError`` if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._location.getParent())
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"Can't move {self.path} to {target.path}")

    def _child(self, name: str):
        return self._new_path(self._location, name)


class ScratchFolder(Folder):
    """A new, uniquely named temporary folder. This is the only kind of folder the library can delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._fs.deleteOnExit(self._location)
