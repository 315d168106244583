"""Helpers for paths and small metadata files on any Hadoop file system configured in Spark."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def uri_to_escaped_path(uri: str) -> str:
    """Decode a URI and escape its glob characters. Spark lists files as URIs but reads paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


class Folder:
    """A directory identified by a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path_class(self.location).getFileSystem(hadoop_conf)

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return self._file_system.getFileStatus(self._path(name)).isFile()

    def size_of(self, name: str) -> int:
        return self._file_system.getFileStatus(self._path(name)).getLen()

    def make_folder(self, name: str) -> None:
        self._file_system.mkdirs(self._path(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
        entries = (
            self._file_system.listStatus(self._path(name)) if self.exists(name) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the destination exists or the rename fails."""
        if self.exists(new_name) or not self._file_system.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(
                f"{self.location}/{new_name} was written by another job"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a directory created by this run, if it exists."""
        self._file_system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")
