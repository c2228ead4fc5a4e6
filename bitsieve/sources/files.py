"""File utilities for any storage accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``StoragePath.uri`` to a PyArrow filesystem and path.

    Intended for tasks, which cannot access the Hadoop API.
    """
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class StoragePath:
    """A path on shared storage. ``path / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_conf = spark._jsc.hadoopConfiguration()
        raw_path = self._java("Path")(str(path))
        self._storage = raw_path.getFileSystem(self._hadoop_conf)
        self._path = self._storage.makeQualified(raw_path)
        self._text = self._path.toString()
        self.name = self._text.rpartition("/")[2]

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._storage.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._storage.listStatus(self._path)
        )

    def is_empty(self) -> bool:
        """Return whether this path is missing or is an empty directory."""
        return not (
            self.exists() and self._storage.listStatusIterator(self._path).hasNext()
        )

    def first_folder(self) -> StoragePath | None:
        """Return the first subdirectory found without a ``_`` prefix, avoiding a full listing."""
        entries = self._storage.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            if entry.isDirectory() and not (
                name := entry.getPath().getName()
            ).startswith("_"):
                return self / name
        return None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._storage.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._storage.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write or overwrite a small file by writing a temporary file and then renaming it."""
        self.write_lines([text])

    def write_lines(self, lines: Iterable[str]) -> None:
        """Like ``write_text``, but for an iterable of strings."""
        self._draft(lines).move_to(self)

    def create_text(self, text: str) -> bool:
        """Write the file only if it does not exist. Only one concurrent writer gets ``True``.

        This requires a filesystem with hard links or a non-overwriting rename, such as HDFS.
        """
        temp_file = self._draft([text])
        try:
            if self._text.startswith("file:"):
                os.link(temp_file._path.toUri().getPath(), self._path.toUri().getPath())
                return True
            return not self.exists() and self._storage.rename(
                temp_file._path, self._path
            )
        except FileExistsError:
            return False
        finally:
            self._storage.delete(temp_file._path, False)

    def _draft(self, lines: Iterable[str]) -> StoragePath:
        temp_file = self._sibling(f"_draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_file._path)
        try:
            for line in lines:
                stream.write(line.encode())
        finally:
            stream.close()
        return temp_file

    def move_to(self, target: StoragePath) -> None:
        """Move this temporary file to ``target``, overwriting any existing file."""
        if self._storage.isDirectory(target._path):
            raise IsADirectoryError(str(target))
        if target._has_checksum() and not self._has_checksum():
            # A rename would leave a stale checksum file. Copying through Hadoop writes a new one.
            temp_copy = self._sibling(f"_draft-{uuid.uuid4().hex}")
            copy_args = self._storage, self._path, self._storage, temp_copy._path
            self._java("FileUtil").copy(*copy_args, False, self._hadoop_conf)
            temp_copy._rename(target)
        else:
            self._rename(target)

    def _has_checksum(self) -> bool:
        return self._sibling(f".{self.name}.crc").exists()

    def _sibling(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text.rpartition('/')[0]}/{name}")

    def _rename(self, target: StoragePath) -> None:
        if not self._storage.rename(self._path, target._path):
            rename_enum = self._java("Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            uri = self._path.toUri()
            context = self._java("FileContext").getFileContext(uri, self._hadoop_conf)
            context.rename(self._path, target._path, options)

    def _java(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


class ManagedDirectory(StoragePath):
    """A directory with a newly generated unique name; the only kind the library ever deletes."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._storage.delete(self._path, True)
