"""File operations missing from the DataFrame API, built on Hadoop FileSystem to support any URI."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from wavetally.errors import SourceError

# Temporary folders created by this process and not yet deleted.
_temporary_folders: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._codecs = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def length(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def beside(self, folder: str, suffix: str) -> str:
        """Return the sibling path formed by appending ``suffix`` to the folder name."""
        if self._path(self.absolute(folder)).isRoot():
            raise SourceError(
                f"Nothing can lie beside {folder}; choose a folder within it"
            )
        return self.absolute(folder) + suffix

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of all files at or under a path or glob pattern."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return sum(
            self._hadoop.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def names_in(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, path: str, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of a file, decompressing it if its extension matches a codec."""
        codec = self._codecs(self._hadoop.getConf()).getCodec(self._path(path))
        stream = self._hadoop.open(self._path(path))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_path = f"{path}.unfinished"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, failing if the target already exists."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot move {source} to {target}")

    def move_contents(self, source: str, target: str) -> None:
        """Move a folder's contents into ``target``, merging subfolders and skipping files that already exist."""
        for name in self.names_in(source):
            if not self.exists(f"{target}/{name}"):
                self.move(f"{source}/{name}", f"{target}/{name}")
            elif self.is_folder(f"{source}/{name}"):
                self.move_contents(f"{source}/{name}", f"{target}/{name}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
        folder = f"{parent.rstrip('/')}/wavetally-{uuid.uuid4().hex}"
        self.make_folder(folder)
        _temporary_folders.add(folder)
        try:
            yield folder
        finally:
            _temporary_folders.discard(folder)
            self._remove_own(folder)

    @contextmanager
    def passing_folder(self, folder: str) -> Iterator[None]:
        """Create a new folder directly inside a ``temporary_folder`` and delete it on exit."""
        if self.exists(folder):
            raise FileExistsError(folder)
        if folder.rpartition("/")[0] not in _temporary_folders:
            raise ValueError(
                f"{folder} is not inside a temporary folder of this program"
            )
        self.make_folder(folder)
        try:
            yield
        finally:
            self._remove_own(folder)

    @contextmanager
    def provisional_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder and yield its name. Delete it only if the block raises."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(f"{parent}/{name}")
        try:
            yield name
        except BaseException:
            self._remove_own(f"{parent}/{name}")
            raise

    def _remove_own(self, folder: str) -> None:
        # Best-effort cleanup: the JVM may have shut down, and a leftover folder should not fail the job.
        with suppress(Py4JError, ConnectionError):
            self._hadoop.delete(self._path(folder), True)
