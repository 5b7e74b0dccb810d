"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

Location = str | os.PathLike


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this writer read the state."""


class Folder:
    """A directory on HDFS, an object store or local disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self.path = os.fspath(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = "") -> Any:
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._fs.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """List a directory's entries in sorted order, skipping those Spark hides. A missing directory is empty."""
        if not self.exists(name):
            return []
        statuses = self._fs.listStatus(self._at(name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate in the JVM: a Py4J round trip per name costs more than the listing itself.
        listing = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(name for name in names if name and name[0] not in "._")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        self.take_in(f"{self.path}/{source}", target)

    def take_in(self, source_path: str, name: str) -> None:
        """Move a file or directory here from anywhere on the same file system. The target must not exist."""
        destination = self._at(name)
        if not self._fs.exists(destination.getParent()):
            self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path_class(source_path), destination
        ):
            raise FileExistsError(f"cannot move {source_path} to {name} in {self.path}")

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def child_for_now(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self.temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.cancelDeleteOnExit(self._path_class(temp_dir))
            self._fs.delete(self._path_class(temp_dir), True)


class Journal:
    """A small, versioned JSON document with atomic commits. Each commit writes a new numbered file.

    The journal opens at the latest state. ``version`` is that state's number, or 0 before the first commit.
    """

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self._folder = Folder(spark, path)
        self._states: dict[int, dict[str, Any]] = {0: {}}
        self.version = 0
        self.version = self.newest()

    @property
    def state(self) -> dict[str, Any]:
        return self.state_at(self.version)

    def state_at(self, version: int) -> dict[str, Any]:
        if version not in self._states:
            self._states[version] = json.loads(
                self._folder.read_text(_format_version_filename(version))
            )
        return self._states[version]

    def newest(self) -> int:
        """Return the latest committed version, which exceeds ``version`` if another writer has committed since.

        Versions are contiguous, so an exponential search avoids listing the many files of a long-running stream.
        """
        stride = 1
        while self._folder.exists(_format_version_filename(self.version + stride)):
            stride *= 2
        lower_bound = self.version + stride // 2
        candidates = range(lower_bound + 1, self.version + stride)
        return lower_bound + bisect_left(
            candidates,
            True,
            key=lambda version: not self._folder.exists(
                _format_version_filename(version)
            ),
        )

    def commit(self, state: dict[str, Any]) -> None:
        try:
            self._folder.create_text(
                _format_version_filename(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._folder.path} is past version {self.version}"
            ) from error
        self.version += 1
        self._states[self.version] = state


def _format_version_filename(version: int) -> str:
    return f"{version:010d}.json"
