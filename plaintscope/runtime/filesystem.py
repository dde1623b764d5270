"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import posixpath
import uuid
from collections.abc import Iterator
from os import PathLike
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

PathType = str | PathLike


def join(base: PathType, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return posixpath.join(str(base), *parts)


def _get_fs_and_path(spark: SparkSession, path: PathType):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: PathType) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: PathType) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require(spark: SparkSession, path: PathType, what: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is missing, using ``what`` to describe the input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {what} at {path}")


def make_dirs(spark: SparkSession, path: PathType) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: PathType) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_qualified_uri(spark: SparkSession, path: PathType) -> str:
    """Like :func:`qualify_path`, but percent-encoded for libraries that expect a strict URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_subdirs(
    spark: SparkSession, folder: PathType, pattern: str, holding: str = ""
) -> list[str]:
    """List sorted names in ``folder`` that match a glob and contain file ``holding``, if given."""
    fs, glob_path = _get_fs_and_path(spark, join(folder, pattern, holding))
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted(path.split("/")[-2 if holding else -1] for path in paths)


def count_glob_matches(
    spark: SparkSession, folder: PathType, pattern: str = "*"
) -> int:
    """Count the entries in ``folder`` that match a glob, without fetching them from the JVM."""
    fs, glob_path = _get_fs_and_path(spark, join(folder, pattern))
    return len(fs.globStatus(glob_path) or ())


class FileMetadata(NamedTuple):
    """A file's percent-encoded URI, name, size and modification time."""

    uri: str
    name: str
    size: int
    modified_millis: int


def list_files(
    spark: SparkSession, path: PathType, *, recursive: bool = False
) -> Iterator[FileMetadata]:
    """Yield metadata for all files at ``path``, including the empty and hidden ones Spark skips."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    pending_dirs = [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isFile():
                uri = status.getPath().toUri().toASCIIString()
                name = unquote(posixpath.basename(uri))
                yield FileMetadata(
                    uri, name, status.getLen(), status.getModificationTime()
                )
            elif recursive:
                pending_dirs.append(status.getPath())


def read_text(spark: SparkSession, path: PathType) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: PathType, text: str) -> None:
    """Atomically create a small UTF-8 file. The file must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"Could not create {path}")


class OwnFolder:
    """A directory created by this run. The library never deletes any other directory."""

    _standing: dict[str, "OwnFolder"] = {}

    def __init__(self, spark: SparkSession, path: PathType):
        self._system, self._target = _get_fs_and_path(spark, path)
        if self._system.exists(self._target) or not self._system.mkdirs(self._target):
            raise FileExistsError(f"Could not create {path}")
        self.path = str(path)
        self._full_path = qualify_path(spark, path)
        self._standing[self._full_path] = self

    @classmethod
    def made_at(cls, spark: SparkSession, path: PathType) -> "OwnFolder | None":
        """Return the directory that this run created at ``path``, or ``None``."""
        return cls._standing.get(qualify_path(spark, path))

    def remove(self) -> None:
        """Delete the directory recursively. Do nothing if it was already removed."""
        if self._standing.get(self._full_path) is self:
            self._system.delete(self._target, True)
            for path in list(self._standing):
                if f"{path}/".startswith(f"{self._full_path}/"):
                    self._standing.pop(path, None)
