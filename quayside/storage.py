"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Writer option that disables the _SUCCESS marker, for outputs whose readers never check it.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Hadoop URI schemes mapped to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
MAX_FILE_NAME_LENGTH = 255


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def literal_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as file sources report it."""
    return _resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, resolved = _resolve(spark, path)
    return file_system.exists(resolved)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, resolved = _resolve(spark, path)
    return file_system.getContentSummary(resolved).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, resolved = _resolve(spark, path)
    file_system.mkdirs(resolved)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List entry names in a small folder, non-recursively. A missing folder gives an empty list."""
    file_system, resolved = _resolve(spark, folder)
    if not file_system.exists(resolved):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(resolved)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    file_system, resolved = _resolve(spark, path)
    file_system.setTimes(resolved, millis, -1)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source`` to ``destination``, failing if the destination already exists."""
    file_system, target = _resolve(spark, destination)
    if file_system.exists(target) or not file_system.rename(
        _resolve(spark, source)[1], target
    ):
        raise FileExistsError(f"cannot move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, resolved = _resolve(spark, path)
    with closing(file_system.open(resolved)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises FileExistsError if it already exists."""
    file_system, target = _resolve(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not _hard_link(temp_path.toUri(), target.toUri()):
            move(spark, temp_path.toString(), path)
    finally:
        file_system.delete(temp_path, False)


def _hard_link(source, destination) -> bool:
    """Hard-link two URIs, returning False if unsupported. Unlike rename, this never overwrites."""
    if source.getScheme() != "file":
        return False
    try:
        os.link(source.getPath(), destination.getPath())
    except FileExistsError:
        raise
    except OSError:
        return False
    return True


class UniqueFolder:
    """A uniquely named folder created under ``parent`` to isolate this run's files."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = qualify_path(spark, join(parent, f"tmp-{uuid.uuid4().hex}"))
        make_folder(spark, self.path)

    def remove(self, predicate: Callable[[str], bool]) -> None:
        """Recursively delete the entries whose names match ``predicate``."""
        for name in filter(predicate, list_names(self._spark, self.path)):
            file_system, entry = _resolve(self._spark, join(self.path, name))
            file_system.delete(entry, True)


class TemporaryFolder(UniqueFolder):
    """A context manager that deletes its folder on exit."""

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        file_system, folder = _resolve(self._spark, self.path)
        file_system.delete(folder, True)


@dataclass(frozen=True)
class TaskFolder:
    """A folder that Python tasks open through Arrow, since they cannot use the Hadoop client."""

    scheme: str
    authority: str
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TaskFolder:
        uri = _resolve(spark, path)[1].toUri()
        return cls(uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/"))

    @property
    def is_mounted(self) -> bool:
        return self.scheme == "file"

    def can_hold(self, key: str) -> bool:
        """Check ``key`` against the name length limit, which applies only to mounted file systems."""
        return (
            not self.is_mounted
            or max(map(len, key.encode().split(b"/"))) <= MAX_FILE_NAME_LENGTH
        )

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it, with a trailing slash."""
        scheme = _ARROW_SCHEMES.get(self.scheme, self.scheme)
        file_system, base_path = arrow_fs.FileSystem.from_uri(
            f"{scheme}://{self.authority}/"
        )
        return file_system, f"{base_path.rstrip('/')}{self.path}/"


@contextmanager
def whole_file(file_system: arrow_fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success, so task retries are safe."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as writer:
        yield writer
    file_system.move(temp_path, path)
