"""File listing and control file I/O on any file system Spark supports: local, HDFS or object storage."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import element_at, split

from propensa.functions.text import percent_decode
from propensa.runtime import new_scratch_path


def validate_path_segment(name: str) -> str:
    """Validate and return ``name``, rejecting characters that could allow path traversal or glob expansion."""
    if not re.fullmatch(r"\w[\w .-]*", name):
        raise ValueError(
            f"A name may only have letters, digits, spaces, dots, '-' and '_'; got {name!r}"
        )
    return name


def encode_path_segment(name: str) -> str:
    """Percent-encode a data value for use as a path segment, preserving spaces."""
    return quote(name, safe=" ")


def folder_name(levels_up: int = 1) -> Column:
    """Return the name of an ancestor folder of each row's source file, reversing ``encode_path_segment``."""
    uri_segment = element_at(split("_metadata.file_path", "/"), -1 - levels_up)
    return percent_decode(percent_decode(uri_segment))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileEntry(NamedTuple):
    """A file or folder in a listing; ``modified_at`` is a timezone-naive UTC datetime."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_at: datetime


class HadoopFileSystem:
    """Hadoop FileSystem wrapper using the session's configuration. Not used to read or write table data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is an existing folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def entries(self, folder: str, pattern: str = "*") -> list[FileEntry]:
        """List the direct children of ``folder`` that match a glob; return an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return [
            FileEntry(
                status.getPath().getName(),
                status.getPath().toString(),
                status.isDirectory(),
                status.getLen(),
                datetime.fromtimestamp(
                    status.getModificationTime() / 1000, UTC
                ).replace(tzinfo=None),
            )
            for status in fs.listStatus(
                hadoop_path, self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
            )
        ]

    def uri(self, path: str) -> str:
        """Return ``path`` as a fully qualified, percent-encoded URI."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def read_text(self, path: str) -> str | None:
        """Read a small UTF-8 file, or return None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Never overwrites an existing file."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path.toString(), path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder; ``new_path`` must not already exist."""
        fs, hadoop_path = self._resolve(path)
        if self.exists(new_path) or not fs.rename(hadoop_path, self._path(new_path)):
            raise FileExistsError(f"Could not rename {path} to {new_path}")

    @contextmanager
    def scratch(self, purpose: str) -> Iterator[str]:
        """Yield a temporary folder path on shared storage, deleted on success and retained on failure."""
        path = new_scratch_path(self._spark, purpose)
        yield path
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def _resolve(self, path: str) -> tuple:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
