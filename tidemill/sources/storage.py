"""Directory and small-file operations on any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def is_plain_name(name: object) -> bool:
    """Return whether ``name`` is safe to use in a path without escaping."""
    return isinstance(name, str) and re.fullmatch(r"[A-Za-z0-9_-]+", name) is not None


def validate_plain_name(name: object) -> str:
    """Return ``name`` if it passes ``is_plain_name``; otherwise raise ``ValueError``."""
    if not is_plain_name(name):
        raise ValueError(
            f"{name!r} can't name a folder: use letters, digits, '_' and '-'"
        )
    return name


def open_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and the path within it for a URI from ``Storage.absolute``.

    This lets tasks access files that Spark's readers can't. Supports local paths, HDFS, S3 and GCS.
    """
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3a:", "s3:", uri), safe="/:@")
    )


class Storage:
    """Wraps the Hadoop FileSystem operations needed for publishing and versioning."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. A missing directory is treated as empty."""
        fs, hadoop_path = self._resolve(directory)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def require_replaceable(self, directory: str) -> None:
        """Raise ``FileExistsError`` unless ``directory`` is new or contains only previous Spark output.

        Spark's overwrite mode deletes everything in the directory, so this guards against a mistyped path.
        """
        if self.exists(f"{directory}/_SUCCESS"):
            return
        if unexpected := [
            name for name in self.names(directory) if not name.startswith("part-")
        ]:
            raise FileExistsError(
                f"{directory} holds {unexpected[0]}, which is no earlier output, and won't be replaced"
            )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden temporary directory under ``parent`` and delete it recursively on exit."""
        temp_dir = f"{parent}/_scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
