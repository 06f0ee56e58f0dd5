"""Small-file I/O and folder listing on any file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Collection, Sequence
from pathlib import PurePosixPath
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path with its scheme, the format used throughout this module."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Convert a percent-encoded URI reported by Spark to an absolute path."""
    return unquote(uri).replace(":///", ":/", 1)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path to a PyArrow file system and path, without a Spark session."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def literal(path: str) -> str:
    """Escape glob metacharacters so the path matches only itself."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def exclude_paths(
    spark: SparkSession, base: str, paths: Sequence[str], left_out: Collection[str]
) -> list[str]:
    """Return ``paths`` without those in ``left_out``, all relative to ``base``.

    A path that contains an excluded partition is expanded into its remaining partitions.
    """
    left_out = set(left_out)
    ancestor_paths = {
        str(parent) for path in left_out for parent in PurePosixPath(path).parents
    }

    def prune_path(path: str) -> list[str]:
        if path not in ancestor_paths:
            return [] if path in left_out else [path]
        child_paths = glob(spark, literal(f"{base}/{path}") + "/*=*")
        return [
            included_path
            for child in child_paths
            for included_path in prune_path(f"{path}/{child.rpartition('/')[2]}")
        ]

    return [included_path for path in paths for included_path in prune_path(path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a new UTF-8 file."""
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a new file, raising ``FileExistsError`` if the path already exists."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise (
            FileExistsError(path)
            if fs.exists(hadoop_path)
            else OSError(f"can't write {path}")
        )
