"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import re
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise a single ``FileNotFoundError`` listing every missing path and unmatched glob pattern."""
    missing = []
    for path in paths:
        fs, hadoop_path = get_filesystem_and_path(spark, path)
        if not fs.globStatus(hadoop_path):
            missing.append(path)
    if missing:
        raise FileNotFoundError(f"Input not found: {', '.join(missing)}")


def list_child_names(spark: SparkSession, path: str, hidden: bool = False) -> list[str]:
    """Return the sorted names of a directory's visible entries, or only those Spark ignores if ``hidden`` is set."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(("_", ".")) == hidden)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for readers unaware of Spark's default file system."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def pattern_of_uri(uri: str) -> str:
    """Convert a ``_metadata.file_path`` URI to a glob-escaped path that can be passed to a Spark reader."""
    return escape_glob(unquote(uri))
