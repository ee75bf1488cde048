"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def walk(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the relative path of every file under ``root``, including hidden files that Spark's readers skip."""
    fs, hadoop_path = _get_fs_and_path(spark, root)
    folders = [("", hadoop_path)]
    while folders:
        prefix, folder = folders.pop()
        for status in fs.listStatus(folder):
            path = prefix + status.getPath().getName()
            if status.isDirectory():
                folders.append((f"{path}/", status.getPath()))
            else:
                yield path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name, returning it unchanged if the encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``, for rows read from files under ``root``."""
    fs, hadoop_path = _get_fs_and_path(spark, root)
    absolute_root = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    absolute_path = percent_decode(
        F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    )
    return F.substr(absolute_path, F.lit(len(absolute_root) + 2))


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute OS path for ``path``, or ``None`` if it is not on a local or mounted file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raises ``OSError`` if ``new_path`` already exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} cannot be renamed to {new_path}.")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
