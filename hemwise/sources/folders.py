"""Filesystem operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any storage that Spark can read.
"""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def as_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing based on its extension."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    compression = spark._jvm.org.apache.hadoop.io.compress
    codec = compression.CompressionCodecFactory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    with closing(codec.createInputStream(stream) if codec else stream) as content:
        return bytes(content.readNBytes(max_bytes))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists. An empty file cannot be partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, removed when the application ends."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/hemwise-{uuid4().hex}"
        self._store, self._location = _get_fs_and_path(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately, leaving its parent in place."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)
