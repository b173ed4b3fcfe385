"""Direct binary file I/O from tasks, for formats that have no Spark data source.

Paths are local or use a scheme that Arrow supports, such as ``hdfs://``, ``s3a://`` or ``gs://``.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from postlake.sources import filesystem


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``path``, and the path within that file system."""
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", path)
    if not remote_match:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    scheme, authority, uri_path = remote_match.groups()
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(uri_path)}")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, and rename it to ``path`` on success.

    A failed task therefore leaves no partial output visible to readers, and a task that runs twice
    overwrites its own file.
    """
    file_system, fs_path = resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.partial"
    )
    with file_system.open_output_stream(temp_path, None, buffer_size=2**20) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified path for tasks. Fail if it exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists already; name a new folder.")
    filesystem.make_folder(spark, path)
    return filesystem.qualify_path(spark, path)
