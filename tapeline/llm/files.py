"""File I/O from within tasks, for formats that Spark does not support natively."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from tapeline.sources.folders import Folder


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create a folder for task output, raising ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return Folder(spark, folder.create().uri())


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file, then move it to ``uri`` so readers never see partial output.

    A retried task overwrites the file. A failed task leaves a hidden temporary file behind.
    """
    file_system, path = _locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading of its raw bytes."""
    file_system, path = _locate(uri)
    return file_system.open_input_stream(path, compression=None)


def memory_map_file(uri: str) -> pa.Buffer:
    """Return a file's contents as a buffer. Local files are memory-mapped and loaded on demand."""
    file_system, path = _locate(uri)
    is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        return file.read_buffer()


def _locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
