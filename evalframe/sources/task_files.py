"""Direct file I/O from tasks, for formats that Spark has no writer for.

``address`` is a URI (see ``folders.to_uri``) on a file system that PyArrow also supports: a shared mount, HDFS,
S3, GCS or Azure.
"""

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, and rename it to ``address`` only if the block exits without an error."""
    file_system, path = _resolve_uri(address)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as file:
        yield file
    file_system.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(address)
    return file_system.open_input_file(path)


def copy_into(target: BinaryIO, address: str) -> None:
    with open_file(address) as source:
        shutil.copyfileobj(source, target, 2**22)


def read_range(address: str, offset: int, length: int) -> bytes:
    with open_file(address) as file:
        content = file.read_at(length, offset)
    if len(content) < length:
        raise ValueError(f"{address} is shorter than it should be")
    return content


def _resolve_uri(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))
