"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports.

Each task attempt writes to a unique file name and returns that name as a row. A file becomes visible
only once a table committed by Spark lists it, so orphaned files from failed or retried tasks are never read.
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs


class CorruptDataError(ValueError):
    """Raised when stored data fails checksum or format validation."""


def make_unique_filename(stem: str, suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    path = posixpath.join(folder, name)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(posixpath.join(folder, name))
