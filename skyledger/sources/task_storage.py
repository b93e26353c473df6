"""Single-file operations for Python workers, which use PyArrow because they cannot access Hadoop file systems."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

from skyledger.functions.paths import UNFINISHED_SUFFIX

# These helpers run in tasks. Pickle them by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs")


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def list_folder(
    system: fs.FileSystem, folder: str, recursive: bool = False
) -> list[fs.FileInfo]:
    """List a directory's entries, or return an empty list if it does not exist."""
    return system.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
    )


def read_file(system: fs.FileSystem, path: str) -> bytes | None:
    """Return a file's contents, or None if it does not exist."""
    try:
        with system.open_input_file(path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def write_file(system: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file atomically using :func:`replacing`."""
    with replacing(system, path) as stream:
        stream.write(content)


@contextmanager
def replacing(system: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Open a file for an atomic overwrite, so readers never see a partial write."""
    write_path = path
    if system.type_name not in _OBJECT_STORES:
        parent_dir = posixpath.dirname(path)
        system.create_dir(parent_dir)
        write_path = f"{parent_dir}/.{uuid.uuid4().hex}{UNFINISHED_SUFFIX}"
    with system.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if write_path != path:
        system.move(write_path, path)
