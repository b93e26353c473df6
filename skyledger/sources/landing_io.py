"""Executor-side I/O for the landing folder: list, read and write files in Arrow batches."""

import gzip
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from skyledger.functions.paths import TEMP_NAME_PATTERN
from skyledger.sources.task_storage import list_folder, read_file, resolve, write_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

ENTRY_COLUMNS = "stored_path string, is_file boolean, size bigint, modified_ns bigint"
_ENTRY = pa.schema(
    {
        "stored_path": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
    }
)

# A task returns its pending folders for redistribution once they exceed twice its initial count plus this margin.
_SPARE_FOLDERS = 64

_TEMP_PATH_PATTERN = re.compile(rf"/(?:{TEMP_NAME_PATTERN})(?![^/])")

_GZIP_MAGIC = b"\x1f\x8b"

_FILES_PER_BATCH = 256
_REQUESTS_IN_FLIGHT = 16


def list_below(
    root: str, folders: Batches, date_folder: str | None = None, nested: bool = True
) -> Batches:
    """Yield the files under ``folders`` and, if fan-out is high, the unvisited folders for other tasks to list.

    If ``date_folder`` is set, only files under it are included. With ``nested``, other date folders are searched too.
    """

    def matches_date_filter(entry: dict) -> bool:
        segments = entry["stored_path"].split("/")
        if entry["is_file"]:
            return not date_folder or date_folder in segments[:-1]
        return (
            not date_folder
            or nested
            or date_folder in segments
            or not segments[-1].startswith("date=")
        )

    filesystem, base = resolve(root)
    pending_folders = [
        path for batch in folders for path in batch["stored_path"].to_pylist()
    ]
    initial_count = len(pending_folders)
    while 0 < len(pending_folders) <= 2 * initial_count + _SPARE_FOLDERS:
        folder = f"{base}/{pending_folders.pop()}".rstrip("/")
        file_infos = list_folder(filesystem, folder)
        if initial_count > 1 and nested and _has_only_date_subfolders(file_infos):
            # Files per prefix are bounded by the number of dates, and object stores list 1,000 per request.
            file_infos = [
                entry
                for entry in list_folder(filesystem, folder, recursive=True)
                if entry.is_file
            ]
        for chunk in _drain_in_batches(file_infos):
            entries = list(filter(matches_date_filter, _describe_entries(base, chunk)))
            pending_folders += [
                entry["stored_path"] for entry in entries if not entry["is_file"]
            ]
            yield pa.RecordBatch.from_pylist(
                [entry for entry in entries if entry["is_file"]], _ENTRY
            )
    for chunk in _drain_in_batches(pending_folders):
        yield pa.RecordBatch.from_pylist(
            [{"stored_path": path, "is_file": False} for path in chunk], _ENTRY
        )


def read_contents(root: str, files: Batches) -> Batches:
    """Add each file's bytes as ``content``, decompressing gzip files; null if the file no longer exists."""
    filesystem, base = resolve(root)
    for batch in files:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            contents = _map_file_operation(
                filesystem,
                lambda path: read_file(filesystem, f"{base}/{path}"),
                chunk["stored_path"].to_pylist(),
            )
            yield chunk.append_column(
                "content", pa.array(map(_decompress_if_gzip, contents), pa.binary())
            )


def write_contents(root: str, files: Batches) -> Batches:
    """Write each row's ``content`` to its ``stored_path`` and yield the batches without ``content``."""
    filesystem, base = resolve(root)
    for batch in files:
        pairs = zip(batch["stored_path"].to_pylist(), batch["content"].to_pylist())
        _map_file_operation(
            filesystem,
            lambda pair: write_file(filesystem, f"{base}/{pair[0]}", pair[1]),
            pairs,
        )
        yield batch.drop_columns("content")


def _drain_in_batches(items: list) -> Iterator[list]:
    """Pop and yield items in batches, so a large folder listing is not held in memory twice."""
    while items:
        yield [items.pop() for _ in range(min(len(items), _FILES_PER_BATCH))]


def _decompress_if_gzip(content: bytes | None) -> bytes | None:
    """Decompress valid gzip and return anything else unchanged, so loads quarantine corrupt files as malformed."""
    try:
        return (
            gzip.decompress(content)
            if content and content.startswith(_GZIP_MAGIC)
            else content
        )
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return content


def _has_only_date_subfolders(entries: list[fs.FileInfo]) -> bool:
    """Return whether there is at least one subfolder and all subfolders are ``date=`` partitions."""
    return {
        entry.base_name.startswith("date=") for entry in entries if not entry.is_file
    } == {True}


def _describe_entries(base: str, file_infos: Iterable[fs.FileInfo]) -> list[dict]:
    """Return entry metadata with paths relative to ``base``, excluding only marker and in-progress files."""
    return [
        {
            "stored_path": path[1:],
            "is_file": entry.is_file,
            "size": entry.size,
            "modified_ns": entry.mtime_ns,
        }
        for entry in file_infos
        if not _TEMP_PATH_PATTERN.search(path := entry.path[len(base) :])
    ]


def _map_file_operation(
    filesystem: fs.FileSystem, action: Callable, items: Iterable
) -> list:
    """Apply a file operation to each item, using a thread pool on remote storage to hide I/O latency."""
    if filesystem.type_name == "local":
        return [action(item) for item in items]
    with ThreadPoolExecutor(_REQUESTS_IN_FLIGHT) as pool:
        return list(pool.map(action, items))
