"""Commit protocol that publishes a job's batch without losing or duplicating rows on failure.

The batch is fully staged first. A small commit record then stores the job's progress and the pending steps,
and the staged files are moved into their target tables. Publishing is idempotent: any job that finds an
unfinished commit record completes it.
"""

import json
import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.storage import Folder
from skyledger.sources.table import FILE_COLUMN, Table


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published a batch after this job read the commit record."""


@dataclass(frozen=True)
class Backlog:
    """A table's current files compared with those a job has already processed."""

    table: Table
    present: set[str]
    read: set[str]

    @property
    def unread(self) -> set[str]:
        """Files added since the job's last run."""
        return self.present - self.read

    @property
    def rewritten(self) -> set[str]:
        """Partitions from which a processed file was removed. An unpartitioned table uses the empty string."""
        return set(map(posixpath.dirname, self.read - self.present))

    @property
    def unread_or_rewritten(self) -> set[str]:
        """New files plus all files in rewritten partitions, for jobs that fully recompute those partitions."""
        rewritten = self.rewritten
        return self.unread | {
            file for file in self.present if posixpath.dirname(file) in rewritten
        }

    def rows(self, files: set[str], micro_batch: DataFrame | None = None) -> DataFrame:
        """Return the rows of ``files``, reusing a micro-batch of the table's stream where possible.

        A micro-batch triggered mid-publish may contain only part of a batch. The rest is read from the table.
        """
        if micro_batch is None:
            return self.table.read(files)
        streamed_files = files.intersection(
            micro_batch.agg(F.collect_set(FILE_COLUMN)).first()[0]
        )
        return (
            micro_batch.filter(F.col(FILE_COLUMN).isin(streamed_files))
            .drop(FILE_COLUMN)
            .union(self.table.read(files - streamed_files))
        )


@dataclass
class Batch:
    """A job's pending writes and its ``progress``: JSON-serializable checkpoint state for the next run."""

    staging: Folder
    progress: dict[str, Any]
    steps: list[dict] = field(default_factory=list)

    def catch_up(self, source: Table, key: str) -> Backlog:
        """Mark all files of ``source`` as processed under ``key`` and return the backlog since the last checkpoint."""
        backlog = Backlog(
            source, _list_committed_files(source), set(self.progress.get(key, ()))
        )
        self.progress[key] = sorted(backlog.present)
        return backlog

    def append(self, table: Table, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Stage an append. Return the row count as ``rows``, the staged ``files`` and the aggregates in ``metrics``."""
        return self._stage(table, df, "nothing", **metrics)

    def replace(
        self, table: Table, df: DataFrame, *, grouped: bool = False
    ) -> dict[str, Any]:
        """Stage a full table overwrite. ``df`` may be derived from the table itself."""
        return self._stage(table, df, "all", grouped=grouped)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions_to_clear: Collection[str] = (),
        *,
        grouped: bool = False,
    ) -> dict[str, Any]:
        """Stage an overwrite of only the partitions present in ``df`` or listed in ``partitions_to_clear``."""
        return self._stage(table, df, "own", partitions_to_clear, grouped)

    def truncate(self, table: Table) -> None:
        """Stage a table truncation."""
        self.steps.append(
            {"table": _serialize_table(table), "dropped": None, "staged": None}
        )

    def _stage(
        self,
        table: Table,
        df: DataFrame,
        overwrite_mode: Literal["nothing", "own", "all"],
        partitions_to_clear: Collection[str] = (),
        grouped: bool = False,
        **metrics: Column,
    ) -> dict[str, Any]:
        staging_dir = Folder(table.spark, f"{self.staging.location}/{uuid.uuid4().hex}")
        write_stats = table.stage(df, staging_dir, grouped, **metrics)
        files = (
            staging_dir.names(depth=len(table.partition_by) + 1)
            if write_stats["rows"]
            else []
        )
        to_drop = {
            "nothing": [],
            "own": sorted({*partitions_to_clear, *map(posixpath.dirname, files)}),
            "all": None,
        }[overwrite_mode]
        self.steps.append(
            {
                "table": _serialize_table(table),
                "dropped": to_drop,
                "staged": staging_dir.uri if files else None,
            }
        )
        return write_stats | {"files": files}


@contextmanager
def publishing(owner: Table) -> Iterator[Batch]:
    """Yield a batch for staging writes and publish it when the context exits without an error.

    All jobs that write to the ``owner`` table share one commit record and must run sequentially. Their
    batches may also write to tables that have no other writers, such as their quarantine tables.
    """
    previous_record = _complete_pending_steps(owner, _read_commit_record(owner))
    progress_json = json.dumps(previous_record["progress"])
    batch = Batch(
        _sibling_folder(owner, f"_staging/{uuid.uuid4().hex}"),
        json.loads(progress_json),
    )
    try:
        yield batch
        if _read_commit_record(owner) != previous_record:
            raise ConcurrentWriteError(
                f"another job wrote to {owner.name} meanwhile; run this one again"
            )
    except BaseException:
        batch.staging.remove()
        raise
    if batch.steps or json.dumps(batch.progress) != progress_json:
        record = {
            "batch": batch.staging.location,
            "progress": batch.progress,
            "unfinished": batch.steps,
        }
        _complete_pending_steps(owner, _save_commit_record(owner, record))
        batch.staging.remove()


def finish_publishing(owner: Table) -> None:
    """Complete an interrupted publish, if any."""
    _complete_pending_steps(owner, _read_commit_record(owner))


def read_progress(owner: Table) -> dict[str, Any]:
    """Return the checkpoint state saved by the table's last committed batch."""
    return _read_commit_record(owner)["progress"]


def _complete_pending_steps(owner: Table, record: dict) -> dict:
    """Apply a record's pending steps. Deletes are run and checkpointed first, so a retry never drops new rows."""
    steps = record["unfinished"]
    if delete_steps := [step for step in steps if step["dropped"] != []]:
        for step in delete_steps:
            _table(owner, step).truncate(step["dropped"])
        record = _save_commit_record(
            owner, record | {"unfinished": [step | {"dropped": []} for step in steps]}
        )
    _publish_staged_files(owner, steps)
    return _save_commit_record(owner, record | {"unfinished": []}) if steps else record


def _publish_staged_files(owner: Table, steps: list[dict]) -> None:
    for step in steps:
        if step["staged"]:
            _table(owner, step).take_in(Folder(owner.spark, step["staged"]))


def _list_committed_files(table: Table) -> set[str]:
    """Return a consistent snapshot of a table's files, with no partially published batch."""
    while True:
        record = _read_commit_record(table)
        if all(step["dropped"] == [] for step in record["unfinished"]):
            _publish_staged_files(table, record["unfinished"])
        files = table.files()
        if _read_commit_record(table) == record:
            return files


def _read_commit_record(owner: Table) -> dict:
    record_json = _sibling_folder(owner, "_progress").read_text(
        f"{posixpath.basename(owner.root)}.json"
    )
    return (
        json.loads(record_json) if record_json else {"progress": {}, "unfinished": []}
    )


def _save_commit_record(owner: Table, record: dict) -> dict:
    _sibling_folder(owner, "_progress").write_text(
        f"{posixpath.basename(owner.root)}.json", json.dumps(record)
    )
    return record


def _sibling_folder(table: Table, name: str) -> Folder:
    return Folder(table.spark, f"{posixpath.dirname(table.root)}/{name}")


def _serialize_table(table: Table) -> dict:
    settings = {
        name: getattr(table, name)
        for name in ("name", "partition_by", "file_format", "defaults", "options")
    }
    return settings | {"root": table.folder.uri, "schema": table.schema.jsonValue()}


def _table(owner: Table, step: dict) -> Table:
    return Table(
        owner.spark,
        **step["table"] | {"schema": StructType.fromJson(step["table"]["schema"])},
    )
