"""Inject job failures at each point between staging a batch and completing its publication."""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from skyledger.sources.storage import Folder
from skyledger.sources.table import Table

FAILURE_POINTS = ("before_recording", "after_one_move", "after_all_moves")


@contextmanager
def stopped_while_publishing(
    table: Table, moment: str = FAILURE_POINTS[0]
) -> Iterator[None]:
    """Expect the block to publish a batch for ``table``, and inject a failure at one of :data:`FAILURE_POINTS`."""
    original_write_text = Folder.write_text
    original_move = Folder._move

    def maybe_fail(failure_point: str) -> None:
        if failure_point == moment:
            raise ConnectionError("the test pulled the plug")

    def patched_write_text(folder, name, text):
        if name == f"{posixpath.basename(table.root)}.json":
            maybe_fail(
                "before_recording"
                if json.loads(text)["unfinished"]
                else "after_all_moves"
            )
        original_write_text(folder, name, text)

    def patched_move(folder, name, target):
        original_move(folder, name, target)
        if target.uri == table.folder.uri:
            maybe_fail("after_one_move")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="pulled the plug"
    ):
        patch.setattr(Folder, "write_text", patched_write_text)
        patch.setattr(Folder, "_move", patched_move)
        yield
