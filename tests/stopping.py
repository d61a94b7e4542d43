"""Fault injection helpers that crash a job after it writes files but before it commits them."""

from __future__ import annotations

import itertools
import shutil
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

from partcast.sources.folders import Folder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_before_commit(table_name: str, version: int) -> AbstractContextManager:
    """Return a context manager that crashes just before the table commits the given version."""
    original_create_text = Folder.create_text

    def create_or_crash(folder: Folder, child: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}") and child.endswith(
            f"0{version}.json"
        ):
            raise SimulatedCrash("stopped for the test")
        original_create_text(folder, child, text)

    return mock.patch.object(Folder, "create_text", create_or_crash)


def fail_on_rename(
    fail_at: int | Callable[[str], bool],
    *,
    for_good: bool = False,
    effect: str = "none",
) -> AbstractContextManager:
    """Return a context manager that fails the first rename matching ``fail_at``.

    ``fail_at`` is a zero-based call index or a predicate on the destination name. With
    ``for_good``, all later renames also fail, as if the job had been killed. The ``effect`` of
    the failed rename is ``none``, ``copied`` (the source is not deleted, as on an object store),
    or ``moved`` (the rename succeeds but the response is lost).
    """
    original_move = Folder.move
    call_counter = itertools.count()
    failed_renames = []

    def move_or_crash(folder: Folder, child: str, new_name: str) -> None:
        is_match = (
            fail_at(new_name) if callable(fail_at) else next(call_counter) == fail_at
        )
        if is_match and not failed_renames:
            failed_renames.append(new_name)
            if effect == "moved":
                original_move(folder, child, new_name)
            elif effect == "copied":
                Path(folder.path, new_name).parent.mkdir(parents=True, exist_ok=True)
                shutil.copy(Path(folder.path, child), Path(folder.path, new_name))
        elif not (failed_renames and for_good):
            return original_move(folder, child, new_name)
        raise SimulatedCrash("stopped for the test")

    return mock.patch.object(Folder, "move", move_or_crash)
