"""Overwrite folders by writing to a sibling staging folder and renaming the output into place.

Spark's ``overwrite`` deletes before it writes, so an interrupted job leaves a partial table, and a table can't be
overwritten by a query that reads it. Staging folders use a name that Parquet readers ignore::

    _pagerank.work/write-<id>/new/   staged data waiting to be committed
    _pagerank.work/write-<id>/old/   the data it replaced

The staging folder is deleted after the commit if the current run wrote everything in it. The library never deletes
files written by an earlier run. They remain in the staging folder, which is then listed as superseded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from kithgraph.sources.storage import ManagedFolder, StoragePath

WHOLE_FOLDER = ""

# Fingerprints, as of the last commit, of the folders written entirely by the current run.
_made_by_this_run: dict[str, tuple[int, ...]] = {}


@contextmanager
def replacing(
    folder: StoragePath, names: Sequence[str] = (WHOLE_FOLDER,)
) -> Iterator[StoragePath]:
    """Yield a staging path for ``folder``. If the block succeeds, swap in the named subfolders one at a time."""
    recover_interrupted_commit(folder)
    staging = ManagedFolder(folder.spark, _get_staging_dir(folder).path, "write")
    try:
        yield staging.child("new")
    except BaseException:
        staging.remove()
        raise
    is_owned_by_run = not folder.exists() or _is_written_by_current_run(folder)
    to_replace = {name for name in names if folder.child(name).exists()}
    can_delete_staging = is_owned_by_run or all(
        _is_written_by_current_run(folder.child(name)) for name in to_replace
    )
    for name in names:
        current = folder.child(name)
        new = staging.child("new").child(name)
        if name in to_replace:
            current.rename_to(staging.child("old").child(name))
        if new.exists():
            new.rename_to(current)
            _made_by_this_run[current.path] = current.fingerprint()
    if is_owned_by_run:
        _made_by_this_run[folder.path] = folder.fingerprint()
    if can_delete_staging:
        staging.remove()


def recover_interrupted_commit(folder: StoragePath) -> None:
    """Complete any commit that was interrupted between moving the old data out and moving the staged data in."""
    for staging in _get_staging_dir(folder).matches("write-*"):
        new = staging.child("new")
        old = staging.child("old")
        for name in [WHOLE_FOLDER, *new.names()] if new.exists() else ():
            if old.child(name).exists() and not folder.child(name).exists():
                new.child(name).rename_to(folder.child(name))


def superseded_folders(folder: StoragePath) -> list[str]:
    """List staging folders holding earlier runs' replaced files or incomplete output. Don't call during a write."""
    recover_interrupted_commit(folder)
    return [staging.path for staging in _get_staging_dir(folder).matches("write-*")]


def _is_written_by_current_run(folder: StoragePath) -> bool:
    return (
        folder.path in _made_by_this_run
        and _made_by_this_run[folder.path] == folder.fingerprint()
    )


def _get_staging_dir(folder: StoragePath) -> StoragePath:
    parent, separator, name = folder.path.rstrip("/").rpartition("/")
    return StoragePath(folder.spark, f"{parent}{separator}_{name}.work")
