"""Atomic writes for non-transactional file formats.

Each write goes to a new subdirectory and is committed by creating an empty marker file with the
same name. Readers therefore never see a partial write, and a job can read the same table that it
overwrites. Only one writer per table is supported at a time.

``expirable`` lists the subdirectories that can be deleted once in-flight reads finish. ``expire``
deletes only those written by this process; the rest are left to the storage's retention tools.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from searchtide.sources.filesystem import StoragePath

log = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = re.compile(r"(\d{10})_(full|added)_[0-9a-f]{12}(_.+)?")

# Names of the version directories created by this process. Each includes a random component.
_written: set[str] = set()


class Version(NamedTuple):
    """A committed write: a snapshot of the whole table if ``full``, otherwise a delta."""

    number: int
    full: bool
    path: str
    note: str


class VersionedFolder:
    """Manages the committed versions of a table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._root = StoragePath(spark, path)
        self._markers = self._root / "_commits"

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        committed = []
        for name in self._markers.names():
            number, kind, _, *note = name.split("_", 3)
            committed.append(
                Version(
                    int(number), kind == "full", f"{self.path}/{name}", "".join(note)
                )
            )
        return sorted(committed)

    def live(self) -> list[Version]:
        """Return the versions that make up the table: the latest snapshot and subsequent deltas."""
        versions = self.versions()
        start = max(
            (index for index, version in enumerate(versions) if version.full), default=0
        )
        return versions[start:]

    def expirable(self, num_snapshots: int = 1) -> list[str]:
        """List the directories older than the last ``num_snapshots`` snapshots, plus failed writes.

        An uncommitted directory is treated as failed once a later write commits. Until then it may
        be a write in progress. Entries that do not match the version name pattern are never listed.
        """
        if num_snapshots < 1:
            raise ValueError("the current version must be kept")
        names = self._root.names()
        versions = self.versions()
        snapshot_indices = [
            index for index, version in enumerate(versions) if version.full
        ]
        retained_paths = {
            version.path
            for version in versions[
                (
                    snapshot_indices[-num_snapshots]
                    if len(snapshot_indices) >= num_snapshots
                    else 0
                ) :
            ]
        }
        latest_commit_key = versions[-1][:2] if versions else (-1, True)
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
        candidate_paths = (
            f"{self.path}/{m[0]}"
            for m in matches
            if (int(m[1]), m[2] == "full") <= latest_commit_key
        )
        return [path for path in candidate_paths if path not in retained_paths]

    def expire(self, num_snapshots: int = 1) -> list[str]:
        """Delete the ``expirable`` directories written by this process and return the rest."""
        expirable_paths = self.expirable(num_snapshots)
        log.info(
            "%s: %d folder(s) may expire: %s",
            self.path,
            len(expirable_paths),
            expirable_paths,
        )
        for name in _written & {path.rpartition("/")[2] for path in expirable_paths}:
            (self._markers / name).remove()
            (self._root / name).remove()
        return self.expirable(num_snapshots)

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return versions[-1].path

    @contextmanager
    def new_version(
        self, full: bool = True, number: int | None = None, note: str = ""
    ) -> Iterator[str]:
        """Yield a new version path, suffixed with ``note``, and commit it unless the block raises."""
        if number is None:
            number = max((version.number + 1 for version in self.versions()), default=0)
        name_parts = [
            f"{number:010d}",
            "full" if full else "added",
            uuid.uuid4().hex[:12],
            note,
        ]
        name = "_".join(filter(None, name_parts))
        _written.add(name)
        yield f"{self.path}/{name}"
        (self._markers / name).write_text("")
