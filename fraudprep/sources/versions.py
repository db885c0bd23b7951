"""Atomic versioned writes: an interrupted job leaves the old or the new result, never a mix.

Each write goes to a new numbered directory and is committed by an empty marker file beside it::

    features/v00000001/   features/v00000001.done
    features/v00000002/   features/v00000002.done    <- visible to readers
    features/v00000003/                              <- in progress or abandoned

This lets a job overwrite the table it is reading, and avoids directory renames, which are not
atomic on object stores. Nothing is ever deleted. Concurrent writers to one root are not supported.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from fraudprep.errors import IncompleteOutputError
from fraudprep.sources.folders import create_marker, list_names

log = logging.getLogger(__name__)

# Name of a stream's checkpoint directory, located alongside its output tables.
PROGRESS = "progress"

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<folder>v(?P<number>\d+)(?:-batch(?P<batch>\d+))?)(?:\.done)?"
)


class Version(NamedTuple):
    """A single write: an incremental batch if it has a ``batch_id``, otherwise a full snapshot."""

    number: int
    path: str
    batch_id: int | None
    is_done: bool


@dataclass(frozen=True)
class VersionedFolder:
    """The numbered versions of one output, stored under ``root``."""

    spark: SparkSession
    root: str

    def versions(self) -> list[Version]:
        """Return all versions, committed or not, oldest first."""
        names = set(list_names(self.spark, self.root))
        return sorted(
            {
                Version(
                    number=int(match["number"]),
                    path=f"{self.root}/{match['folder']}",
                    batch_id=int(match["batch"]) if match["batch"] else None,
                    is_done=f"{match['folder']}.done" in names,
                )
                for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
                if match
            }
        )

    def live(self) -> list[Version]:
        """Return the latest committed snapshot, if any, and the committed batches after it."""
        committed = [version for version in self.versions() if version.is_done]
        snapshot_indices = [
            index for index, version in enumerate(committed) if version.batch_id is None
        ]
        return committed[max(snapshot_indices, default=0) :]

    def superseded(self) -> list[str]:
        """Return the paths no new reader or active writer needs, for a retention job to delete."""
        live = self.live()
        latest_number = live[-1].number if live else 0
        return [
            version.path
            for version in self.versions()
            if version.number < latest_number and version not in live
        ]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        live = self.live()
        if not live:
            raise IncompleteOutputError(f"{self.root} holds no finished result")
        return live[-1].path

    def require_finished(self) -> None:
        """Raise unless the latest write was committed. Use when an older version would be stale."""
        if self.current() != self.versions()[-1].path:
            raise IncompleteOutputError(f"the last write to {self.root} did not finish")

    @contextmanager
    def new_version(self, batch_id: int | None = None) -> Iterator[str]:
        """Yield a path to write to, and commit it if the block exits without an error."""
        number = 1 + max((version.number for version in self.versions()), default=0)
        path = f"{self.root}/v{number:08d}" + (
            "" if batch_id is None else f"-batch{batch_id}"
        )
        yield path
        create_marker(self.spark, f"{path}.done")
        log.info("saved %s", path)


def list_superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """Recursively list the superseded version paths of all outputs under ``root``."""
    if (versioned_folder := VersionedFolder(spark, root)).versions():
        return versioned_folder.superseded()
    subdirs = (
        name for name in list_names(spark, root, only_folders=True) if name != PROGRESS
    )
    return [
        path
        for name in subdirs
        for path in list_superseded_versions(spark, f"{root}/{name}")
    ]
