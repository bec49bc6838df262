"""Versioned output with atomic commits.

Each write goes to a new subfolder and is committed by creating a marker file. Readers resolve
versions through the markers, so they never see a partial write, and a failed job leaves the
previous version current. Nothing is renamed or deleted, which also makes this safe on object
stores. Only one writer per folder is supported at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lexishard.sources import filesystem

# Group markers into subfolders so a lookup does not list every marker of a long-running stream.
MARKERS_PER_GROUP = 500


class VersionedOutput:
    """Manages the numbered versions of an output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._markers = f"{folder}/_published"

    def published(self) -> dict[int, str]:
        """Return a mapping of committed versions to their folders, in ascending version order."""
        return {
            n: folder
            for group in self._groups()
            for n, folder in self._in(group).items()
        }

    def find(self, version: int) -> str | None:
        """Return the folder of a version, or None if it has not been committed."""
        return self._in(version // MARKERS_PER_GROUP).get(version)

    def latest(self, as_of: float = float("inf")) -> tuple[int, str | None]:
        """Return the latest committed (version, folder) up to ``as_of``, or (-1, None) if none."""
        for group in reversed(self._groups()):
            if candidates := [
                item for item in self._in(group).items() if item[0] <= as_of
            ]:
                return candidates[-1]
        return -1, None

    def current(self) -> str:
        """Return the folder of the latest committed version, raising if there is none."""
        _, folder = self.latest()
        if folder is None:
            raise FileNotFoundError(f"nothing has been published in {self._folder}")
        return folder

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without an error."""
        if version is None:
            version = self.latest()[0] + 1
        elif self.find(version):
            raise FileExistsError(
                f"version {version} of {self._folder} is already published"
            )
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self._folder}/{name}"
        filesystem.create_file(
            self._spark, f"{self._markers}/{version // MARKERS_PER_GROUP}/{name}"
        )

    def _groups(self) -> list[int]:
        return sorted(map(int, filesystem.list_names(self._spark, self._markers)))

    def _in(self, group: int) -> dict[int, str]:
        names = filesystem.list_names(self._spark, f"{self._markers}/{group}")
        return {int(name.partition("-")[0]): f"{self._folder}/{name}" for name in names}
