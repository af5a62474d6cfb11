"""Versioned outputs that expose only committed versions to readers.

A writer populates a new directory, then commits it by adding a numbered record under ``_commits``.
Directories without a commit record come from interrupted jobs and are ignored. Nothing is overwritten
or deleted, so concurrent reads are always safe. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from linkscope.storage import files


@dataclass(frozen=True)
class Versions:
    """The commit log of the versioned output at ``path``."""

    spark: SparkSession
    path: str

    def count(self) -> int:
        """Count committed versions. Numbers are contiguous, so exponential search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def committed(self) -> list[str]:
        """Return the directories of all committed versions, oldest first."""
        return [self._folder(version) for version in range(1, self.count() + 1)]

    def newest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return self._folder(version) if (version := self.count()) else None

    def newest_facts(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        return self._record(version) if (version := self.count()) else {}

    def new_folder(self) -> str:
        """Return a path for the next version. The random suffix avoids collisions with uncommitted writes."""
        return f"{self.path}/v{self.count() + 1:08d}-{uuid4().hex[:8]}"

    def commit(self, folder: str, **metadata: Any) -> None:
        """Commit ``folder`` with the given metadata, making it visible to readers."""
        record = {"folder": folder.rpartition("/")[2], **metadata}
        files.write_text(
            self.spark,
            self._record_path(parse_version_number(folder)),
            json.dumps(record),
        )

    def facts(self, folder: str) -> dict[str, Any]:
        """Return the commit metadata for ``folder``."""
        return self._record(parse_version_number(folder))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self._record(version)['folder']}"

    def _record(self, version: int) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._record_path(version)))

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"


def parse_version_number(folder: str) -> int:
    """Parse the version number from a version directory's path."""
    return int(folder.rpartition("/v")[2].partition("-")[0])
