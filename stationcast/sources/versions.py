"""Immutable version folders with atomic commits.

Every write goes to a new folder. Once the write completes, a numbered commit file adds that folder to the live
versions, and readers use only the latest commit. A job that fails partway therefore leaves the previous state
readable, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from stationcast.errors import ConfigurationError
from stationcast.sources import files

log = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"


class Version(NamedTuple):
    """A folder of rows from one or more writes, counted by `writes`. Names sort by each version's latest write."""

    name: str
    kind: str
    tag: str | None = None
    writes: int = 1

    @property
    def number(self) -> int:
        """The commit number of this version's latest write."""
        return int(self.name.partition("-")[0])


class Commit(NamedTuple):
    """The state after `number` commits: the live versions, oldest first, and writer-supplied metadata (`notes`)."""

    number: int
    live: list[Version]
    notes: dict[str, int]


@dataclass(frozen=True)
class VersionStore:
    """The versions and commit log stored under one root folder."""

    spark: SparkSession
    root: str

    def folder(self, name: str) -> str:
        return f"{self.root}/version={name}"

    def head(self) -> Commit:
        """Return the latest commit, using binary search because listing gets slower as the commit log grows."""
        bound = 1
        while files.is_file(self.spark, self._commit_file(bound)):
            bound *= 2
        number = bisect_left(
            range(1, bound),
            True,
            key=lambda n: not files.is_file(self.spark, self._commit_file(n)),
        )
        if not number:
            if any(
                "-" in name
                for name in files.list_names(self.spark, f"{self.root}/_commits")
            ):
                raise ConfigurationError(
                    f"{self.root} was written by version 0.1. Import its tables into a new store."
                )
            return Commit(0, [], {})
        manifest = json.loads(files.read_text(self.spark, self._commit_file(number)))
        return Commit(
            number,
            [Version(*version) for version in manifest["live"]],
            manifest["notes"],
        )

    def newest(self) -> Version | None:
        return max(self.head().live, default=None)

    @contextmanager
    def write(
        self,
        kind: str = REPLACE,
        tag: str | None = None,
        notes: Mapping[str, int] | None = None,
        folds: Sequence[Version] = (),
    ) -> Iterator[str]:
        """Yield a new output folder and commit it with `notes` if the `with` block succeeds.

        For a compaction, `folds` lists the versions being replaced, and the new folder must hold only their rows.
        """
        head = self.head()
        number = max((version.number for version in folds), default=head.number + 1)
        # The random suffix prevents a retry from colliding with partial output from an interrupted attempt.
        new_version = Version(
            f"{number:010d}-{uuid.uuid4().hex[:8]}",
            kind,
            tag,
            sum(old.writes for old in folds) or 1,
        )
        yield self.folder(new_version.name)
        retained_versions = (
            []
            if kind == REPLACE
            else [version for version in head.live if version not in folds]
        )
        manifest = {
            "live": sorted([*retained_versions, new_version]),
            "notes": {**head.notes, **(notes or {})},
        }
        files.publish_text(
            self.spark, self._commit_file(head.number + 1), json.dumps(manifest)
        )
        log.info("Committed %s (%s)", self.folder(new_version.name), kind)

    def _commit_file(self, number: int) -> str:
        return f"{self.root}/_commits/{number:010d}.json"
