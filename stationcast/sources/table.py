"""Parquet tables with atomic replace, append and upsert."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from stationcast.config import OpenTimeRange, as_utc
from stationcast.functions.times import utc_date
from stationcast.operators.scaling import flag_bloom_matches
from stationcast.sources import files
from stationcast.sources.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_small_df,
)
from stationcast.sources.versions import (
    APPEND,
    REPLACE,
    UPSERT,
    Commit,
    Version,
    VersionStore,
)

# Number of same-tier appends or upserts compacted together. A million writes leave under 50 live versions per kind.
FOLD_SIZE = 8


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as immutable versions under `root`.

    Every write returns the stored rows and can attach integer metadata (`notes`) to its commit. Rows are sorted by
    `key` within each file. If `day_of` names a timestamp column, files are partitioned by its UTC date.
    `base` is the path to read-only Parquet data that provides the table's initial contents.
    If `tag` matches the latest write of the same kind, the write is skipped, making micro-batch replays idempotent.
    """

    spark: SparkSession
    root: str
    schema: Schema
    key: Sequence[str] = ()
    day_of: str | None = None
    base: str | None = None
    tag: str | None = None

    @property
    def versions(self) -> VersionStore:
        return VersionStore(self.spark, self.root)

    def head(self) -> Commit:
        return self.versions.head()

    def tagged(self, tag: str | None) -> VersionedTable:
        return dataclasses.replace(self, tag=tag)

    def replace(self, rows: DataFrame, **notes: int) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from its current contents."""
        return self._write(rows, REPLACE, notes)

    def append(self, rows: DataFrame, **notes: int) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        return self._write(rows, APPEND, notes)

    def upsert(self, rows: DataFrame, **notes: int) -> DataFrame:
        """Insert or update rows by key. `rows` must contain at most one row per key."""
        return self._write(rows, UPSERT, notes)

    def read(self, spans: Sequence[OpenTimeRange] | None = None) -> DataFrame:
        """Return a snapshot that is isolated from later writes, optionally filtered to `spans` of `day_of`.

        This is a plain scan unless there were upserts since the last `replace` or `compact`.
        """
        live = self.head().live
        return self._merge(
            live, spans, None if live and live[0].kind == REPLACE else self.base
        )

    def written_since(self, commit: int | None) -> DataFrame | None:
        """Return a superset of the rows written after `commit`, or None if it is None or predates a replace."""
        newer = [
            version for version in self.head().live if version.number > (commit or 0)
        ]
        if commit is None or any(version.kind == REPLACE for version in newer):
            return None
        return self._scan(self._folders(newer)).select(*self.schema)

    def compact(self) -> None:
        """Compact all live versions into one."""
        if len(live := self.head().live) > 1:
            self._store(self.read(), REPLACE, folds=live)

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer use and a retention policy may expire."""
        live = [version.name for version in self.head().live]
        names = (
            name.partition("version=")[2]
            for name in files.list_names(self.spark, self.root)
        )
        return [
            self.versions.folder(name)
            for name in names
            if name and name not in live and live and name[:10] <= live[-1]
        ]

    def _write(self, rows: DataFrame, kind: str, notes: Mapping[str, int]) -> DataFrame:
        same_kind = [version for version in self.head().live if version.kind == kind]
        if self.tag and same_kind and same_kind[-1].tag == self.tag:
            return self._scan(self._folders(same_kind[-1:])).select(*self.schema)
        # Tiered compaction: a row is rewritten once per power of `FOLD_SIZE` in the number of subsequent writes.
        while (
            len(same_kind) >= FOLD_SIZE
            and same_kind[-FOLD_SIZE].writes == same_kind[-1].writes
        ):
            self._store(
                self._merge(same_kind[-FOLD_SIZE:]), kind, folds=same_kind[-FOLD_SIZE:]
            )
            same_kind = [
                version for version in self.head().live if version.kind == kind
            ]
        return self._scan([self._store(rows, kind, tag=self.tag, notes=notes)]).select(
            *self.schema
        )

    def _store(self, rows: DataFrame, kind: str, **commit_options: object) -> str:
        rows = conform_to_schema(rows, self.schema)
        partition_cols = ["day"] if self.day_of else []
        if self.day_of:
            # Rebalancing coalesces a small day partition into one file and splits a large one across tasks.
            rows = rows.withColumn("day", utc_date(self.day_of)).hint(
                "rebalance", "day"
            )
        if partition_cols or self.key:
            rows = rows.sortWithinPartitions(*partition_cols, *self.key)
        with self.versions.write(kind, **commit_options) as folder:
            rows.write.partitionBy(*partition_cols).parquet(folder)
        return folder

    def _merge(
        self,
        versions: Sequence[Version],
        spans: Sequence[OpenTimeRange] | None = None,
        base: str | None = None,
    ) -> DataFrame:
        dfs = (
            [self.spark.read.schema(to_ddl(self.schema)).parquet(base)] if base else []
        )
        if non_upsert_folders := self._folders(
            [version for version in versions if version.kind != UPSERT], spans
        ):
            dfs.append(self._scan(non_upsert_folders).select(*self.schema))
        upserts = [version for version in versions if version.kind == UPSERT]
        if upsert_folders := self._folders(upserts, spans):
            updates_df = self._during(self._scan(upsert_folders), spans)
            dfs = [self._unrevised(df, updates_df) for df in dfs]
            dfs.append(
                (self._newest(updates_df) if len(upserts) > 1 else updates_df).select(
                    *self.schema
                )
            )
        return self._during(
            reduce(DataFrame.unionByName, dfs or [self._scan([])]), spans
        ).select(*self.schema)

    def _unrevised(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Anti-join `rows` with `updates_df` on the key. Day-partitioned tables shuffle only Bloom filter matches."""
        if not self.day_of:
            return rows.join(updates_df, list(self.key), "left_anti")
        flagged_df = flag_bloom_matches(rows, updates_df, self.key)
        # Use a left join: Spark would push an anti join below the filter and shuffle every row.
        keys_df = updates_df.select(*self.key, lit(True).alias("revised"))
        false_positives_df = (
            flagged_df.filter("probable")
            .join(keys_df, list(self.key), "left")
            .filter("revised IS NULL")
            .drop("revised")
        )
        return (
            flagged_df.filter("probable IS NOT TRUE")
            .unionByName(false_positives_df)
            .drop("probable")
        )

    def _folders(
        self, versions: Sequence[Version], spans: Sequence[OpenTimeRange] | None = None
    ) -> list[str]:
        """Return the version folders, pruned to the day partitions in `spans` if given to avoid listing other files."""
        folders = [self.versions.folder(version.name) for version in versions]
        if spans is None:
            return folders
        partitions = (
            (folder, name)
            for folder in folders
            for name in files.list_names(self.spark, folder)
        )
        return [
            f"{folder}/{name}"
            for folder, name in partitions
            if any(_may_overlap(name, span) for span in spans)
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        read_schema = (
            self.schema
            | {"version": "string"}
            | ({"day": "date"} if self.day_of else {})
        )
        if not folders:
            return create_small_df(self.spark, [], read_schema)
        return (
            self.spark.read.schema(to_ddl(read_schema))
            .option("basePath", self.root)
            .parquet(*folders)
        )

    def _during(
        self, rows: DataFrame, spans: Sequence[OpenTimeRange] | None
    ) -> DataFrame:
        def build_predicate(span: OpenTimeRange) -> str:
            bounds = (
                f"{self.day_of} {op} TIMESTAMP'{as_utc(ts)}'"
                for op, ts in zip((">=", "<"), span)
                if ts
            )
            return " AND ".join(bounds) or "true"

        return (
            rows
            if spans is None
            else rows.filter(" OR ".join(map(build_predicate, spans)) or "false")
        )

    def _newest(self, updates_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("version"))
        )
        return updates_df.withColumn("age", version_rank).filter("age = 1")


def _may_overlap(folder: str, span: OpenTimeRange) -> bool:
    """Check whether a day partition may overlap `span`. Non-four-digit years match any open-ended span."""
    day, (start, end) = folder.partition("day=")[2], span
    if len(day) != len("2026-03-01"):
        return bool(day) and None in span
    after_start = start is None or day >= as_utc(start).date().isoformat()
    return after_start and (
        end is None or day <= as_utc(end - timedelta.resolution).date().isoformat()
    )
