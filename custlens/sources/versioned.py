"""A keyed Parquet table that incremental and streaming jobs can update safely.

Plain Parquet has no merge, and overwriting a table in place loses data if the job fails midway.
Each version is therefore written to its own numbered folder, and is committed only once Spark has
marked that folder complete. Most versions are deltas with only the changed rows, so write cost
scales with the size of the change. A periodic full snapshot supersedes all earlier versions.

Version folders are sharded by the leading digits of the version number, and each label has its own
small index, so looking up the current state or a label never lists the full history.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.sources.filesystem import (
    join_path,
    create_marker,
    is_complete,
    list_names,
)
from custlens.sources.outputs import write_table

_FOLDER_NAME = re.compile(r"(\d{10})-(full|changes)-?(.*)")
_LABEL = re.compile(r"\w[\w.-]*")


class Version(NamedTuple):
    """A table version: its number, whether it is a full snapshot, and an optional label."""

    number: int
    is_full: bool
    label: str = ""

    @property
    def folder_name(self) -> str:
        kind = "full" if self.is_full else "changes"
        return "-".join(filter(None, [f"{self.number:010}", kind, self.label]))

    @property
    def shelf(self) -> str:
        """The relative path of this version's shard directory, which holds up to 100 versions."""
        return f"{self.folder_name[:5]}/{self.folder_name[5:8]}"

    @classmethod
    def named(cls, folder_names: Sequence[str]) -> list[Version]:
        """Parse versions from folder names, skipping names that do not match."""
        matches = map(_FOLDER_NAME.fullmatch, folder_names)
        return [cls(int(m[1]), m[2] == "full", m[3]) for m in matches if m]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, unique on ``keys``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_every: int = 16

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return sorted(filter(self._is_complete, self._newest_first(self.path)))

    def includes(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        candidates = Version.named(list_names(self.spark, self._label_index(label)))
        return any(map(self._is_complete, candidates))

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        active_versions = self._current(before=None)
        return active_versions[0].number + 1 if active_versions else 0

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the latest state, or the state before version ``before``; ``None`` if there is none.

        ``only`` filters the table to the keys in that DataFrame before rows are deduplicated.
        """
        if not (active_versions := self._current(before)):
            return None
        reader = self.spark.read.schema(
            self.spark.read.parquet(self._folder(active_versions[0])).schema
        )
        version_dfs = [
            reader.parquet(self._folder(version)).withColumn(
                "_version", F.lit(version.number)
            )
            for version in active_versions
        ]
        rows = reduce(DataFrame.unionByName, version_dfs)
        if only is not None:
            rows = rows.join(only, list(self.keys), "left_semi").select(*rows.columns)
        return self._latest(rows) if len(version_dfs) > 1 else rows.drop("_version")

    def require(self) -> DataFrame:
        """Read the latest state, raising ``FileNotFoundError`` if no version is committed."""
        if (rows := self.read()) is None:
            raise FileNotFoundError(
                f"No complete update has been written to {self.path}"
            )
        return rows

    def replace(self, rows: DataFrame, version_number: int, label: str = "") -> None:
        """Replace the table's contents by writing ``rows`` as a full snapshot."""
        self._write(rows, Version(version_number, True, label))

    def upsert(self, changes: DataFrame, version_number: int, label: str = "") -> None:
        """Upsert rows by key as a new version. Replaying the latest version is idempotent."""
        n_active = len(self._current(before=version_number))
        if n_active >= self.compact_every:
            existing = self.read(before=version_number).withColumn("_version", F.lit(0))
            changes = self._latest(
                existing.unionByName(changes.withColumn("_version", F.lit(1)))
            )
        self._write(
            changes,
            Version(version_number, not 0 < n_active < self.compact_every, label),
        )

    def _write(self, rows: DataFrame, version: Version) -> None:
        if version.number < self.next_number() - 1:
            raise ValueError(
                f"{self.path} already has updates after number {version.number}"
            )
        if self._is_complete(version):
            # A replayed micro-batch must still be evaluated so that the stream commits its state.
            rows.write.format("noop").mode("append").save()
            return
        if version.label:
            create_marker(
                self.spark,
                join_path(self._label_index(version.label), version.folder_name),
            )
        write_table(rows, join_path(self.path, version.shelf), version.folder_name)

    def _latest(self, rows: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            rows.withColumn("_age", row_num).filter("_age = 1").drop("_age", "_version")
        )

    def _current(self, before: int | None) -> list[Version]:
        """Return the committed versions from the newest back to the most recent full snapshot."""
        active_versions = []
        for version in self._newest_first(self.path):
            if (before is None or version.number < before) and self._is_complete(
                version
            ):
                active_versions.append(version)
                if version.is_full:
                    break
        return active_versions

    def _newest_first(self, folder: str) -> Iterator[Version]:
        """Yield all versions, committed or not, newest first. Shards are listed lazily."""
        names = list_names(self.spark, folder)[::-1]
        yield from Version.named(names)
        for shard in filter(str.isdigit, names):
            yield from self._newest_first(join_path(folder, shard))

    def _label_index(self, label: str) -> str:
        if not _LABEL.fullmatch(label):
            raise ValueError(f"An update cannot be called {label!r}")
        return join_path(self.path, "_labels", label)

    def _is_complete(self, version: Version) -> bool:
        return is_complete(self.spark, self._folder(version))

    def _folder(self, version: Version) -> str:
        return join_path(self.path, version.shelf, version.folder_name)
