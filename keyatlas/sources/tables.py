"""Versioned result tables in plain directories that stay readable when a write fails.

Overwriting a directory deletes the old rows before the new ones exist. Instead, each write goes to a new
version directory and is considered committed once Spark writes its ``_SUCCESS`` marker::

    catalog/00000001-full-<label>/   superseded
    catalog/00000002-full-<label>/   current snapshot
    catalog/00000003-more-<label>/   rows appended to that snapshot

Tables support one writer at a time. A writer deletes only the versions it created; ``superseded``
lists obsolete versions from earlier runs so that the site's own retention job can clean them up.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyatlas.jvm import HadoopPath
from keyatlas.operators.frames import empty_frame, top_per_group, union_all

_FULL, _MORE, _DROPPED = "full", "more", "dropped"
_VERSION_NAME = re.compile(rf"(\d+)-({_FULL}|{_MORE}|{_DROPPED})-(\w+)")
_MAX_FOLDERS = 16


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.label}"


class StoredTable:
    """A versioned table at ``path``. If ``schema`` is set, writes conform to it and a missing table reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self._written: dict[_Version, StructType] = {}

    def exists(self) -> bool:
        return bool(self._current())

    def folders(self) -> list[str]:
        """Return the version directories that hold the table's current rows, oldest first."""
        return [self._folder(version) for version in self._current()]

    def superseded(self) -> list[str]:
        """Return the version directories made obsolete by a later write."""
        min_active_number = min(
            (version.number for version in self._in_effect()), default=0
        )
        return [
            self._folder(version)
            for version in self._listed()
            if version.number < min_active_number
        ]

    def last_label(self) -> str | None:
        """Return the label of the latest committed write. Streams use it to detect replayed batches."""
        latest = self._latest(self._listed())
        return latest.label if latest else None

    def read(self) -> DataFrame:
        return self._read(self._current())

    def replace(
        self,
        df: DataFrame,
        *,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may be derived from this table.

        The versions just replaced are retained so that in-flight reads can finish.
        """
        previous_versions = self._current()
        version = self._write(df, _FULL, label, partition_by)
        self._delete_own(keep=[*previous_versions, version])
        return self._read([version])

    def append(self, df: DataFrame, *, label: str | None = None) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the appended rows read back from storage."""
        return self._read([self._write(df, _MORE, label)])

    def compact(self, max_folders: int = _MAX_FOLDERS) -> None:
        """Compact the table into a single version once it spans at least ``max_folders`` directories."""
        if len(self._current()) >= max_folders:
            self.replace(self.read(), label=self.last_label())

    def drop(self) -> None:
        """Drop the table. Files from earlier runs are hidden by a tombstone rather than deleted."""
        prior_run_version = self._latest(
            version for version in self._listed() if version not in self._written
        )
        if prior_run_version and prior_run_version.kind != _DROPPED:
            self._save(
                self.spark.range(0).select(F.lit("")).write.format("text"),
                self._next_version(_DROPPED, None),
            )
        self._delete_own(keep=[])

    def _latest(self, versions: Iterable[_Version]) -> _Version | None:
        return next(filter(self._is_complete, sorted(versions, reverse=True)), None)

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.name}"

    def _listed(self) -> list[_Version]:
        matches = map(
            _VERSION_NAME.fullmatch, HadoopPath(self.spark, self.path).names()
        )
        return sorted(
            _Version(int(match[1]), match[2], match[3]) for match in matches if match
        )

    def _is_complete(self, version: _Version) -> bool:
        return version in self._written or HadoopPath(
            self.spark, self._folder(version)
        ).holds("_SUCCESS")

    def _in_effect(self) -> list[_Version]:
        """Return the latest committed snapshot or tombstone, followed by any later appends."""
        versions = []
        for version in filter(self._is_complete, reversed(self._listed())):
            versions.append(version)
            if version.kind != _MORE:
                break
        return versions[::-1]

    def _current(self) -> list[_Version]:
        return [version for version in self._in_effect() if version.kind != _DROPPED]

    def _read(self, versions: Sequence[_Version]) -> DataFrame:
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"There is no table in {self.path}.")
            return empty_frame(self.spark, self.schema)
        schema = self.schema or self._written.get(versions[-1])
        return self.spark.read.load(
            [self._folder(version) for version in versions], self.file_format, schema
        )

    def _next_version(self, kind: str, label: str | None) -> _Version:
        next_number = max((version.number for version in self._listed()), default=0) + 1
        version = _Version(next_number, kind, label or uuid.uuid4().hex[:12])
        if not _VERSION_NAME.fullmatch(version.name):
            raise ValueError(
                f"A label may hold only letters, digits and underscores: {label!r}"
            )
        return version

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
    ) -> _Version:
        version = self._next_version(kind, label)
        df = df.to(self.schema) if self.schema else df
        self._save(
            df.write.format(self.file_format).partitionBy(*partition_by), version
        )
        self._written[version] = df.schema
        return version

    def _save(self, writer: DataFrameWriter, version: _Version) -> None:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            self._folder(version)
        )

    def _delete_own(self, keep: Sequence[_Version]) -> None:
        for version in sorted(set(self._written) - set(keep)):
            HadoopPath(self.spark, self._folder(version)).delete()
            del self._written[version]


class IncrementalTable(StoredTable):
    """A merge-on-read table: each update writes only its own rows, regardless of table size.

    Reads apply ``combine`` to the union of all updates, each tagged with an ``update_number`` column.
    Compaction periodically replaces the updates with the merged result, so ``combine`` must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.combine = combine

    def read(self) -> DataFrame:
        versions = self._current()
        if len(versions) < 2:
            return self._read(versions)
        updates_df = union_all(
            self._read([v]).withColumn("update_number", F.lit(v.number))
            for v in versions
        )
        return self.combine(updates_df).to(self.schema)

    def update(self, df: DataFrame, *, label: str | None = None) -> None:
        """Append ``df`` and compact if needed. The rows within ``df`` must already be merged."""
        self.append(df, label=label)
        self.compact()


def keyed_table(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> IncrementalTable:
    """Return a table with one row per key, where updates are applied as upserts."""
    return IncrementalTable(
        spark,
        path,
        schema,
        lambda df: top_per_group(df, keys, [F.desc("update_number")], 1),
    )
