"""Publish results at stable paths that any Parquet, JSON or text reader can open without this library."""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyatlas.jvm import HadoopPath
from keyatlas.operators.frames import empty_frame
from keyatlas.session import run_concurrently

_EXTENSIONS = {"parquet": "parquet", "json": "json", "text": "txt"}


class PublishedTable:
    """A result table stored as ``data-00000.parquet``, ``data-00001.parquet``, ... under ``path``.

    New data is fully written to a hidden staging directory first, so a failed job leaves the previous result
    intact. Each published file is then overwritten with a single rename. File names are never removed: files that
    a smaller result no longer needs are replaced with empty ones, and unrelated files are left untouched.

    As with any Spark job commit, a reader that lists files during the renames may see a mix of old and new data.
    This is acceptable for results that a rerun recomputes. Use ``StoredTable`` for state that needs atomic updates.
    """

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
        self._extension = _EXTENSIONS[file_format]

    def exists(self) -> bool:
        return bool(self._files())

    def read(self) -> DataFrame:
        """Read the table. If ``schema`` is set, a missing table reads as empty."""
        if self.schema and not self.exists():
            return empty_frame(self.spark, self.schema)
        return self._read(self.schema)

    def replace(self, df: DataFrame, *, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may be derived from this table."""
        df = df.to(self.schema) if self.schema else df
        staging_dir = f"{self.path}/_incoming-{uuid.uuid4().hex}"
        try:
            df.write.save(
                f"{staging_dir}/rows", self.file_format, partitionBy=list(partition_by)
            )
            staged_files = self._numbered(f"{staging_dir}/rows")
            if stale_names := self._files() - staged_files.keys():
                df.drop(*partition_by).limit(0).write.save(
                    f"{staging_dir}/none", self.file_format
                )
                (empty_file,) = self._numbered(f"{staging_dir}/none").values()
                staged_files |= {
                    name: empty_file.copy_to(f"{staging_dir}/spare/{name}")
                    for name in stale_names
                }
            run_concurrently(
                self.spark,
                (
                    partial(file.move_to, f"{self.path}/{name}")
                    for name, file in staged_files.items()
                ),
            )
        finally:
            HadoopPath(self.spark, staging_dir).delete()
        return self._read(df.schema)

    def _read(self, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(
            self.path,
            self.file_format,
            schema,
            pathGlobFilter=f"data-*.{self._extension}",
        )

    def _files(self) -> set[str]:
        data_file_pattern = re.compile(
            rf"([^/_.][^/]*=[^/]*/)*data-\d{{5,}}\.{self._extension}"
        )
        return set(
            filter(
                data_file_pattern.fullmatch, HadoopPath(self.spark, self.path).files()
            )
        )

    def _numbered(self, directory: str) -> dict[str, HadoopPath]:
        """Map published file names to the Spark part files in ``directory``, preserving their order."""
        files_by_partition = defaultdict(list)
        for file in map(
            PurePosixPath, sorted(HadoopPath(self.spark, directory).files())
        ):
            if file.name.startswith("part-"):
                files_by_partition[file.parent].append(
                    HadoopPath(self.spark, f"{directory}/{file}")
                )
        return {
            str(partition / f"data-{index:05d}.{self._extension}"): file
            for partition, files in files_by_partition.items()
            for index, file in enumerate(files)
        }
