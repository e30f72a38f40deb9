"""Read a site's input tables from a directory using their declared schemas."""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keyatlas.functions.names import backticked
from keyatlas.operators.catalog import CatalogViews
from keyatlas.schemas import INPUT_SCHEMAS, REGISTER, REGISTER_NAMES

_MAX_BATCH_BYTES = 256 * 2**30


class Inputs:
    """Input tables, stored as one ``<name>.parquet`` file or directory per entry in ``INPUT_SCHEMAS``.

    Keyword arguments override individual tables: ``Inputs(spark, folder, lookup_register=df)``.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        if unknown_tables := set(overrides) - set(INPUT_SCHEMAS):
            raise ValueError(
                f"Unknown input tables: {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._supplied = set(overrides)
        self._frames = overrides

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._frames[name]

    @cached_property
    def catalog(self) -> CatalogViews:
        return CatalogViews(self.__getitem__)

    def register(self, payload_column: str) -> DataFrame:
        """Return the lookup register, where ``payload_column`` specifies what to ingest.

        A custom column name is resolved against the file's own schema, because with a declared schema a
        misspelled name would silently read as all nulls.
        """
        if payload_column in REGISTER.names or "lookup_register" in self._supplied:
            return self["lookup_register"]
        return self.spark.read.parquet(self.path("lookup_register")).select(
            *REGISTER_NAMES, backticked(payload_column)
        )

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        max_bytes: int = _MAX_BATCH_BYTES,
    ) -> DataFrame:
        """Read the table as a file stream, processing any backlog in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # By default Spark skips files a week older than the newest, but late-arriving files must be processed.
        reader = reader.option("maxFileAge", "36500d")
        # File streams require a directory or a glob. This glob matches only the table's file or directory.
        return reader.parquet(re.sub(r"t$", "[t]", self.path(name)))
