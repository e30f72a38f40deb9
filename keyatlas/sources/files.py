"""Resolve typed source tables by their three-part names."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from keyatlas.functions.names import backticked
from keyatlas.session import run_concurrently

log = logging.getLogger(__name__)

_MISSING_TABLE_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
    "SCHEMA_NOT_FOUND",
)


class TableName(NamedTuple):
    database: str
    schema: str
    table: str


Resolver = Callable[[TableName], DataFrame]


def folder_resolver(
    spark: SparkSession,
    base_dir: str,
    path_template: str = "{database}/{schema}/{table}",
    file_format: str = "parquet",
) -> Resolver:
    """Return a resolver that reads each table from ``path_template``, relative to ``base_dir``."""

    def resolve(name: TableName) -> DataFrame:
        return spark.read.format(file_format).load(
            f"{base_dir}/{path_template.format(**name._asdict())}"
        )

    return resolve


def catalog_resolver(spark: SparkSession) -> Resolver:
    """Return a resolver that reads from the session's catalogs, using the database as the catalog name."""

    def resolve(name: TableName) -> DataFrame:
        return spark.table(".".join(map(backticked, name)))

    return resolve


def resolve_all(
    spark: SparkSession, names: Sequence[TableName], resolver: Resolver
) -> dict[TableName, DataFrame]:
    """Resolve tables concurrently. Resolving a table reads no rows, but blocks while its schema is fetched."""
    return dict(
        zip(
            names,
            run_concurrently(spark, (partial(resolver, name) for name in names)),
            strict=True,
        )
    )


def resolve_existing(
    spark: SparkSession, names: Sequence[TableName], resolver: Resolver
) -> dict[TableName, DataFrame]:
    """Like ``resolve_all``, but log and skip missing tables. Any other error is raised."""

    def resolve_if_exists(name: TableName) -> DataFrame | None:
        try:
            return resolver(name)
        except AnalysisException as error:
            if error.getCondition() not in _MISSING_TABLE_ERRORS:
                raise
            log.warning(
                "The listed table %s does not exist and is skipped.", ".".join(name)
            )
            return None

    return {
        name: df
        for name, df in resolve_all(spark, names, resolve_if_exists).items()
        if df is not None
    }
