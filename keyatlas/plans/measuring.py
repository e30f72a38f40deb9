"""Profiling sources for the listed tables: landed rows, SQL Server and typed tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.names import qualified_name
from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.checks import StepCounts
from keyatlas.operators.frames import iter_name_lines, union_results
from keyatlas.operators.profile import distinct_counts, profile_keys
from keyatlas.operators.registry import restrict_to_work_list, find_unmatched_tables
from keyatlas.operators.source_profile import distinct_counts_in_source
from keyatlas.operators.typed_profile import profile_tables
from keyatlas.rules import ProfileRules
from keyatlas.schemas import COLUMN_MEASURES_SCHEMA, TABLE_NAMES
from keyatlas.scratch import materialize
from keyatlas.sources.files import Resolver, TableName, resolve_existing
from keyatlas.sources.sql import JdbcSource
from keyatlas.sources.system_views import load_system_views

log = logging.getLogger(__name__)

_MAX_OPEN_TABLES = 500


class SourceTables(Protocol):
    def profile(
        self, work_list: DataFrame, rules: ProfileRules, steps: StepCounts
    ) -> DataFrame:
        """Return the four-part name and three profile measures of each key-like column in the ``work_list`` tables.

        Names are returned as spelled in the source. Tables missing from the source produce no rows.
        The number of ``tables`` found and the number of ``tables_with_counts`` are recorded in ``steps``.
        """


def _tables_with_row_counts(
    catalog: CatalogViews, work_list: DataFrame, steps: StepCounts
) -> DataFrame:
    tables = restrict_to_work_list(catalog.tables, work_list).join(
        catalog.sizes, "object_id", "left"
    )
    return steps.written(
        materialize,
        tables,
        tables=F.count("*"),
        tables_with_counts=F.count("total_rows"),
    )


@dataclass(frozen=True)
class LandedTables:
    """Tables whose ``rows`` were landed as string cells, described by a snapshot of the source ``catalog``."""

    catalog: CatalogViews
    rows: DataFrame

    def profile(
        self, work_list: DataFrame, rules: ProfileRules, steps: StepCounts
    ) -> DataFrame:
        tables = _tables_with_row_counts(self.catalog, work_list, steps)
        return profile_keys(
            tables, self.catalog, partial(distinct_counts, self.rows), rules
        )


@dataclass(frozen=True)
class SqlServerTables:
    """Tables in SQL Server ``databases``. The catalog is read from the server and counts are pushed down to it."""

    server: JdbcSource
    databases: Sequence[str]

    def profile(
        self, work_list: DataFrame, rules: ProfileRules, steps: StepCounts
    ) -> DataFrame:
        catalog = load_system_views(self.server, self.databases)
        tables = _tables_with_row_counts(catalog, work_list, steps)
        return profile_keys(
            tables, catalog, partial(distinct_counts_in_source, self.server), rules
        )


@dataclass(frozen=True)
class TypedTables:
    """Tables with their own schemas, stored in directories or a Spark catalog.

    Files have no key constraints, so ``declared`` holds the four-part name of every primary key column. A
    table without a primary key is declared with a null ``column_name``. Listed tables that are undeclared
    or do not exist are logged and skipped.
    """

    resolve: Resolver
    declared: DataFrame

    def profile(
        self, work_list: DataFrame, rules: ProfileRules, steps: StepCounts
    ) -> DataFrame:
        spark = work_list.sparkSession
        declared_tables = self.declared.select(*TABLE_NAMES).distinct()
        for names in iter_name_lines(
            find_unmatched_tables(declared_tables, work_list),
            qualified_name(TABLE_NAMES),
        ):
            log.warning(
                "These listed tables are not among the declared ones and are skipped: %s",
                names,
            )
        tables = restrict_to_work_list(declared_tables, work_list)
        batch_profiles, n_tables = [], 0
        # Planning a scan requires the table name on the driver, so fetch the names in bounded batches.
        for names in batched(
            map(TableName._make, tables.toLocalIterator()), _MAX_OPEN_TABLES
        ):
            table_dfs = resolve_existing(spark, names, self.resolve)
            if table_dfs:
                batch_profiles.append(
                    materialize(
                        profile_tables(table_dfs, self.declared, rules.key_suffixes)
                    )
                )
            n_tables += len(table_dfs)
        steps.record(tables=n_tables, tables_with_counts=n_tables)
        return union_results(spark, batch_profiles, COLUMN_MEASURES_SCHEMA)
