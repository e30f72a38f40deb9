"""Backfill and validate a lookup catalog's primary key pointers. Rows with the same four-part name are duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import all_null, all_of, all_present, is_true
from keyatlas.operators.frames import update_where
from keyatlas.operators.graph import resolve_chains
from keyatlas.operators.joins import join_lookup
from keyatlas.schemas import COLUMN_NAMES, MEASURES, METRICS, POINTER, TABLE_NAMES

_POINTER_TO_NAME_COLUMN = dict(zip(POINTER, COLUMN_NAMES, strict=True))
# Maps each denormalized primary key column to its source column in the key's own row.
_PROPAGATED_PK_COLUMNS = {f"{name}_pk": name for name in (*MEASURES, "load_ts")} | {
    name: name for name in METRICS
}
_PK_INFO_COLUMNS = (*POINTER, *(f"{name}_pk" for name in MEASURES), *METRICS)
_ROOT_NAME_COLUMNS = ("root_database", "root_schema", "root_table", "root_column")


def _is_primary_key() -> Column:
    return is_true(F.col("is_pk") == 1)


def _self_pointer_columns() -> list[Column]:
    return [
        F.col(name_col).alias(pointer_col)
        for pointer_col, name_col in _POINTER_TO_NAME_COLUMN.items()
    ]


def seed_pk_pointers(catalog: DataFrame) -> DataFrame:
    """Set a self-reference on each primary key whose pointer columns are all null."""
    self_pointer = {
        pointer_col: F.col(name_col)
        for pointer_col, name_col in _POINTER_TO_NAME_COLUMN.items()
    }
    return update_where(catalog, _is_primary_key() & all_null(POINTER), self_pointer)


def _fill_from_donors(
    catalog: DataFrame,
    donors: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite columns with the ``donor`` struct's fields, including nulls, on matched rows that meet ``condition``."""
    updates = {
        name: F.col("donor")[name] for name in donors.schema["donor"].dataType.names
    }
    matched = join_lookup(catalog, donors, join_keys, "left", spread_by=salt_columns)
    return update_where(matched, condition & F.isnotnull("donor"), updates).select(
        catalog.columns
    )


def propagate_pk_metrics(
    catalog: DataFrame, salt_columns: Sequence[str] = ()
) -> DataFrame:
    """Copy each primary key's measures, load time and metrics to the rows whose pointer matches it exactly."""
    pk_fields = F.struct(
        *(F.col(source).alias(name) for name, source in _PROPAGATED_PK_COLUMNS.items())
    )
    keys = (
        catalog.filter(_is_primary_key())
        .groupBy(*_self_pointer_columns())
        .agg(F.min(pk_fields).alias("donor"))
    )
    return _fill_from_donors(catalog, keys, POINTER, F.lit(True), salt_columns)


def propagate(catalog: DataFrame, has_copies: bool = True) -> DataFrame:
    """Set self-references on primary keys without a pointer, then refresh all denormalized key metadata.

    If the catalog has exact duplicate rows (``has_copies``), salting a hot key requires an extra write.
    """
    return propagate_pk_metrics(
        seed_pk_pointers(catalog), () if has_copies else COLUMN_NAMES
    )


def _fill_from_own_table(
    catalog: DataFrame, fields: Sequence[str], condition: Column
) -> DataFrame:
    """Backfill from each table's donor: a row referencing a key, preferring its primary key, then the lowest name."""
    donors = (
        catalog.filter(F.col("is_pk_pk") == 1)
        .groupBy(*TABLE_NAMES)
        .agg(
            F.min_by(
                F.struct(*fields), F.struct(~_is_primary_key(), "column_name")
            ).alias("donor")
        )
    )
    return _fill_from_donors(
        catalog, donors, TABLE_NAMES, (F.col("is_pk") == 0) & condition
    )


def fill_owner_table(catalog: DataFrame, include_column: bool = False) -> DataFrame:
    """Backfill all-null table pointers on non-key rows from their table's donor row."""
    table_pointer = POINTER[:3]
    return _fill_from_own_table(
        catalog, POINTER if include_column else table_pointer, all_null(table_pointer)
    )


def fill_owner_key(catalog: DataFrame) -> DataFrame:
    """Overwrite all key metadata from the table's donor row on non-key rows where any of it is missing."""
    return _fill_from_own_table(
        catalog, _PK_INFO_COLUMNS, ~all_present(_PK_INFO_COLUMNS)
    )


def pointer_status(catalog: DataFrame) -> DataFrame:
    """Check that each column's pointer references an existing primary key of the same name, returning a ``status``."""
    columns = catalog.select(
        *COLUMN_NAMES, *POINTER, _is_primary_key().alias("is_key")
    ).distinct()
    targets = columns.select(
        *_self_pointer_columns(), F.col("is_key").alias("names_key")
    )
    status = (
        F.when(all_null(POINTER), "none")
        .when(~all_present(POINTER), "partial")
        .when(F.isnull("names_key"), "dangling")
        .when(~F.col("names_key"), "not_key")
        .when(
            all_of(
                F.col(pointer_col) == F.col(name_col)
                for pointer_col, name_col in _POINTER_TO_NAME_COLUMN.items()
            ),
            "self",
        )
        .when(F.lower("column_name") != F.lower("column_name_pk"), "other_name")
        .otherwise("ok")
    )
    matched = join_lookup(columns, targets, POINTER, "left", spread_by=COLUMN_NAMES)
    return matched.select(*COLUMN_NAMES, status.alias("status"))


def resolve_pointer_roots(catalog: DataFrame) -> DataFrame:
    """Resolve each column's pointer chain to its root key and count the ``hops``. Cycles are flagged in ``loops``."""
    pointer = F.struct(
        *(
            F.col(pointer_col).alias(name_col)
            for pointer_col, name_col in _POINTER_TO_NAME_COLUMN.items()
        )
    )
    columns = catalog.select(
        F.struct(*COLUMN_NAMES).alias("src"),
        pointer.alias("dst"),
        _is_primary_key().alias("is_key"),
    ).distinct()
    keys = columns.filter("is_key").select(
        F.col("src").alias("dst"), F.lit(True).alias("names_key")
    )
    columns = join_lookup(columns, keys, ["dst"], "left", spread_by=["src"])
    references_other_key = is_true("names_key") & (F.col("src") != F.col("dst"))

    # Only keys are valid targets, so traverse key-to-key edges only. Each column then adds one hop to reach a key.
    chain_roots = resolve_chains(
        columns.filter(F.col("is_key") & references_other_key).select("src", "dst")
    )
    columns = join_lookup(
        columns,
        chain_roots.withColumnRenamed("node", "dst"),
        ["dst"],
        "left",
        spread_by=["src"],
    )
    has_cycle = references_other_key & is_true("loops")
    root = F.when(~references_other_key, F.col("src")).when(
        ~has_cycle, F.coalesce("end", "dst")
    )
    hops = F.when(~references_other_key, 0).when(~has_cycle, 1 + F.zeroifnull("hops"))
    return columns.select(
        "src.*",
        *(
            root[name_col].alias(root_col)
            for name_col, root_col in zip(COLUMN_NAMES, _ROOT_NAME_COLUMNS, strict=True)
        ),
        hops.cast("int").alias("hops"),
        has_cycle.alias("loops"),
    )
