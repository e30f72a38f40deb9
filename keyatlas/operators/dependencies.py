"""Discovery of candidate keys and functional dependencies from a table's data.

Each search first prunes provably invalid candidates, then verifies the rest on all rows.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import (
    digest_to_longs,
    digests_differ,
    hash_fraction,
    row_digest,
)
from keyatlas.functions.names import is_key_name
from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import (
    cell,
    column_stats,
    join_table_metadata,
    short_cell,
)
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize, materialize_step
from keyatlas.tasks import small_tasks

_PAIR_KEY = [*COLUMN_ID, "dependent_column_id"]
_SAMPLE_GROWTH_FACTOR = 8
_MAX_SAMPLE_FRACTION = 0.5
_SET_KEY = ["object_id", "set_id"]
_PARENT_KEY = ["object_id", "parent"]
# Finding duplicates on a parent column set costs about as much as testing this many sets on all rows.
_SETS_PER_PARENT = 3
# With N possible value combinations per row, about one row in N collides with another.
_PARENT_CAPACITY_PER_ROW = 4


def _sample_rates(stats: DataFrame, density: int) -> DataFrame:
    """Return the per-table ``rate`` that samples about ``density * sqrt(n_rows)`` rows to search for violations.

    Two rows that violate a constraint disprove it for the whole table, and by the birthday bound a sample this size
    rejects most invalid candidates. Sampling is only an optimization: candidates that pass are then tested on
    every row. Tables too small to benefit are omitted.
    """
    return (
        stats.groupBy("object_id")
        .agg((density / F.sqrt(F.max("n_rows"))).alias("rate"))
        .filter(F.col("rate") <= _MAX_SAMPLE_FRACTION)
    )


def _is_sampled() -> Column:
    return hash_fraction("row_id") < F.col("rate")


def _progressive_samples(rows: DataFrame, stats: DataFrame) -> Iterator[DataFrame]:
    """Yield increasingly large samples, so even rare violations can be found without testing all of a large table."""
    max_rows = stats.agg(F.zeroifnull(F.max("n_rows"))).first()[0]
    density = _SAMPLE_GROWTH_FACTOR
    while density <= _MAX_SAMPLE_FRACTION * max_rows**0.5:
        rows_with_rate = join_lookup(
            rows, _sample_rates(stats, density), ["object_id"], spread_by=["row_id"]
        )
        yield rows_with_rate.filter(_is_sampled()).drop("rate")
        density *= _SAMPLE_GROWTH_FACTOR


def _hash_column_set(seed: int, ids_col: str, size: int) -> Column:
    """Hash a column set's table and column IDs together with the row's values in those columns."""
    return F.xxhash64(
        F.lit(seed),
        "object_id",
        ids_col,
        *(cell(F.col(ids_col)[i]) for i in range(size))
    )


def _non_unique_sets(set_rows: DataFrame, size: int) -> DataFrame:
    """Return the IDs of column sets with duplicate values. Values are shuffled only as 128-bit hashes."""
    groups = set_rows.groupBy(
        "object_id",
        "set_id",
        *(_hash_column_set(seed, "column_ids", size) for seed in range(2))
    )
    return groups.count().filter(F.col("count") > 1).select(_SET_KEY).distinct()


def _unique_sets(sets: DataFrame, size: int, rows: DataFrame) -> DataFrame:
    """Filter ``sets``, each of ``size`` columns, to those with no duplicate values in ``rows``."""
    set_rows = join_lookup(
        rows, sets.select(*_SET_KEY, "column_ids"), ["object_id"], spread_by=["row_id"]
    )
    return sets.join(_non_unique_sets(set_rows, size), _SET_KEY, "anti")


def _unique_by_parent(sets: DataFrame, size: int, rows: DataFrame) -> DataFrame:
    """Like ``_unique_sets``, but test only rows that collide on a set's ``parent``, as no others can be duplicates."""
    hashed = join_lookup(
        rows, sets.select(_PARENT_KEY).distinct(), ["object_id"], spread_by=["row_id"]
    ).select("row_id", "parent", _hash_column_set(0, "parent", size - 1).alias("hash"))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    collisions = join_lookup(
        hashed, duplicate_hashes, ["hash"], "semi", spread_by=["row_id"]
    )
    parents = collisions.groupBy("row_id").agg(
        F.collect_list("parent").alias("parents")
    )
    colliding_rows = materialize(rows.join(parents, "row_id")).withColumn(
        "parent", F.explode("parents")
    )
    set_rows = join_lookup(
        colliding_rows,
        sets.select(*_PARENT_KEY, "set_id", "column_ids"),
        _PARENT_KEY,
        spread_by=["row_id"],
    )
    return sets.join(_non_unique_sets(set_rows, size), _SET_KEY, "anti")


def _extend_sets(non_keys: DataFrame, size: int, columns: DataFrame) -> DataFrame:
    """Generate the sets of ``size`` columns whose subsets of ``size - 1`` columns are all in ``non_keys``.

    A set's ``parent`` is the set without its lowest-cardinality (``weakest``) column, or null if that leaves too few
    possible value combinations to keep collisions rare.
    """
    extensions = columns.select("object_id", "weakest.column_id", "capacity", "weakest")
    extensions = extensions.toDF("object_id", "added", "factor", "offered")
    is_selective = F.col("capacity") / F.col(
        "weakest.n_distinct"
    ) >= _PARENT_CAPACITY_PER_ROW * F.col("n_rows")
    extended = (
        join_lookup(non_keys, extensions, ["object_id"], spread_by=["column_ids"])
        .filter(F.col("added") > F.array_max("column_ids"))
        .select(
            "object_id",
            F.array_append("column_ids", F.col("added")).alias("column_ids"),
            "n_rows",
            (F.col("capacity") * F.col("factor")).alias("capacity"),
            F.least("weakest", "offered").alias("weakest"),
        )
        .withColumn(
            "parent",
            F.when(
                is_selective, F.array_remove("column_ids", F.col("weakest.column_id"))
            ),
        )
    )
    subsets = non_keys.select("object_id", F.col("column_ids").alias("subset"))
    for omitted_index in range(size - 1) if size > 2 else ():
        extended = extended.withColumn(
            "subset", F.array_remove("column_ids", F.col("column_ids")[omitted_index])
        )
        extended = extended.join(subsets, ["object_id", "subset"], "semi").drop(
            "subset"
        )
    return extended.withColumn("set_id", F.xxhash64("column_ids"))


def _verify_uniqueness(
    sets: DataFrame, size: int, samples: list[DataFrame]
) -> DataFrame:
    """Return the unique column sets, testing by parent where enough sets share one and on ``samples`` otherwise.

    The last element of ``samples`` must contain all rows.
    """
    verified = []
    parents = (
        sets.dropna(subset="parent")
        .groupBy(_PARENT_KEY)
        .count()
        .filter(F.col("count") > _SETS_PER_PARENT)
    )
    if size > 2 and not parents.isEmpty():
        siblings = materialize(sets.join(parents, _PARENT_KEY, "semi"))
        verified.append(
            materialize_step(
                _unique_by_parent, siblings, size, samples[-1], spent=[siblings]
            )
        )
        sets = materialize(sets.join(parents, _PARENT_KEY, "anti"))
    for sample in samples:
        sets = materialize_step(_unique_sets, sets, size, sample, spent=[sets])
    return union_all([*verified, sets])


def _deduplicate_rows(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Deduplicate rows by content digest for the tables in ``columns``, and shorten their cell values."""
    per_table = columns.groupBy("object_id").agg(
        F.collect_list("column_id").alias("wanted")
    )
    short_cells = F.transform(F.sequence(F.lit(1), F.array_max("wanted")), short_cell)
    joined = join_table_metadata(
        rows, per_table, F.col("wanted"), digest=row_digest("cells")
    )
    by_content = joined.groupBy("object_id", "digest", short_cells.alias("cells"))
    return by_content.agg(F.min("row_id").alias("row_id")).drop("digest")


def candidate_keys(
    catalog: CatalogViews, rows: DataFrame, max_columns: int
) -> DataFrame:
    """Find the minimal unique, non-null sets of up to ``max_columns`` columns in tables without a primary key.

    Sets grow one column at a time, for all tables at once. A set is tested only if it contains no smaller key
    and its ``capacity``, the product of its columns' distinct counts, is at least the row count.
    """
    keyless = catalog.tables.join(catalog.primary_key_constraints, "object_id", "anti")
    keyless_columns = materialize(
        catalog.read("cat_columns")
        .join(keyless, "object_id", "semi")
        .select(*COLUMN_ID)
    )
    rows = materialize(_deduplicate_rows(rows, keyless_columns))
    columns = materialize(
        column_stats(rows, keyless_columns)
        .filter((F.col("n_null") == 0) & (F.col("n_distinct") > 1))
        .select(
            "object_id",
            F.array("column_id").alias("column_ids"),
            "n_rows",
            F.col("n_distinct").cast("double").alias("capacity"),
            F.struct("n_distinct", "column_id").alias("weakest"),
        )
    )
    can_be_unique = F.col("capacity") >= F.col("n_rows")
    keys = [columns.filter(can_be_unique)]
    non_keys = non_unique_columns = columns.filter(~can_be_unique)
    first_sample, *remaining_samples = [
        *_progressive_samples(rows, non_unique_columns),
        rows,
    ]
    for size in range(2, max_columns + 1):
        sets = materialize(_extend_sets(non_keys, size, non_unique_columns))
        if sets.isEmpty():
            break
        unique_sets = materialize_step(
            _unique_sets, sets.filter(can_be_unique), size, first_sample
        )
        if remaining_samples and not unique_sets.isEmpty():
            unique_sets = _verify_uniqueness(unique_sets, size, remaining_samples)
        keys.append(unique_sets)
        non_keys = sets.join(unique_sets, _SET_KEY, "anti")
    column_ids = F.array_join(F.col("column_ids").cast("array<string>"), ",")
    return union_all(keys).select("object_id", column_ids.alias("column_ids"), "n_rows")


def _aggregate_by_key_value(
    rows: DataFrame, pairs: DataFrame, rates: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_rows``, whether the dependent value ``varies``, and its digest, per column pair and key value.

    Rows with a null in either column are ignored. If ``rates`` is given, only sampled rows are used.
    Values are shuffled as 128-bit digests.
    """
    per_table = pairs.groupBy("object_id").agg(
        F.collect_list(F.struct(*_PAIR_KEY[1:])).alias("pairs")
    )
    required_ids = F.array_union("pairs.column_id", "pairs.dependent_column_id")
    if rates is None:
        joined = join_table_metadata(rows, per_table, required_ids)
    else:
        joined = join_table_metadata(
            rows, per_table.join(rates, "object_id"), required_ids
        ).filter(_is_sampled())
    key, dependent = (short_cell(F.col(name)) for name in _PAIR_KEY[1:])
    high, low = digest_to_longs("dependent", 2)
    return (
        joined.select("*", F.inline("pairs"))
        .select(*_PAIR_KEY, key.alias("key"), dependent.alias("dependent"))
        .dropna()
        .groupBy(*_PAIR_KEY, *digest_to_longs("key", 2))
        .agg(
            F.count("*").alias("n_rows"),
            digests_differ("dependent").alias("varies"),
            F.struct(F.min(high), F.min(low)).alias("digest"),
        )
    )


def _may_determine(key: Column, dependent: Column, min_repeats: float) -> Column:
    """Check whether the column statistics allow ``key`` to functionally determine ``dependent``.

    Each null in one column can exclude one distinct value of the other, so the bounds allow for null counts.
    """
    max_rows = key["n_rows"] - F.greatest(key["n_null"], dependent["n_null"])
    min_distinct_values = F.greatest(F.lit(2), dependent["n_distinct"] - key["n_null"])
    min_distinct_keys = F.greatest(
        min_distinct_values, key["n_distinct"] - dependent["n_null"]
    )
    return (
        (key["column_id"] != dependent["column_id"])
        & (min_distinct_values <= key["n_distinct"])
        & (max_rows >= min_repeats * min_distinct_keys)
    )


def find_embedded_lookups(
    columns: DataFrame, rows: DataFrame, min_repeats: float
) -> DataFrame:
    """Find key-like columns that determine another column and average at least ``min_repeats`` rows per value."""
    with small_tasks(rows.sparkSession, rows):
        return materialize_step(
            _find_functional_dependencies, columns, rows, min_repeats
        )


def _find_functional_dependencies(
    columns: DataFrame, rows: DataFrame, min_repeats: float
) -> DataFrame:
    stats = materialize(column_stats(rows, columns).filter(F.col("n_distinct") > 1))
    summary = F.struct("column_id", "n_rows", "n_null", "n_distinct")
    keys = (
        stats.filter(F.col("top_count") >= min_repeats)
        .join(columns.filter(is_key_name("column_name")), list(COLUMN_ID), "semi")
        .select(*COLUMN_ID, summary.alias("key"))
    )
    per_table = stats.groupBy("object_id").agg(F.collect_list(summary).alias("others"))
    candidates = F.filter(
        "others", lambda dependent: _may_determine(F.col("key"), dependent, min_repeats)
    )
    pairs = materialize(
        keys.join(per_table, "object_id").select(
            *COLUMN_ID, F.explode(candidates["column_id"]).alias("dependent_column_id")
        )
    )

    sample_groups = _aggregate_by_key_value(
        rows, pairs, _sample_rates(stats, density=4)
    )
    rejected_pairs = sample_groups.filter("varies").select(_PAIR_KEY).distinct()
    totals = [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_keys").alias("n_keys"),
        F.max("varies").alias("varies"),
    ]
    return (
        _aggregate_by_key_value(
            rows, materialize(pairs.join(rejected_pairs, _PAIR_KEY, "anti"))
        )
        .withColumn("n_keys", F.lit(1))
        .groupBy(*_PAIR_KEY, "digest")
        .agg(*totals)
        .groupBy(_PAIR_KEY)
        .agg(*totals, F.count("*").alias("n_values"))
        .filter(
            ~F.col("varies")
            & (F.col("n_values") > 1)
            & (F.col("n_rows") >= min_repeats * F.col("n_keys"))
        )
        .drop("varies")
    )
