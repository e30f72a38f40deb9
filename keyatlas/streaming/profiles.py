"""Streaming profiles and counts. Results are independent of arrival order and batch boundaries."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyatlas.functions.compare import all_present, short_form
from keyatlas.functions.times import later_by_more_than, utc_date
from keyatlas.operators.frames import union_results
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import column_values
from keyatlas.operators.profile import conform_profile
from keyatlas.operators.upsert import current_profile
from keyatlas.schemas import (
    BIGINT,
    COLUMN_ID,
    COLUMN_NAMES,
    DATE,
    COLUMN_ID_SCHEMA,
    PROFILE,
    TIMESTAMP,
    build_schema,
)
from keyatlas.scratch import materialize
from keyatlas.session import run_concurrently
from keyatlas.sources.tables import IncrementalTable, StoredTable, keyed_table
from keyatlas.streaming import runner


class ProfileFeed:
    """Maintain the stored profile from a stream that may contain late, duplicate or conflicting measurements.

    A single late record can shift the start of a run of unchanged metrics or invalidate a load. All distinct
    records are therefore retained, and each batch recomputes the affected keys from their full history. The history
    is hash-partitioned by key into ``buckets`` tables, and a batch reads and compacts only the affected buckets.
    The bucket count must be the same for every run that writes to a given ``output``.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int = 8):
        self.buckets = [
            StoredTable(spark, f"{output}/profile_records/{index}", PROFILE)
            for index in range(buckets)
        ]
        self.table = keyed_table(spark, f"{output}/profile", PROFILE, COLUMN_NAMES)

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        records_df = conform_profile(raw_df.filter(all_present(COLUMN_NAMES)))
        return runner.start(records_df, self.table, self._store, trigger_interval)

    def read(self) -> DataFrame:
        # A key whose records have all been invalidated is stored with a null load_ts.
        return self.table.read().filter(F.isnotnull("load_ts"))

    def _store(self, batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        bucket = F.col("bucket")
        bucketed_df = batch_df.distinct().withColumn(
            "bucket", F.pmod(F.xxhash64(*COLUMN_NAMES), len(self.buckets))
        )
        batch_df = materialize(bucketed_df.sortWithinPartitions(bucket))
        tables = {
            index: self.buckets[index]
            for (index,) in batch_df.select(bucket).distinct().collect()
        }
        # A retry may append these records twice. This is harmless because duplicates are counted only once.
        run_concurrently(
            spark,
            (
                partial(table.append, batch_df.filter(bucket == index))
                for index, table in tables.items()
            ),
        )

        batch_keys_df = batch_df.select(*COLUMN_NAMES).distinct()
        records_df = union_results(
            spark, (table.read() for table in tables.values()), PROFILE
        )
        history_df = materialize(
            join_lookup(
                records_df, batch_keys_df, COLUMN_NAMES, "semi", spread_by=PROFILE.names
            )
        )
        self.table.update(
            batch_keys_df.join(current_profile(history_df), list(COLUMN_NAMES), "left"),
            label=label,
        )
        run_concurrently(spark, (table.compact for table in tables.values()))


class KeyCounts:
    """Maintain exact row, null and distinct counts per column as rows arrive.

    Streaming state holds one entry per distinct value and one per column, so a batch looks up only its own
    values and never rescans earlier rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            COLUMN_ID_SCHEMA, total_rows=BIGINT, n_null=BIGINT, distinct_values=BIGINT
        )
        self.table = IncrementalTable(spark, path, schema, self._per_column)

    def start(
        self,
        stream_df: DataFrame,
        columns_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        # Each cell counts towards its column's entry (keyed by null) and, if non-null, towards its value's entry.
        value = F.col("value")
        state_keys = F.explode(
            F.when(value.isNull(), F.array(value)).otherwise(
                F.array(short_form(value), F.lit(None))
            )
        )
        totals_df = runner.aggregate_running_totals(
            column_values(stream_df, columns_df).withColumn("entry", state_keys),
            [*COLUMN_ID, "entry"],
            F.count("*").alias("total_rows"),
            F.count_if(value.isNull()).alias("n_null"),
        )
        is_new_value = F.isnotnull("entry") & F.col("is_first")
        updates_df = totals_df.withColumn(
            "distinct_values", is_new_value.cast("long")
        ).select(self.table.schema.names)
        return runner.start(updates_df, self.table, self._store, trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, label: str) -> None:
        self.table.update(self._per_column(batch_df), label=label)

    @staticmethod
    def _per_column(updates_df: DataFrame) -> DataFrame:
        """Aggregate updates to one row per column.

        Row and null counts are running totals, so the maximum is the column's total. Distinct counts are
        increments, so they are summed.
        """
        aggregations = {"total_rows": F.max, "n_null": F.max, "distinct_values": F.sum}
        return updates_df.groupBy(*COLUMN_ID).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )


class LandingCounts:
    """Count total and late rows per table and UTC change date. A null ``changed_at`` falls back to ``landed_at``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_after: timedelta = timedelta(hours=24),
    ):
        schema = build_schema(
            object_id=BIGINT,
            change_date=DATE,
            n_rows=BIGINT,
            n_late=BIGINT,
            last_landed_at=TIMESTAMP,
        )
        self.table = keyed_table(spark, path, schema, ["object_id", "change_date"])
        self.late_after = late_after

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        changed_at = F.coalesce("changed_at", "landed_at")
        counts_df = stream_df.groupBy(
            "object_id", utc_date(changed_at).alias("change_date")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(
                later_by_more_than("landed_at", changed_at, self.late_after)
            ).alias("n_late"),
            F.max("landed_at").alias("last_landed_at"),
        )
        return runner.start(
            counts_df,
            self.table,
            lambda df, label: self.table.update(df, label=label),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()
