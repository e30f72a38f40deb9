"""Streaming alerts for new codes, unregistered lookups and unmatched references."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyatlas.functions.compare import all_present
from keyatlas.functions.names import qualified_name
from keyatlas.functions.times import later_by_more_than
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import non_null_values
from keyatlas.operators.references import TARGET_VALUE, link_endpoints, link_values
from keyatlas.operators.register import (
    ALERT_PREFIX,
    match_key,
    register_keys,
    select_candidates,
)
from keyatlas.operators.scoring import label_lookups
from keyatlas.rules import LabelRules
from keyatlas.schemas import (
    BIGINT,
    COLUMN_NAMES,
    COLUMN_NAME_SCHEMA,
    COLUMN_ID_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from keyatlas.scratch import materialize
from keyatlas.sources.tables import IncrementalTable, StoredTable
from keyatlas.streaming import runner

# Rows with a non-null ``key_landed_at`` are key values; all other rows are references.
_REFERENCES_AND_KEYS_SCHEMA = build_schema(
    COLUMN_ID_SCHEMA,
    row_id=BIGINT,
    landed_at=TIMESTAMP,
    target_object_id=BIGINT,
    value=STRING,
    key_landed_at=TIMESTAMP,
)


class NewCodes:
    """An append-only table that records each distinct value of the monitored columns when it first arrives."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark,
            path,
            build_schema(COLUMN_ID_SCHEMA, key_value=STRING, table_name=STRING),
        )

    def start(
        self,
        stream_df: DataFrame,
        columns_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        values_df = non_null_values(
            stream_df, materialize(columns_df), column_fields=["table_name"]
        )
        codes_df = runner.deduplicate_stream(
            values_df.withColumnRenamed("value", "key_value"), self.table.schema.names
        )
        return runner.start(
            codes_df,
            self.table,
            lambda df, label: self.table.append(df, label=label),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class GapAlerts:
    """A JSON Lines table with one alert per lookup candidate that is unregistered or has an open register entry."""

    def __init__(
        self, spark: SparkSession, path: str, labels: LabelRules = LabelRules()
    ):
        self.table = StoredTable(
            spark, path, build_schema(COLUMN_NAME_SCHEMA, message=STRING), "json"
        )
        self.labels = labels

    def start(
        self,
        catalog_df: DataFrame,
        register_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        candidates_df = select_candidates(
            label_lookups(catalog_df, self.labels)
        ).filter(all_present(COLUMN_NAMES))
        resolved_keys_df = (
            register_keys(register_df).filter(F.col("n_open") == 0).select("key")
        )

        def write_alerts(new_keys_df: DataFrame, label: str) -> None:
            gaps_df = new_keys_df.join(resolved_keys_df, "key", "anti").select("key.*")
            message = F.concat(F.lit(ALERT_PREFIX), qualified_name(COLUMN_NAMES))
            self.table.append(gaps_df.withColumn("message", message), label=label)

        new_candidates_df = runner.deduplicate_stream(
            candidates_df.select(match_key(COLUMN_NAMES)), ["key"]
        )
        return runner.start(
            new_candidates_df, self.table, write_alerts, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.table.read()


class UnmatchedReferences:
    """Track references whose target key has not arrived within the grace period, including those still pending.

    Streaming state holds only the first arrival time of each key value. Pending references are kept in the stored
    table rather than in state, so a hot key referenced by billions of rows does not overload a single task. Each
    batch appends its unmatched references, plus any of its keys that may resolve earlier references.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace_period: timedelta = timedelta(hours=24),
    ):
        self.table = IncrementalTable(
            spark, path, _REFERENCES_AND_KEYS_SCHEMA, self._combine
        )
        self.grace = grace_period

    def start(
        self,
        stream_df: DataFrame,
        links_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        values_df = link_values(
            stream_df, materialize(link_endpoints(links_df)), "row_id", "landed_at"
        )
        # Aggregate references too, so each batch emits the arrival time of every key it references.
        first_landed_at = F.min(F.when(F.col("is_target"), F.col("landed_at"))).alias(
            "key_landed_at"
        )
        keys_df = runner.aggregate_running_totals(
            values_df, TARGET_VALUE, first_landed_at
        ).filter(F.isnotnull("key_landed_at"))
        # Spark keeps source aliases in a union's first branch. With values_df first, no shuffle is reused.
        return runner.start(
            union_all([keys_df, values_df]), self.table, self._store, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "row_id", "column_id", "object_id", F.col("value").alias("key_value")
        )

    def _store(self, batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        # Keys and cell values are in separate files. Parquet can skip files on a boolean filter, but not a timestamp.
        keys_df = batch_df.filter(F.isnull("is_target"))
        update_df = self._unmatched(batch_df.filter(~F.col("is_target")), keys_df)
        seen_keys_df = keys_df.filter(~F.col("is_first"))
        if seen_keys_df.count():
            incoming_keys_df = (
                batch_df.filter("is_target").select(TARGET_VALUE).distinct()
            )
            update_df = union_all(
                [update_df, seen_keys_df.join(incoming_keys_df, TARGET_VALUE, "semi")]
            )
        self.table.update(update_df, label=label)

    def _combine(self, df: DataFrame) -> DataFrame:
        is_key = F.isnotnull("key_landed_at")
        keys_df = (
            df.filter(is_key)
            .groupBy(TARGET_VALUE)
            .agg(F.min("key_landed_at").alias("key_landed_at"))
        )
        return self._unmatched(df.filter(~is_key), keys_df)

    def _unmatched(self, references_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return references whose key is missing or arrived too late. ``keys_df`` must have one row per key value."""
        arrivals_df = keys_df.select(*TARGET_VALUE, "key_landed_at")
        joined_df = join_lookup(
            references_df.drop("key_landed_at"),
            arrivals_df,
            TARGET_VALUE,
            "left",
            spread_by=["row_id"],
        )
        is_late = later_by_more_than("key_landed_at", "landed_at", self.grace)
        unmatched_df = joined_df.filter(F.isnull("key_landed_at") | is_late)
        return unmatched_df.withColumn("key_landed_at", F.lit(None).cast(TIMESTAMP))
