"""Jobs on a typed source table, and SQL checks against the inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators.frames import literal_frame
from keyatlas.operators.typed_profile import profile_tables
from keyatlas.operators.upsert import MergeSpec
from keyatlas.plans.merging import merge_extractions
from keyatlas.plans.source_checks import Check, run_checks
from keyatlas.queries.common import output_folder, read_table_files
from keyatlas.schemas import MEASURES, COLUMN_NAME_SCHEMA
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.sql import FrameSource

BILL_MERGE = MergeSpec(
    keys=("bill_id",),
    compared=("carrier_id", "route_id", "stage_id", "paid", "amount"),
    time="extracted_at",
    counter="n_updates",
)

CHECKED_DATABASES = {
    "main": ("cat_tables", "source_rows"),
    "billing": ("carrier_bills",),
}
CHECKS = (
    Check("catalog_readable", "SELECT * FROM cat_tables", min_rows=0),
    Check("rows_landed", "SELECT * FROM source_rows", min_rows=1000),
    Check(
        "disputed_bills",
        "SELECT * FROM carrier_bills WHERE dispute_id IS NOT NULL",
        50,
        database="billing",
    ),
    Check("unnamed_tables", "SELECT * FROM cat_tables WHERE table_name IS NULL"),
)


def profile_typed_columns(
    spark: SparkSession,
    folder: str,
    table: str = "carrier_bills",
    primary_key: Sequence[str] = BILL_MERGE.keys,
) -> DataFrame:
    """Profile the key-like columns of a typed table, comparing values in their native data types.

    Columns come from the file's schema. Struct, array and map columns are included with null ``distinct_values``.
    """
    table_dfs = read_table_files(spark, folder, [table])
    primary_keys_df = literal_frame(
        spark,
        [(*name, column) for name in table_dfs for column in primary_key],
        COLUMN_NAME_SCHEMA,
    )
    return profile_tables(table_dfs, primary_keys_df).select("column_name", *MEASURES)


def upsert_changed_bills(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert successive bill extracts into a stored table, writing only changed rows.

    A bill's ``extracted_at`` is updated only when its carrier, route, stage, payment status or amount changes.
    ``n_updates`` counts those updates.
    """
    return merge_extractions(
        Inputs(spark, folder)["carrier_bills"],
        output_folder(spark, output, "bills"),
        BILL_MERGE,
    )


def run_source_checks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    checks: Sequence[Check] = CHECKS,
    run_id: str = "inputs",
    log_results: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Check before a run that the sources are readable and contain rows, and write the results as JSON lines.

    Each check fetches at most its minimum row count. With ``strict``, a check that returns too few rows raises
    an error that includes its name.
    """
    inputs = Inputs(spark, folder)
    databases = {
        database: {name: inputs[name] for name in table_names}
        for database, table_names in CHECKED_DATABASES.items()
    }
    source = FrameSource(spark, databases, database="main")
    output = output_folder(spark, output, "checks")
    return run_checks(
        source, checks, output, run_id, log_results=log_results, strict=strict
    )
