"""Explicit schemas for the inputs and stored results, and their shared column groups."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by a nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# A column is identified by its four-part name in profiles, and by (object_id, column_id) in the source catalog.
TABLE_NAMES = ("database_name", "schema_name", "table_name")
COLUMN_NAMES = (*TABLE_NAMES, "column_name")
COLUMN_ID = ("object_id", "column_id")

MEASURES = ("is_pk", "total_rows", "distinct_values")
# The pointer is the four-part name of the primary key that a column references.
POINTER = tuple(f"{name}_pk" for name in COLUMN_NAMES)
METRICS = (
    "pk_num_fk_columns",
    "pk_size_class",
    "pk_name_score",
    "pk_avg_fk_ratio",
    "pk_lookup_score",
)
REGISTER_NAMES = ("database_pk", "schema_pk", "table_pk", "pk_name_id")

COLUMN_NAME_SCHEMA = build_schema(**dict.fromkeys(COLUMN_NAMES, STRING))
COLUMN_ID_SCHEMA = build_schema(object_id=BIGINT, column_id=INT)
COLUMN_MEASURES_SCHEMA = build_schema(
    COLUMN_NAME_SCHEMA, **dict.fromkeys(MEASURES, BIGINT)
)
PROFILE = build_schema(COLUMN_MEASURES_SCHEMA, load_ts=TIMESTAMP)
LINKED_PROFILE = build_schema(
    PROFILE, **{f"{field.name}_pk": field.dataType for field in PROFILE}
)
SCORED_CATALOG = build_schema(
    LINKED_PROFILE,
    pk_num_fk_columns=BIGINT,
    pk_size_class=STRING,
    pk_name_score=BIGINT,
    pk_avg_fk_ratio=DOUBLE,
    pk_lookup_score=DOUBLE,
)
LABELS = build_schema(is_lookup_flag=BOOLEAN, lookup_class=STRING)
LOOKUP_CATALOG = build_schema(SCORED_CATALOG, LABELS)
GAPS = build_schema(COLUMN_NAME_SCHEMA, data_to_add=STRING)
RUN_LOG = build_schema(load_ts=TIMESTAMP, step=STRING, n_rows=BIGINT)

REGISTRY = build_schema(
    source_type=STRING, table_type=STRING, enabled=BOOLEAN, source_config=STRING
)
REGISTER = build_schema(**dict.fromkeys(REGISTER_NAMES, STRING), data_to_add=STRING)
LANDED_ROWS = build_schema(
    row_id=BIGINT,
    object_id=BIGINT,
    cells=ArrayType(STRING),
    changed_at=TIMESTAMP,
    landed_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "ingest_registry": REGISTRY,
    "cat_schemas": build_schema(
        schema_id=BIGINT, database_name=STRING, schema_name=STRING
    ),
    "cat_tables": build_schema(object_id=BIGINT, schema_id=BIGINT, table_name=STRING),
    "cat_columns": build_schema(
        object_id=BIGINT,
        column_id=INT,
        column_name=STRING,
        type_name=STRING,
        ref_object_id=BIGINT,
    ),
    "cat_key_constraints": build_schema(
        constraint_id=BIGINT,
        parent_object_id=BIGINT,
        constraint_type=STRING,
        unique_index_id=INT,
    ),
    "cat_index_columns": build_schema(
        object_id=BIGINT, index_id=INT, column_id=INT, key_ordinal=INT
    ),
    "cat_partitions": build_schema(
        object_id=BIGINT, index_id=INT, partition_number=INT, row_count=BIGINT
    ),
    "source_rows": LANDED_ROWS,
    "carrier_bills": build_schema(
        bill_id=BIGINT,
        batch_guid=STRING,
        carrier_id=BIGINT,
        route_id=BIGINT,
        dispute_id=BIGINT,
        stage_id=ShortType(),
        term_id=INT,
        ledger_id=DecimalType(20, 0),
        scanner_id=BinaryType(),
        paid=BOOLEAN,
        yard_grid=build_schema(lane=INT, slot=INT),
        amount=DecimalType(14, 2),
        memo=STRING,
        extracted_at=TIMESTAMP,
    ),
    "profile_loads": build_schema(
        COLUMN_NAME_SCHEMA, **dict.fromkeys(MEASURES, STRING), load_ts=TIMESTAMP
    ),
    "stored_catalog": SCORED_CATALOG,
    "lookup_register": REGISTER,
    "branch_tables": build_schema(
        object_id=BIGINT, **dict.fromkeys(TABLE_NAMES, STRING), total_rows=BIGINT
    ),
    "branch_columns": build_schema(
        COLUMN_ID_SCHEMA, column_name=STRING, type_name=STRING, pk_ordinal=INT
    ),
    "branch_foreign_keys": build_schema(
        constraint_id=BIGINT,
        object_id=BIGINT,
        column_ids=ArrayType(INT),
        ref_object_id=BIGINT,
    ),
    "branch_rows": build_schema(
        row_id=BIGINT, object_id=BIGINT, cells=ArrayType(STRING), changed_at=TIMESTAMP
    ),
}
