"""Helpers to normalize, match and qualify database, schema, table and column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from keyatlas.functions.compare import any_of
from keyatlas.rules import KEY_SUFFIXES

# The characters with the Unicode White_Space property.
UNICODE_WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def backticked(name: str) -> str:
    """Quote ``name`` as a Spark identifier so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip_identifier(name: Column) -> Column:
    """Cast the name to a string and strip surrounding Unicode whitespace. ``trim`` only removes spaces."""
    return F.btrim(name.cast("string"), F.lit(UNICODE_WHITE_SPACE))


def has_suffix(name: Column | str, suffixes: Iterable[str]) -> Column:
    """Check whether the name ends with any of ``suffixes``, ignoring case."""
    return any_of(F.lower(name).endswith(suffix.lower()) for suffix in suffixes)


def is_key_name(name: Column | str, suffixes: Iterable[str] = KEY_SUFFIXES) -> Column:
    """Check whether the name has a key suffix. ``RowGUID`` and ``Paid`` both match, as they would in the source."""
    return has_suffix(name, suffixes)


def key_fields(
    schema: StructType, suffixes: Iterable[str] = KEY_SUFFIXES
) -> list[StructField]:
    """Return the top-level schema fields whose names satisfy ``is_key_name``."""
    lowercase_suffixes = tuple(suffix.lower() for suffix in suffixes)
    return [
        field for field in schema if field.name.lower().endswith(lowercase_suffixes)
    ]


def normalize_name(name: Column | str) -> Column:
    """Lowercase the name and remove underscores, so that ``dock_type`` matches ``DockType``."""
    return F.replace(F.lower(name), F.lit("_"))


def without_table_letter(name: Column) -> Column:
    """Lowercase the name and strip any one-letter table prefix, so that ``o_custkey`` matches ``c_custkey``."""
    return F.regexp_replace(F.lower(name), r"^\p{L}_", "")


def qualified_name(part_cols: Iterable[str], null_placeholder: str = "None") -> Column:
    """Concatenate the columns into an unquoted, dot-separated name, replacing nulls with ``null_placeholder``."""
    return F.concat_ws(
        ".", *(F.coalesce(part, F.lit(null_placeholder)) for part in part_cols)
    )
