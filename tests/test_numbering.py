"""Test gap detection and headroom for sequential keys, with values around every block and section boundary."""

from itertools import pairwise

import pytest

from keyatlas.queries import integrity
from tests.odd_site import write_site
from tests.support import assert_rows, day

NUMBERS = sorted(
    {
        boundary + offset
        for boundary in (64, 2**20, 2**21, 2**40, 2**59)
        for offset in (-63, -2, -1, 0, 5, 63, 65)
    }
)
KEYS = {
    1: ("bigint", [*map(str, NUMBERS), "064", "x", None, "64"]),
    2: ("int", ["1", "2", "4", "0", "-1"]),
    3: ("varchar", ["10", "20", "30"]),
}


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    values = [
        (table, value)
        for table, (_, key_values) in KEYS.items()
        for value in key_values
    ]
    key_columns = [
        (table, 1, f"T{table}Id", type_name, None)
        for table, (type_name, _) in KEYS.items()
    ]
    tables = {
        "cat_schemas": [(1, "Port", "dbo")],
        "cat_tables": [(table, 1, f"T{table}") for table in KEYS],
        "cat_columns": [
            *key_columns,
            (1, 2, "T2Id", "tinyint", None),
            (3, 2, "T1Id", "varchar", None),
        ],
        "cat_key_constraints": [(table, table, "PK", 1) for table in KEYS],
        "cat_index_columns": [(table, 1, 1, 1) for table in KEYS],
        "source_rows": [
            (i, table, [value], None, day(1)) for i, (table, value) in enumerate(values)
        ],
    }
    return write_site(tmp_path_factory.mktemp("site"), tables)


def test_gaps_are_found_across_blocks_and_sections(spark, site):
    bigint_gaps = [
        (1, low + 1, high - 1, high - low - 1)
        for low, high in pairwise(NUMBERS)
        if high > low + 1
    ]
    expected = [*bigint_gaps, (2, 3, 3, 1), (3, 11, 19, 9), (3, 21, 29, 9)]
    assert_rows(integrity.find_key_gaps(spark, site, min_density=0), expected)


def test_gap_detection_supports_full_int64_range(spark, tmp_path):
    start_values = [0, -3, -65, 10**18, 2**42 - 1, 2**63 - 5, -(2**63)]
    values = [
        (table, str(start + offset))
        for table, start in enumerate(start_values)
        for offset in (0, 2, 3, 4)
    ]
    values += [(9, text) for text in (str(-(2**63)), str(2**63 - 1), str(2**63), "-0")]
    tables = {
        "cat_schemas": [(1, "Port", "dbo")],
        "cat_tables": [(table, 1, f"T{table}") for table in range(10)],
        "cat_columns": [(table, 1, "Id", "bigint", None) for table in range(10)],
        "cat_key_constraints": [(table, table, "PK", 1) for table in range(10)],
        "cat_index_columns": [(table, 1, 1, 1) for table in range(10)],
        "source_rows": [
            (i, table, [value], None, day(1)) for i, (table, value) in enumerate(values)
        ],
    }
    gaps_df = integrity.find_key_gaps(spark, write_site(tmp_path, tables))
    assert_rows(
        gaps_df,
        [(table, start + 1, start + 1, 1) for table, start in enumerate(start_values)],
    )


def test_gap_detection_skips_non_sequential_keys(spark, site):
    assert_rows(integrity.find_key_gaps(spark, site), [(2, 3, 3, 1)])


def test_headroom_is_limited_by_narrowest_referencing_column(spark, site):
    expected = [(1, 1, NUMBERS[-1], 2**63 - 1, 1 / 16), (2, 1, 4, 255, 4 / 255)]
    assert_rows(integrity.check_key_headroom(spark, site), expected)
