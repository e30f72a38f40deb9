"""Tests on small synthetic sites, with expected results derived independently of the jobs' SQL."""

import json
from collections import defaultdict
from itertools import combinations, count
from pathlib import Path
from random import Random

import pytest

from keyatlas.queries import (
    branches,
    catalog,
    integrity,
    loads,
    references,
    registry,
    steps,
    stored,
)
from keyatlas.schemas import COLUMN_NAMES, POINTER, SCORED_CATALOG
from tests.odd_site import write_site
from tests.support import assert_rows, day, collect_rows


class SiteBuilder:
    """Build input rows for a test site. IDs follow insertion order: tables and columns from 1, data rows from 0."""

    def __init__(self, site_dir: Path):
        self.folder = site_dir
        self.rows = defaultdict(list, cat_schemas=[(1, "Port", "dbo")])
        self._tables, self._row_ids = count(1), count()

    def table(
        self, name: str, columns: str, rows=(), key=(1,), size=10, declared=None
    ) -> None:
        table_id = next(self._tables)
        self.rows["cat_tables"].append((table_id, 1, name))
        for column_id, column in enumerate(columns.split(), 1):
            self.rows["cat_columns"].append(
                (table_id, column_id, column, "int", (declared or {}).get(column))
            )
        self.rows["cat_key_constraints"] += (
            [(table_id, table_id, "PK", 1)] if key else []
        )
        self.rows["cat_index_columns"] += [
            (table_id, 1, col_id, ordinal) for ordinal, col_id in enumerate(key, 1)
        ]
        self.rows["cat_partitions"].append((table_id, 1, 1, size))
        self.rows["source_rows"] += [
            (next(self._row_ids), table_id, list(cells), None, day(1)) for cells in rows
        ]

    def branch(self, schema: str, name: str, columns: str, rows=(), key=(1,)) -> None:
        table_id = next(self._tables)
        self.rows["branch_tables"].append((table_id, "Ferry", schema, name, 10))
        for column_id, column in enumerate(columns.split(), 1):
            pk_ordinal = key.index(column_id) + 1 if column_id in key else None
            self.rows["branch_columns"].append(
                (table_id, column_id, column, "int", pk_ordinal)
            )
        self.rows["branch_rows"] += [
            (next(self._row_ids), table_id, list(cells), None) for cells in rows
        ]

    def load(self, number: int, **metrics: tuple) -> None:
        for name, values in metrics.items():
            self.rows["profile_loads"].append(
                ("db", "s", *name.split("_"), *map(str, values), day(number))
            )

    def catalog_row(self, names: tuple, pointer: tuple, **fields) -> None:
        fields |= dict(
            zip((*COLUMN_NAMES, *POINTER), (*names, *pointer), strict=True),
            load_ts=day(1),
        )
        self.rows["stored_catalog"].append(tuple(map(fields.get, SCORED_CATALOG.names)))

    def written(self) -> str:
        return write_site(self.folder, self.rows)


@pytest.fixture
def site(tmp_path) -> SiteBuilder:
    return SiteBuilder(tmp_path / "site")


def test_decoding_keeps_references_to_unlabelled_lookups(spark, site):
    site.table("Dock", "DockId DockName", [["1", "old"], ["1", "North"]])
    site.table("Lane", "LaneId Width", ["17"])
    site.table("Load", "LoadId Name", ["1x"], size=10_001)
    site.table("Trip", "No DockId LaneId LoadId", ["a111", ["b", "2", None]])
    decoded_df = references.decode_lookup_references(spark, site.written())
    assert_rows(
        decoded_df,
        [(4, 4, 2, 1, "1", "North"), (4, 4, 3, 2, "1", None), (5, 4, 2, 1, "2", None)],
    )


def test_link_cardinality_ignores_superseded_rows_and_sentinel_values(spark, site):
    one_to_one = ["a1", "b2", "c3", "d4", "e5"]
    site.table("Dock", "DockId")
    site.table(
        "Updated",
        "No DockId Note",
        [*one_to_one, "a1x", "e6", "f5", ["g", "-1"], ["h", "-1"], ["i", ""]],
    )
    site.table("Shared", "No DockId", [*one_to_one, "f1"])
    site.table("Single", "No DockId", ["a1"])
    site.table("Keyless", "No DockId", one_to_one * 2, key=())
    assert_rows(
        references.classify_link_cardinality(spark, site.written()).drop(
            "column_id", "target_object_id"
        ),
        [
            (2, 6, 0, True, "one_to_one"),
            (3, 5, 1, False, "many_to_one"),
            (4, 1, 0, False, "unknown"),
            (5, 5, 0, False, "one_to_one"),
        ],
    )


def test_classifies_orphan_values_by_cause(spark, site):
    site.table("Dock", "DockId", ["A", "0"])
    site.table(
        "Trip", "DockId", [["A"], ["a "], ["-1"], ["-1"], ["0"], ["B"], [None]], key=()
    )
    df = references.explain_orphan_values(spark, site.written()).drop(
        "object_id", "column_id", "target_object_id"
    )
    assert_rows(
        df,
        [
            ("a ", 1, "other_spelling", "A"),
            ("-1", 2, "stand_in", None),
            ("B", 1, "missing", None),
        ],
    )


def test_inclusion_dependency_threshold_is_inclusive(spark, site):
    site.table("Dock", "Code", "012345678")
    site.table(
        "Trip",
        "Nine Eight Lone",
        zip("012345678x", "01234567xy", "1111111111", strict=True),
        key=(),
    )
    assert_rows(
        references.find_inclusion_dependencies(spark, site.written()),
        [(2, 1, 1, 10, 9, 9)],
    )


def test_subset_follows_cyclic_references_using_latest_rows(spark, site, tmp_path):
    site.table("Trip", "TripId DockId", ["1a", "2b", "3c", "4d", "5e", "6z", "7a"])
    site.table("Dock", "DockId TripId", ["a7", "a2", "b3", "c4", "d5", "e6", "f1"])
    subset_df = references.extract_consistent_subset(
        spark, site.written(), tmp_path / "out"
    )
    row_ids = [0, 8, 1, 9, 2, 10, 3, 11, 4, 12, 5]
    assert_rows(
        subset_df.drop("object_id", "cells"),
        [(row, hops, int(row == 5)) for hops, row in enumerate(row_ids)],
    )
    assert "landed_at" in spark.read.parquet(str(tmp_path / "out")).columns


def test_declared_foreign_keys_bridge_tables_and_primary_key_order(spark, site):
    site.table("Lane", "LaneId")
    site.table("Dock", "DockId")
    site.table(
        "Trip",
        "No DockId LaneId Origin",
        declared={"DockId": 2, "LaneId": 2, "Origin": 2},
    )
    site.table("Dock_Lane", "LaneId DockId", key=(2, 1))
    site.table("berth", "No DockId", key=(1, 2))
    site_dir = site.written()
    declared = [
        (3, 2, 2, 2, "confirmed"),
        (3, 3, 1, 2, "contradicted"),
        (3, 4, None, 2, "missed"),
    ]
    undeclared = [
        (*link, None, "undeclared") for link in ((4, 1, 1), (4, 2, 2), (5, 2, 2))
    ]
    assert_rows(
        catalog.check_links_against_declared(spark, site_dir), declared + undeclared
    )
    assert_rows(catalog.find_bridge_tables(spark, site_dir), [(4, [2, 1])])
    pk_columns = map(
        ".".join,
        collect_rows(
            steps.catalog_primary_keys(spark, site_dir), "table_name", "column_name"
        ),
    )
    expected = "Dock.DockId Dock_Lane.DockId Dock_Lane.LaneId Lane.LaneId Trip.No berth.DockId berth.No"
    assert list(pk_columns) == expected.split()


def test_candidate_keys_are_minimal_and_non_null(spark, site):
    rows = [
        ["1", "a", "x", "p"],
        ["2", "a", "y", "q"],
        ["3", "b", "x", None],
        ["3", "b", "x", None],
    ]
    site.table("Pairs", "A B C D", rows, key=())
    site.table("Cube", "A B C", [f"{n:03b}" for n in range(8)], key=())
    site.table("Keyed", "A", "12")
    keys_df = integrity.find_candidate_keys(spark, site.written())
    assert_rows(keys_df, [(1, "1", 3), (1, "2,3", 3), (2, "1,2,3", 8)])


def test_candidate_keys_match_brute_force_on_wide_table(spark, site):
    rng = Random(0)
    rows = [
        [str(rng.randrange(size)) for size in (3, 9, 30, 40, 60, 80, 300, 500, 900)]
        for _ in range(600)
    ]
    site.table("Wide", "A B C D E F G H I", rows, key=())
    keys = []
    for columns in (
        combo for size in (1, 2, 3) for combo in combinations(range(9), size)
    ):
        if len({tuple(row[c] for c in columns) for row in rows}) == 600 and not any(
            key < set(columns) for key in keys
        ):
            keys.append(set(columns))
    expected = [
        (1, ",".join(str(column + 1) for column in sorted(key)), 600) for key in keys
    ]
    assert_rows(integrity.find_candidate_keys(spark, site.written()), expected)


def test_hidden_lookup_requires_repeated_values_and_exact_functional_dependency(
    spark, site
):
    rows = [
        [
            str(n % 2),
            "ab"[n % 2] * 99,
            "x" if n == 9 else "ab"[n % 2],
            "same",
            str(n % 4),
        ]
        for n in range(10)
    ]
    site.table("Trip", "StatusId Name Almost Constant RareId", [*rows, ["0"]], key=())
    assert_rows(
        integrity.find_hidden_lookups(spark, site.written()), [(1, 1, 2, 10, 2, 2)]
    )


def test_drift_compares_consecutive_loads_per_table(spark, site):
    site.load(
        1,
        T_Gone=(0, 9, 5),
        T_Key=(0, 9, 5),
        T_Rows=(0, 9, 5),
        T_Values=(0, 9, 5),
        T_Same=(0, 9, 5),
    )
    site.load(2, Other_Id=(1, 1, 1))
    site.load(
        3,
        T_New=(0, 9, 5),
        T_Key=(1, 8, 5),
        T_Rows=(0, 8, 4),
        T_Values=(0, 9, 4),
        T_Same=(0, "n/a", 6),
    )
    df = loads.profile_drift(spark, site.written()).select(
        "load_ts", "column_name", "drift", "old_rows", "new_rows"
    )
    changes = [
        ("Gone", "dropped", 9, None),
        ("New", "added", None, 9),
        ("Key", "key_changed", 9, 8),
    ]
    changes += [("Rows", "rows_fell", 9, 8), ("Values", "distinct_fell", 9, 9)]
    assert_rows(df, [(day(3), *change) for change in changes])


def test_lookup_class_changes_with_table_size_or_new_references(spark, site):
    # An unreferenced small table's key scores 0.59, or 0.79 with a lookup-like name.
    # Without the 0.4 size component, four referencing columns bring the score to 0.51.
    site.load(1, DockType_TypeId=(1, 5, 5), Lane_LaneId=(1, 5, 5))
    site.load(2, DockType_TypeId=(1, 20_000, 20_000), Lane_LaneId=(1, 6, 6))
    site.load(3, **{f"T{i}_TYPEID": (0, 20_000, 20_000) for i in range(4)})
    changes_df = loads.lookup_class_changes(spark, site.written()).drop(
        "database_name", "schema_name", "column_name"
    )
    assert_rows(
        changes_df,
        [
            ("DockType", day(2), "STRONG", "OTHER"),
            ("DockType", day(3), "OTHER", "CANDIDATE"),
        ],
    )


def test_growth_forecast_is_linear_and_clamped_at_zero(spark, site):
    site.load(1, Up_A=(0, 100, 1), Up_B=(0, 7, 1), Down_A=(0, 30, 1), Short_A=(0, 1, 1))
    site.load(2, Up_A=(0, 110, 1), Down_A=(0, 20, 1), Short_A=(0, -1, 1))
    site.load(4, Up_A=(0, 130, 1), Down_A=(0, 0, 1), Short_A=(0, 3, 1))
    forecasts_df = loads.forecast_table_growth(spark, site.written()).drop(
        "database_name", "schema_name"
    )
    assert_rows(forecasts_df, [("Up", 3, 10.0, 430.0), ("Down", 3, -10.0, 0.0)])


def test_ingest_registry_audit_assigns_first_matching_status(spark, site):
    def make_config(database: str = "Port", table: str | None = " DOCK ") -> str:
        return json.dumps(
            {"database_name": database, "schema_name": "dbo", "table_name": table}
        )

    site.table("Dock", "DockId")
    # The truncated JSON is intentionally malformed.
    entries = {
        "other_source": ("oracle", False, make_config()),
        "disabled": ("sqlserver", None, "{"),
        "bad_config": ("sqlserver", True, "{"),
        "incomplete": ("sqlserver", True, make_config("port", None)),
        "other_database": ("sqlserver", True, make_config("port")),
        "unknown_table": ("sqlserver", True, make_config(table="Gone")),
        "ok": ("sqlserver", True, make_config()),
    }
    site.rows["ingest_registry"] = [
        (source, "extraction", *rest) for source, *rest in entries.values()
    ]
    audit_df = registry.audit_registry(spark, site.written(), ["Port"]).drop(
        "table_type"
    )
    assert_rows(
        audit_df,
        [
            (*entry, status, 1 if status == "ok" else None)
            for status, entry in entries.items()
        ],
    )


def test_lookup_register_audit_assigns_first_matching_status(spark, site):
    site.table("Dock", "DockId Name")
    site.catalog_row(("Port", "dbo", "Rail", "RailId"), (None,) * 4, is_pk=1)
    entries = {
        ("DOCK", "dockid", ""): ("ok", 2),
        ("Dock", "DockId", None): ("unfilled", 2),
        ("Rail", "RailId", "all"): ("ok", 1),
        ("Dock", "Name", None): ("not_key", 1),
        ("Dock ", "DockId", "all"): ("unknown", 1),
        (None, "DockId", "all"): ("incomplete", None),
    }
    site.rows["lookup_register"] = [("Port", "dbo", *entry) for entry in entries]
    assert_rows(
        stored.audit_register(spark, site.written()),
        [("Port", "dbo", *e, *s) for e, s in entries.items()],
    )


def test_pointer_audit_assigns_first_matching_status(spark, site):
    key = ("d", "s", "self", "KeyId")
    pointers = {
        "self": key,
        "ok": key,
        "other_name": key,
        "none": (None,) * 4,
        "partial": (*key[:3], None),
        "dangling": ("d", "s", "SELF", "KeyId"),
        "not_key": ("d", "s", "none", "KEYID"),
    }
    column_by_status = defaultdict(lambda: "KEYID", self="KeyId", other_name="RoleId")
    for status, pointer in [*pointers.items(), ("ok", key)]:
        site.catalog_row(
            ("d", "s", status, column_by_status[status]),
            pointer,
            is_pk=1 if status == "self" else None,
        )
    audit_df = stored.audit_pointers(spark, site.written()).select(
        "table_name", "status"
    )
    assert_rows(audit_df, [(status, status) for status in pointers])


def test_register_gaps_are_deduplicated_case_insensitively(spark, site):
    candidate = {"is_pk_pk": 1, "pk_num_fk_columns": 1, "pk_size_class": "SMALL"}
    target_scores = [
        ("AxleReason", 0.5),
        ("AXLEREASON", 0.7),
        ("AxleReason", 0.6),
        ("Filled", 0.6),
        (None, 0.6),
    ]
    for i, (table, score) in enumerate(target_scores):
        site.catalog_row(
            ("d", "s", f"T{i}", "Id"),
            ("d", "s", table, "Id"),
            pk_lookup_score=score,
            **candidate,
        )
    site.rows["lookup_register"] = [
        ("D", "S", "axlereason", "ID", None),
        ("d", "s", "filled", "id", ""),
    ]
    assert_rows(
        stored.summarize_register_gaps(spark, site.written()),
        [
            ("d", "s", "AXLEREASON", "Id", 3, 0.7, 1, False),
            ("d", "s", None, "Id", 1, 0.6, 0, True),
        ],
    )


def test_compares_and_conforms_lookup_copies(spark, site, tmp_path):
    site.branch(
        "a", "Status", "StatusId Name", [["1", "old"], ["1", "Open"], ["2", "Shut"]]
    )
    site.branch("b", "STATUS", "StatusId Name", [["1", "Open"], ["2", None]])
    site.branch("c", "Status", "StatusId Name", [["1", " shut "], ["9", "Open"]])
    site.branch("b", "Ticket", "No STATUSID", ["x1", "y2"])
    site.branch("c", "Ticket", "No StatusId", ["x1", "y2", "z"])
    site_dir = site.written()
    assert_rows(
        branches.compare_lookup_copies(spark, site_dir).drop("lookup_name", "n_copies"),
        [
            (2, "2", "relabelled", None, "Shut", 2),
            (3, "1", "relabelled", " shut ", "Open", 3),
            (3, "2", "missing", None, "Shut", 2),
            (3, "9", "extra", "Open", "Open", 1),
        ],
    )
    df = branches.conform_lookup_copies(spark, site_dir, tmp_path / "out").select(
        "row_id", "code", "master_id"
    )
    assert_rows(df, [(7, "1", 1), (8, "2", None), (9, "1", 2), (10, "2", None)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "masters")),
        [("status", "open", 1), ("status", "shut", 2)],
    )


def test_composite_links_match_on_all_key_columns(spark, site):
    site.branch("a", "Leg", "LegNo TripId", ["1x", "2y"], key=(2, 1))
    site.branch("b", "Leg", "TripId LegNo", ["z9"], key=(1, 2))
    site.branch(
        "c",
        "Ticket",
        "OriginTripId LegNo PriorLegNo",
        ["x12", "y21", ["x", None, "1"]],
        key=(),
    )
    site.branch("b", "Ticket", "TripId LegNo", ["x1"], key=())
    site.rows["branch_foreign_keys"] = [
        (1, 4, [1, 2], 1),
        (2, 4, [1, 2], 1),
        (3, 4, [1, 2], 99),
        (4, 3, [1, 3], 1),
    ]
    assert_rows(
        branches.link_composite_keys(spark, site.written()),
        [
            (3, "1,2", 1, 2, 2, True, False),
            (3, "1,3", 1, 3, 1, False, True),
            (4, "1,2", 1, 1, 1, False, True),
        ],
    )
