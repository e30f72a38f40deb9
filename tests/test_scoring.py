"""Test profile linking, scoring and labelling against hand-computed results."""

import pytest

from keyatlas.operators.linking import link_profile
from keyatlas.operators.pointers import fill_owner_key, fill_owner_table, propagate
from keyatlas.operators.scoring import key_metrics, label_lookups, score_profile
from keyatlas.rules import COMPUTED_SCORE_LABELS
from keyatlas.schemas import METRICS, PROFILE, SCORED_CATALOG
from keyatlas.scratch import materialize
from tests.support import assert_rows, day, create_df, collect_rows

# Maps (table name, row count) to the distinct count of each key column, with the primary key first.
ENTITY_TABLES = {
    ("Audit", 7_210_807): {"AuditId": 7_210_807, "SaleId": 96_648, "RouteId": 94_076},
    ("Place", 19_211_293): {"PlaceId": 19_211_293, "PostalId": 75_718, "CellId": 0},
    ("Bill", 496_334): {
        "BillId": 496_334,
        "GUID": 7_501,
        "RouteId": 449_266,
        "StageId": 7,
    },
}
UNREFERENCED_KEY_SCORE = 0.19030899869919438


@pytest.fixture(scope="module")
def entity_catalog(spark):
    rows = [
        (
            "db",
            "dbo",
            table,
            column,
            int(column == f"{table}Id"),
            n_rows,
            n_distinct,
            day(1),
        )
        for (table, n_rows), columns in ENTITY_TABLES.items()
        for column, n_distinct in columns.items()
    ]
    return materialize(
        label_lookups(
            propagate(score_profile(link_profile(create_df(spark, PROFILE, rows))))
        )
    )


def test_unreferenced_keys_are_not_lookups(entity_catalog):
    assert_rows(
        entity_catalog.filter("is_pk = 1").select("column_name_pk", *METRICS),
        [
            ("AuditId", 1, "LARGE", 0, 1.0, UNREFERENCED_KEY_SCORE),
            ("PlaceId", 1, "LARGE", 0, 1.0, UNREFERENCED_KEY_SCORE),
            ("BillId", 1, "MEDIUM", 0, 1.0, UNREFERENCED_KEY_SCORE),
        ],
    )
    assert set(collect_rows(entity_catalog, "is_lookup_flag", "lookup_class")) == {
        (False, "OTHER")
    }


def test_unlinked_column_does_not_fall_back_to_owner_key(entity_catalog):
    assert set(
        collect_rows(entity_catalog.filter("is_pk = 0"), *SCORED_CATALOG.names[8:])
    ) == {(None,) * 13}


def test_explicit_fill_uses_owner_table_and_key(entity_catalog):
    def select_postal_row(catalog_df):
        fields = (
            "table_name_pk",
            "column_name_pk",
            "total_rows_pk",
            "load_ts_pk",
            "pk_lookup_score",
        )
        return catalog_df.filter("column_name = 'PostalId'").select(*fields)

    assert_rows(
        select_postal_row(fill_owner_table(entity_catalog)),
        [("Place", None, None, None, None)],
    )
    assert_rows(
        select_postal_row(fill_owner_table(entity_catalog, True)),
        [("Place", "PlaceId", None, None, None)],
    )
    assert_rows(
        select_postal_row(fill_owner_key(entity_catalog)),
        [("Place", "PlaceId", 19_211_293, None, UNREFERENCED_KEY_SCORE)],
    )


def test_linking_prefers_unique_key_then_same_schema_then_name_order(spark):
    rows = [
        ("db", "z", "Trip", "dockid", 0, 9, 2),
        ("db", "z", "Repeats", "DockId", 1, 9, 3),
        ("db", "b", "Unique", "DockID", 1, 3, 3),
        ("db", "c", "Unique", "DockId", 1, 3, 3),
        ("db", "z", "Trip", "LaneId", None, 9, 2),
        ("db", "z", "Near", "LaneId", 1, None, None),
        ("db", "a", "Far", "LaneId", 1, 4, 3),
        ("db", "z", "Trip", "GateId", 0, 9, 2),
        ("DB", "z", "Gate", "GateId", 1, 3, 3),
    ]
    linked_df = link_profile(
        create_df(spark, PROFILE, [(*row, day(1)) for row in rows])
    )
    assert_rows(
        linked_df.filter("table_name = 'Trip'").select(
            "column_name", "schema_name_pk", "table_name_pk"
        ),
        [("dockid", "b", "Unique"), ("LaneId", "z", "Near"), ("GateId", None, None)],
    )


def test_size_limits_are_inclusive_and_nulls_do_not_add_to_score(spark):
    sizes = [None, 0, 10_000, 10_001, 1_000_000, 1_000_001]
    rows = [("db", "s", f"Type{n}", "Id", 1, n, n, day(1)) for n in sizes]
    metrics_df = key_metrics(link_profile(create_df(spark, PROFILE, rows)))
    score_with_name_bonus = UNREFERENCED_KEY_SCORE + 0.2
    assert_rows(
        metrics_df.select(
            "table_name_pk", "pk_size_class", "pk_avg_fk_ratio", "pk_lookup_score"
        ),
        [
            ("TypeNone", None, None, score_with_name_bonus - 0.1),
            ("Type0", "SMALL", None, score_with_name_bonus + 0.3),
            ("Type10000", "SMALL", 1.0, score_with_name_bonus + 0.4),
            ("Type10001", "MEDIUM", 1.0, score_with_name_bonus),
            ("Type1000000", "MEDIUM", 1.0, score_with_name_bonus),
            ("Type1000001", "LARGE", 1.0, score_with_name_bonus),
        ],
    )


ELIGIBLE_ROW = {
    "is_pk_pk": 1,
    "pk_num_fk_columns": 1,
    "pk_size_class": "MEDIUM",
    "pk_lookup_score": 0.9,
}
LABEL_CASES = [
    ({"pk_lookup_score": 0.49}, False, "OTHER"),
    ({"pk_lookup_score": 0.5}, False, "CANDIDATE"),
    ({"pk_lookup_score": 0.59}, False, "CANDIDATE"),
    ({"pk_lookup_score": 0.6}, True, "CANDIDATE"),
    ({"pk_lookup_score": 0.74}, True, "CANDIDATE"),
    ({"pk_lookup_score": 0.75}, True, "STRONG"),
    ({"pk_lookup_score": None}, False, "OTHER"),
    ({"pk_lookup_score": float("nan")}, False, "OTHER"),
    ({"pk_size_class": "LARGE"}, False, "OTHER"),
    ({"pk_size_class": "small"}, False, "OTHER"),
    ({"pk_num_fk_columns": 0}, False, "OTHER"),
    ({"is_pk_pk": None}, False, "OTHER"),
]


def test_labelling_respects_cutoffs_and_is_idempotent(spark):
    labelled_df = label_lookups(
        create_df(
            spark,
            SCORED_CATALOG,
            [ELIGIBLE_ROW | overrides for overrides, *_ in LABEL_CASES],
        )
    )
    for catalog_df in (labelled_df, label_lookups(labelled_df)):
        assert len(catalog_df.columns) == 23
        assert collect_rows(catalog_df, "is_lookup_flag", "lookup_class") == [
            case[1:] for case in LABEL_CASES
        ]


def test_computed_score_labels_tolerate_floating_point_error(spark):
    catalog_df = create_df(
        spark, SCORED_CATALOG, [ELIGIBLE_ROW | {"pk_lookup_score": 0.75 - 1e-15}]
    )
    assert collect_rows(label_lookups(catalog_df), "lookup_class") == [("CANDIDATE",)]
    assert collect_rows(
        label_lookups(catalog_df, COMPUTED_SCORE_LABELS), "lookup_class"
    ) == [("STRONG",)]
