"""Test column functions against Python reference implementations. All malformed input is synthetic."""

import json
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyatlas.functions.compare import any_changed, row_digest
from keyatlas.functions.json_text import json_scalar
from keyatlas.functions.names import (
    backticked,
    is_key_name,
    qualified_name,
    strip_identifier,
    without_table_letter,
)
from keyatlas.functions.numbers import whole_number
from keyatlas.functions.times import later_by_more_than, utc_date, utc_week_start
from tests.support import create_df, collect_rows, session_settings

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def exact_whole_number(text: str | None) -> int | None:
    if text is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        return None
    numerator, denominator = Decimal(text.strip()).as_integer_ratio()
    return numerator if denominator == 1 and -(2**63) <= numerator < 2**63 else None


@few_examples
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[019]{0,4}\.?[005]{0,3}([eE][+-]?[012]{1,2})?", fullmatch=True
        ),
        min_size=40,
    )
)
@example(
    [
        "12",
        " 12 ",
        "\t12\r\n",
        "\v12\f",
        "+12",
        "0012",
        "12.0",
        "12.",
        "1.2E+01",
        "120e-1",
        "-1",
        "-0",
        "0e99",
    ]
)
@example([None, "", " ", ".", "e3", "12.5", "12,00", "1e30", "nan", "inf", "true"])
@example(["0x1F", "1_0", "12d", "١٢", "\xa012", "9007199254740993.0"])
@example(
    [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "9.223372036854775807e18",
    ]
)
@example(
    [
        "12." + "0" * 40 + "1",
        "12." + "0" * 60,
        "0" * 60 + "7",
        "1e-30",
        "0.95",
        "9.5",
        "1e-9999",
        "12\x00",
    ]
)
def test_whole_number_is_exact(spark, texts):
    assert apply_column_function(spark, whole_number, texts) == list(
        map(exact_whole_number, texts)
    )


def test_whole_number_handles_extreme_exponents(spark):
    assert (
        apply_column_function(
            spark, whole_number, ["1e999999999", "1e-999999999", "1e" + "9" * 30]
        )
        == [None] * 3
    )
    assert apply_column_function(
        spark, whole_number, ["0e999999999", "1e0000000002"]
    ) == [0, 100]


def test_whole_number_accepts_numeric_input(spark):
    assert apply_column_function(
        spark, whole_number, [12.0, 12.5, 1e10, float("nan")], "double"
    ) == [12, None, 10**10, None]


def exact_member(document: str | None) -> str | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            document or "",
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    value = parsed.get("a") if isinstance(parsed, dict) else None
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )


JSON_VALUES = [
    "1.50",
    "1e3",
    "-0",
    "01",
    "1.",
    "true",
    "null",
    "NaN",
    '"[x]"',
    r'"é\"1,"',
    '""',
    "[1]",
    '{"a":1}',
]
JSON_TEMPLATES = [
    '{"a":%s}',
    ' {"b": [2, true], "a" : %s\n}\n',
    '{"A":%s}',
    '{"b":{"a":%s}}',
    '{"a":"x","b":%s}',
]
JSON_SUFFIXES = ["", "", "", " x", "}", "]", ",{}", ",{}]"]


@few_examples
@given(
    st.lists(
        st.tuples(*map(st.sampled_from, (JSON_TEMPLATES, JSON_VALUES, JSON_SUFFIXES))),
        min_size=60,
    )
)
def test_json_scalar_is_strict(spark, parts):
    documents = [template % value + suffix for template, value, suffix in parts]
    documents += [
        None,
        "",
        "null",
        "7",
        "{}",
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1,}',
        '{"a":"x',
        '{"a":"x",1:2}',
    ]
    documents += [
        '{"a":1},{"seal":""}]',
        '{"a":{"b":1,"b":2}}',
        '{"_a":1}',
        '{"a":"_"}',
        '""',
        '{"a":"x\\',
    ]
    documents += [
        '{"a":[/],"a":"after an error"}',
        '{"a":"\\x"}',
        '{"a":1}],"b":[1',
        '{"a":"\\0}',
    ]
    documents += [
        '{"a":"tab\there"}',
        '{"a":1,"a":2}',
        json.dumps({"b": 'x\\"' * 20_000, "a": "after a long text"}),
    ]
    assert apply_column_function(
        spark, lambda text: json_scalar(text, "a"), documents
    ) == list(map(exact_member, documents))


def test_strip_identifier_trims_unicode_whitespace(spark):
    names = [
        "\t a b\r\n",
        "\N{NO-BREAK SPACE}a\N{IDEOGRAPHIC SPACE}",
        " ",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]
    assert apply_column_function(spark, strip_identifier, names) == [
        "a b",
        "a",
        "",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]


def test_is_key_name_matches_id_suffix_case_insensitively(spark):
    names = ["DockId", "GUID", "Paid", "id", "Identity", "DockId ", "DockId\n", "Code"]
    assert apply_column_function(spark, is_key_name, names) == [True] * 4 + [False] * 4


def test_only_single_letter_table_prefix_is_removed(spark):
    assert apply_column_function(
        spark, without_table_letter, ["O_CustKey", "doc_id", "a_b_id"]
    ) == ["custkey", "doc_id", "b_id"]


def test_quoting_and_qualifying_handle_special_characters(spark):
    df = create_df(spark, "a string, b string", [("v2.x", None)]).toDF("a.`b", "c d")
    assert collect_rows(df.select(qualified_name(map(backticked, df.columns)))) == [
        ("v2.x.None",)
    ]


def test_any_changed_is_null_safe(spark):
    pairs = [(None, None), (1, 1), (None, 1), (1, None), (1, 2)]
    df = create_df(
        spark,
        "old struct<v: int>, new struct<v: int>",
        [({"v": a}, {"v": b}) for a, b in pairs],
    )
    changed_df = df.select(any_changed(F.col("old"), F.col("new"), ["v"]))
    assert collect_rows(changed_df) == [(False,), (False,), (True,), (True,), (True,)]


def test_row_digest_does_not_collide_on_similar_rows(spark):
    rows = [
        [],
        [None],
        [""],
        ["null"],
        [None, None],
        ["a", "b"],
        ["a,b"],
        ['a","b'],
        ["ab"],
        ["a", "b", None],
    ]
    assert len(
        set(apply_column_function(spark, row_digest, rows * 2, "array<string>"))
    ) == len(rows)


def test_utc_date_and_week_start_ignore_session_time_zone(spark):
    monday = datetime(2025, 1, 6, tzinfo=UTC)
    timestamps = [
        monday,
        monday - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert apply_column_function(spark, utc_date, timestamps, "timestamp") == [
            ts.date() for ts in timestamps
        ]
        week_starts = apply_column_function(
            spark, utc_week_start, timestamps, "timestamp"
        )
    assert week_starts == [date(2025, 1, 6), date(2024, 12, 30), date(1969, 12, 29)]


def test_later_by_more_than_excludes_boundary(spark):
    start = datetime(2025, 1, 6, tzinfo=UTC)
    threshold = timedelta(hours=24)
    timestamps = [start + threshold, start + threshold + timedelta(microseconds=1)]
    assert apply_column_function(
        spark,
        lambda ts: later_by_more_than(ts, F.lit(start), threshold),
        timestamps,
        "timestamp",
    ) == [False, True]
