"""Normalize JSON chat records with different layouts into canonical turns, using only built-in Spark functions.

A record's nested field paths, such as ``messages[].role``, are hashed into a schema fingerprint. The fingerprint
selects a ``Layout``, which maps fields to turns. To support a new dataset, declare a new layout.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.batches import unused_name, with_struct_fields
from keyatlas.operators.frames import with_column_computed_once

# Matches scalar types in a variant schema string such as ``OBJECT<id: DECIMAL(2,1), tags: ARRAY<STRING>>``.
_VALUE_TYPE = r"[A-Z_]+(\(\d+,\d+\))?(?=[,>]|$)"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed ``role``. Its text is the non-empty field values, separated by blank lines.

    The turn is omitted if it has no required fields and its text is empty.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_text_at(record, path), F.lit("")) for path in self.paths),
        )
        return F.filter(
            F.array(_turn(F.lit(self.role), text)),
            lambda turn: (turn.text != "") | bool(self.required),
        )

    @property
    def paths(self) -> tuple[str, ...]:
        return self.required + self.optional


@dataclass(frozen=True)
class TurnList:
    """Maps each element of the array at ``path`` to a turn, using the field paths ``role`` and ``text``.

    ``aliases`` maps layout-specific role names to canonical ones. Unmapped roles pass through unchanged.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional = ()

    def turns(self, record: Column) -> Column:
        def extract_turn(element: Column) -> Column:
            role = _text_at(element, self.role)
            return _turn(
                F.coalesce(_map_lookup(self.aliases, role), role),
                _text_at(element, self.text),
            )

        return F.transform(_get(record, self.path, "array<variant>"), extract_turn)

    @property
    def required(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"


@dataclass(frozen=True)
class Layout:
    name: str
    parts: tuple[Turn | TurnList, ...]

    def path_sets(self) -> Iterable[set[str]]:
        """Yield this layout's set of field paths for each combination of optional fields."""
        required = [path for part in self.parts for path in part.required]
        optional = [path for part in self.parts for path in part.optional]
        for size in range(len(optional) + 1):
            for subset in combinations(optional, size):
                yield {
                    prefix
                    for path in (*required, *subset)
                    for prefix in _with_ancestors(path)
                }


_SYSTEM = Turn("system", optional=("system", "system_prompt"))
LAYOUTS = (
    Layout("messages", (_SYSTEM, TurnList("messages", "role", "content"))),
    Layout("message_parts", (_SYSTEM, TurnList("messages", "role", "content[].text"))),
    Layout(
        "from_value",
        (
            _SYSTEM,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout(
        "content_parts",
        (_SYSTEM, TurnList("contents", "role", "parts[].text", {"model": "assistant"})),
    ),
    Layout("dialog", (_SYSTEM, TurnList("dialog.turns", "author.role", "text"))),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Turn("user", ("instruction",), ("input",)),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM,
            Turn("user", ("instruction",), ("context",)),
            Turn("assistant", ("response",)),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "question",
        (
            _SYSTEM,
            Turn("user", ("question",), ("context",)),
            Turn("assistant", ("answer",)),
        ),
    ),
)


def to_canonical_turns(
    records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON column ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``).

    The fingerprint only includes paths declared by some layout, so it ignores ids, other extra fields and field
    order. Null fields count as present; a null role or text becomes an empty string. If two layouts have the same
    fingerprint, the first takes precedence.

    Null, malformed and unmatched records are kept, with null ``layout`` and ``turns``. Their fingerprint covers
    all their paths (or is null if there is no valid JSON), so grouping those rows by fingerprint shows which
    layouts are missing. Existing columns with the output names are replaced. No shuffle is required.
    """
    path_sets = [
        (layout.name, paths) for layout in layouts for paths in layout.path_sets()
    ]
    layout_by_fingerprint = {
        _fingerprint(paths): name for name, paths in reversed(path_sets)
    }
    parsed_col = unused_name(records, "_parsed")
    records = with_column_computed_once(records, parsed_col, F.try_parse_json(record))

    known_paths = sorted(set().union(*(paths for _, paths in path_sets)))
    present_paths = F.concat_ws(
        "\n",
        *(F.when(_has_path(F.col(parsed_col), path), path) for path in known_paths),
    )
    records = with_column_computed_once(
        records, "fingerprint", F.sha2(present_paths, 256)
    )
    layout = _map_lookup(layout_by_fingerprint, F.col("fingerprint"))
    turns = reduce(
        lambda acc, candidate: F.when(
            layout == candidate.name, _turns(candidate, F.col(parsed_col))
        ).otherwise(acc),
        layouts,
        F.lit(None),
    )
    all_paths = F.regexp_replace(F.schema_of_variant(parsed_col), _VALUE_TYPE, "")
    fingerprint = F.when(layout.isNull(), F.sha2(all_paths, 256)).otherwise(
        F.col("fingerprint")
    )
    result = F.struct(
        fingerprint.alias("fingerprint"), layout.alias("layout"), turns.alias("turns")
    )
    return with_struct_fields(records, result).drop(parsed_col)


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain(*mapping.items()))).cast("map<string, string>"),
        key,
    )


def _fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _with_ancestors(path: str) -> list[str]:
    return [path[: segment.end()] for segment in re.finditer(r"[^.\[\]]+", path)]


def _turns(layout: Layout, record: Column) -> Column:
    return F.concat(*(part.turns(record) for part in layout.parts))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _get(variant: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(variant, f"$.{path}", data_type)


def _has_path(variant: Column, path: str) -> Column:
    """Check whether ``path`` exists. Within an array, it must exist in at least one element."""
    head, _, rest = path.partition("[].")
    if not rest:
        return _get(variant, path, "variant").isNotNull()
    return F.exists(
        _get(variant, head, "array<variant>"), lambda element: _has_path(element, rest)
    )


def _text_at(variant: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating array elements. A plain string is accepted in place of an array."""
    head, _, rest = path.partition("[].")
    plain_text = F.coalesce(_get(variant, head, "string"), F.lit(""))
    if not rest:
        return plain_text
    parts = F.transform(
        _get(variant, head, "array<variant>"), lambda element: _text_at(element, rest)
    )
    return F.coalesce(F.array_join(parts, ""), plain_text)
