"""Generate small synthetic input tables with frequent ties, nulls, duplicates and unusual identifiers.

Values are sampled from low-cardinality pools to force collisions. The malformed JSON and
unparseable numbers are intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from keyatlas.schemas import INPUT_SCHEMAS

DATABASES = ["FreightCore", "DepotOps", "Sandbox"]
SCHEMAS = ["common", "Yard", "v2.sales", "Öl", "old dock"]
TABLES = [
    "Dock",
    "DockType",
    "dock_type",
    "Dépôt",
    "Lane`s Status",
    "倉庫",
    "Trip",
    "_",
    "Pay]Code",
]
COLUMNS = [
    "Id",
    "DockId",
    "DockTypeID",
    "dock_type_id",
    "OriginDockId",
    "DépôtId",
    "TripId",
    "Paid",
    "Code",
    "Name",
]
VALUES = [
    None,
    "",
    "-1",
    "a",
    "A",
    "a ",
    " a",
    "é",
    "😀",
    "line\nbreak",
    "null",
    *map(str, range(12)),
]
NUMERALS = [
    None,
    "",
    "0",
    "7",
    "7.0",
    " 7\t",
    "0.7E+1",
    "9",
    "12.5",
    "-1",
    "nan",
    "10000",
    "10001",
    "2e6",
    "1e30",
]
SCORES = [None, float("nan"), 0.49, 0.5, 0.55, 0.6, 0.6, 0.74, 0.75, 1.0]
START_TIME = datetime(2025, 1, 25, tzinfo=UTC)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = INPUT_SCHEMAS[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_site(
    folder: Path, tables: dict[str, list[tuple]], skip: str | None = None
) -> str:
    """Write every input table except ``skip`` to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS.keys() - {skip}:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


class EdgeCaseSite:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables = {name: [] for name in INPUT_SCHEMAS}
        self._ids = count(5_000_000_000)
        for schema_id, (database, schema) in enumerate(product(DATABASES, SCHEMAS)):
            self.tables["cat_schemas"].append((schema_id, database, schema))
            for table in self.random.sample(TABLES, 0 if schema_id == 4 else 7):
                self._add_table(schema_id, (database, schema, table))
        for object_id in (1, 2, 3):
            self._add_unknown_table(object_id)
        self._add_bridge()
        self._add_stored_catalog()
        self._add_loads()
        for rows in self.tables.values():
            self.random.shuffle(rows)
        for database, schema in product(["Ferry", "FERRY"], SCHEMAS[:3]):
            self._add_branch(database, schema)

    def _add_branch(self, database: str, schema: str) -> None:
        def add_branch_table(
            name: str, columns: dict[str, int | None], rows: list[list]
        ) -> int:
            object_id = next(self._ids)
            row_count = self._pick(*[5] * 6, 10_000, 10_001, None)
            self.tables["branch_tables"].append(
                (object_id, database, schema, name, row_count)
            )
            for column_id, (column, pk_ordinal) in enumerate(columns.items(), 1):
                self.tables["branch_columns"].append(
                    (object_id, column_id, column, "varchar", pk_ordinal)
                )
            for cells in [*rows, *rows[:2], []]:
                self.tables["branch_rows"].append(
                    (next(self._ids), object_id, cells, self._pick(None, self._time()))
                )
            return object_id

        def generate_rows(n: int, *choices: list) -> list[list]:
            return [
                [self._pick(*values) for values in choices]
                for _ in range(self._pick(0, n, n, n, n))
            ]

        codes = [None, "", "1", "1 ", "2", "3", "4"]
        key_values = ["1", "1,2", "", "x" * 80]
        labels = [None, "", " ", "Open", "Open", " open ", "\topen", "Évité", "x" * 100]
        for name in ("FareStatus", "fare_status", "Deck"):
            columns = {
                self._pick("StatusId", "STATUSID", "CodeName"): 1,
                "Label": None,
                "Name": None,
            }
            add_branch_table(
                self._pick(name, name.upper()),
                columns,
                generate_rows(6, codes, labels, labels),
            )
        primary_key = self._pick(
            {"TripId": 1, "LegNo": 2}, {"TRIPID": 2, "LegNo": 1}, {"Id": 1, "No": 1}
        )
        leg_id = add_branch_table(
            "Leg", primary_key, generate_rows(40, key_values, key_values)
        )
        columns = {
            "TripId": self._pick(1, None),
            "LegNo": self._pick(2, None),
            "PriorLegNo": None,
            "StatusId": None,
        }
        ticket_id = add_branch_table(
            "Ticket",
            columns,
            generate_rows(
                8, key_values, [*key_values, None], [*key_values, "9"], codes
            ),
        )
        foreign_keys = [
            ([1, 2], leg_id),
            ([1, 2], leg_id),
            ([3, 1], leg_id),
            ([1, 1], leg_id),
            ([1, 9], leg_id),
            ([4], leg_id),
            ([1, 2], 7),
        ]
        for column_ids, target_id in self.random.sample(foreign_keys, 4):
            self.tables["branch_foreign_keys"].append(
                (next(self._ids), ticket_id, column_ids, target_id)
            )

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _misspell(self, names: tuple[str, ...]) -> tuple:
        return tuple(
            self._pick(*[name] * 16, name.upper(), name.lower(), f"\xa0{name}\t", None)
            for name in names
        )

    def _time(self) -> datetime:
        return START_TIME + timedelta(
            days=self._pick(0, 1, 2, 7, 8, 28), microseconds=self._pick(0, 0, 1, -1)
        )

    def _add_table(self, schema_id: int, names: tuple[str, str, str]) -> None:
        object_id = next(self._ids)
        n_columns = self.random.randint(2, 6)
        columns = dict(
            zip(
                self.random.sample(range(1, 8), n_columns),
                self.random.sample(COLUMNS, n_columns),
                strict=True,
            )
        )
        for column_id, name in columns.items():
            type_name = self._pick("int", "int", "int", "varchar", "xml")
            declared_target = object_id if column_id == 3 else None
            self.tables["cat_columns"].append(
                (object_id, column_id, name, type_name, declared_target)
            )
            self._add_register_entries((*names, name))
        for index_id, constraint_type in ((1, "UQ"), (2, self._pick("PK", "PK", "UQ"))):
            self.tables["cat_key_constraints"].append(
                (next(self._ids), object_id, constraint_type, index_id)
            )
            for ordinal, column_id in enumerate(
                self.random.sample([*columns, 9], self._pick(1, 1, 1, 2)), 1
            ):
                self.tables["cat_index_columns"].append(
                    (object_id, index_id, column_id, ordinal)
                )
        for partition_number in range(self._pick(0, 1, 1, 1, 1, 2)):
            row_count = self._pick(0, *[20] * 5, 10_000, 1_000_000, 5_000_000_000)
            self.tables["cat_partitions"].append(
                (object_id, self._pick(0, 1, 1, 1, 1, 2), partition_number, row_count)
            )
        for _ in range(self._pick(0, 1, 2, 3)):
            self._add_registry_entry(names)
        self._add_rows(
            object_id,
            (
                1500
                if not self.tables["cat_tables"]
                else self._pick(0, 1, 4, 12, 30, 30, 300)
            ),
        )
        self.tables["cat_tables"].append((object_id, schema_id, names[2]))

    def _add_rows(self, object_id: int, n_rows: int) -> None:
        value_generators = [
            lambda i: str(i),
            lambda i: str(i % 4),
            lambda i: str(i % 20),
            lambda i: str(i // 20),
            lambda i: str(i // 4 % 5),
            lambda i: None if i % 7 == 0 else "ab"[i % 2],
            lambda i: "x" if i == 299 else "ab"[i % 2],
            lambda i: self._pick(*VALUES),
        ]
        column_generators = self.random.choices(value_generators, k=7)
        has_short_rows = self._pick(True, False, False, False)
        for i in range(n_rows):
            cells = [generate(i) for generate in column_generators][
                : self._pick(7, 7, 7, 3, 0) if has_short_rows else 7
            ]
            for _ in range(self._pick(1, 1, 1, 2)):
                row = (
                    next(self._ids),
                    object_id,
                    cells,
                    self._pick(None, self._time()),
                    self._time(),
                )
                self.tables["source_rows"].append(row)

    def _add_unknown_table(self, object_id: int) -> None:
        """Add a view. Views 1 and 2 have the same distinct rows; view 3 has similar-looking but different rows."""
        self.tables["cat_columns"].append((object_id, 1, "ViewId", "int", None))
        for cells in (
            [["a", None], [], ["a,b"]] * object_id
            if object_id < 3
            else [["a", "null"], [], ["a", "b"]]
        ):
            self.tables["source_rows"].append(
                (next(self._ids), object_id, cells, None, self._time())
            )

    def _add_bridge(self) -> None:
        """Add two tables and a bridge table whose composite key references both, in reverse column order."""
        for object_id, entities in (
            (11, ["Gate"]),
            (12, ["Bay"]),
            (13, ["Gate", "Bay"]),
        ):
            self.tables["cat_tables"].append((object_id, 0, "".join(entities)))
            self.tables["cat_key_constraints"].append((object_id, object_id, "PK", 1))
            for column_id, entity in enumerate(entities, 1):
                self.tables["cat_columns"].append(
                    (object_id, column_id, f"{entity}Id", "int", None)
                )
                self.tables["cat_index_columns"].append(
                    (object_id, 1, column_id, len(entities) + 1 - column_id)
                )

    def _add_registry_entry(self, names: tuple[str, str, str]) -> None:
        config = dict(
            zip(
                ("database_name", "schema_name", "table_name"),
                self._misspell(names),
                strict=True,
            )
        )
        config["table_name"] = self._pick(
            *[config["table_name"]] * 15, 7, True, "", "[x]", [names[2]], {"n": 1}
        )
        payload = json.dumps(config)
        payload = self._pick(
            *[payload] * 20,
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            str(config),
            None,
        )
        entry = (
            self._pick(*["sqlserver"] * 9, "SqlServer", None),
            "extraction",
            self._pick(*[True] * 6, False, None),
        )
        self.tables["ingest_registry"] += [(*entry, payload)] * self._pick(1, 1, 2)

    def _add_register_entries(self, names: tuple[str, ...]) -> None:
        for _ in range(self._pick(0, 0, 1, 3)):
            self.tables["lookup_register"].append(
                (*self._misspell(names), self._pick(None, "", "Id, Name"))
            )

    def _add_stored_catalog(self) -> None:
        columns = list(
            product(
                ["Rail", "RAIL"],
                ["a", "a.b"],
                ["Dock", "Two\r\nLines", "é", "Z"],
                COLUMNS,
            )
        )
        for names in columns:
            pk_reference = self._pick(
                (None,) * 4, names, *[self._misspell(self._pick(*columns[:40]))] * 3
            )
            row = (
                *names,
                self._pick(0, 1, 1, None),
                self._pick(5, 9, None),
                self._pick(5, 9, None),
                self._time(),
                *pk_reference,
                self._pick(1, 1, 1, 0, None),
                self._pick(3, None),
                3,
                self._pick(START_TIME, None),
                self._pick(0, 1, 2, 2, None),
                self._pick(*["SMALL", "MEDIUM"] * 3, "LARGE", "small", None),
                self._pick(0, 1, None),
                1.0,
                self._pick(*SCORES),
            )
            self.tables["stored_catalog"] += [row] * self._pick(1, 1, 3)

    def _add_loads(self) -> None:
        load_times = [START_TIME + timedelta(days=7.3 * week) for week in range(6)]
        for names in product(
            ["Harbor", "HARBOR"],
            ["a", "b", None],
            TABLES[:3],
            ["DockId", "DOCKID", "TripId"],
        ):
            measures = ["0", "7", "7"]
            for load_time in load_times:
                for _ in range(self._pick(0, 1, 1, 1, 2)):
                    measures[0] = self._pick(
                        *[measures[0]] * 6, "1", "1.0", "0", "2", None
                    )
                    measures[1:] = (
                        self._pick(previous, previous, self._pick(*NUMERALS))
                        for previous in measures[1:]
                    )
                    self.tables["profile_loads"].append((*names, *measures, load_time))
        for bill_id, extracted_at in product(range(30), load_times):
            bill = (
                bill_id,
                self._pick("g", "G", "g ", None),
                self._pick(1, 1, 1, None),
                2,
                None,
                self._pick(1, 1, 2),
                3,
                Decimal(9 * 10**19 + self._pick(0, 1)),
                self._pick(b"", b"\0", b"\xff", None),
                self._pick(True, None),
                None,
                Decimal("1.50"),
                None,
                extracted_at,
            )
            self.tables["carrier_bills"] += [bill] * self._pick(0, 1, 2)
