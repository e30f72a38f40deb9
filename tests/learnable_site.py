"""Small synthetic input tables with a pattern a model can learn, plus edge-case rows it must tolerate.

Each schema has registered lookup tables and larger tables that reference them under various column names.
Only some of the references are declared as foreign keys.
"""

import random
from itertools import count

from keyatlas.schemas import INPUT_SCHEMAS
from tests.odd_site import START_TIME, VALUES

SUBJECTS = ["Dock", "Dépôt", "Lane", "Crate", "倉庫", "Trip", "Toll", "Berth"]


class LearnableSite:
    def __init__(self, seed: int, n_schemas: int = 30):
        self.random = random.Random(seed)
        self.tables = {name: [] for name in INPUT_SCHEMAS}
        self._ids = count(1)
        for schema_id in range(n_schemas):
            self.tables["cat_schemas"].append((schema_id, "Port", f"s{schema_id}"))
            for subject in self.random.sample(SUBJECTS, 4):
                self._add_subject(schema_id, subject)

    def add_common_lookup(self, name: str, declared_in: range) -> tuple[int, list[int]]:
        """Add a lookup in a shared schema, referenced through an opaque column name by one table in each other schema.

        Return the object ids of the lookup and of the referencing tables.
        """
        common_schema = (99, "Port", "common")
        schema_ids = [
            schema[0]
            for schema in self.tables["cat_schemas"]
            if schema != common_schema
        ]
        self.tables["cat_schemas"] = list(
            dict.fromkeys([*self.tables["cat_schemas"], common_schema])
        )
        codes = [f"{name[0]}{i}" for i in range(8)]
        lookup_id = self._add_table(
            99, name, [("Code", "int", None)], [[code] for code in codes], len(codes)
        )
        rows = [[f"{name}{i}", self.random.choice(codes)] for i in range(30)]

        def add_referencing_table(schema_id: int) -> int:
            columns = [
                ("Id", "int", None),
                ("Col2", "int", lookup_id if schema_id in declared_in else None),
            ]
            return self._add_table(schema_id, f"Uses{lookup_id}", columns, rows, 50_000)

        return lookup_id, list(map(add_referencing_table, schema_ids))

    def _add_subject(self, schema_id: int, subject: str) -> None:
        choice = self.random.choice
        lookup_name = subject + choice(["Type", "_status", "Kind"])
        first_code = self.random.randrange(1, 9000)
        codes = [str(first_code + i) for i in range(choice([4, 9]))]
        key_column = choice(["Id", "Code", f"{lookup_name}Id"])
        columns = [(key_column, "int", None), ("Name", "nvarchar", None)]
        lookup_id = self._add_table(
            schema_id,
            lookup_name,
            columns,
            [[code, f"label of {code}"] for code in codes],
            len(codes),
        )
        for payload in choice(
            [["Name"], ["Name"], ["", None], ["Name", "Name"], [None]]
        ):
            self.tables["lookup_register"].append(
                ("PORT", f"s{schema_id}", lookup_name.lower(), key_column, payload)
            )

        fk_column = choice(
            [f"{lookup_name}Id", f"Origin{lookup_name}Id", f"{lookup_name}Ref", "Col7"]
        )
        columns = [
            (f"{subject}Id", "int", None),
            (fk_column, "int", choice([lookup_id, lookup_id, None])),
            ("Amount", "decimal", None),
            (f"{subject}Date", "date", None),
            ("Paid", "bit", None),
            ("Unused", "int", None),
        ]
        rows = [
            [
                str(10**5 * first_code + i),
                choice([*codes, None]),
                f"{choice(range(99))}.50",
                f"2025-01-1{i % 9}",
                str(i % 2),
            ]
            for i in range(choice([0, *[30] * 19]))
        ]
        self._add_table(schema_id, subject, columns, rows, 50_000)

    def _add_table(
        self,
        schema_id: int,
        name: str,
        columns: list[tuple],
        rows: list[list],
        row_count: int,
    ) -> int:
        object_id = next(self._ids)
        self.tables["cat_tables"].append((object_id, schema_id, name))
        self.tables["cat_columns"] += [
            (object_id, column_id, *column)
            for column_id, column in enumerate(columns, 1)
        ]
        self.tables["cat_key_constraints"].append((next(self._ids), object_id, "PK", 1))
        self.tables["cat_index_columns"].append((object_id, 1, 1, 1))
        if self.random.random() < 0.9:
            self.tables["cat_partitions"].append((object_id, 1, 1, row_count))
        edge_case_rows = (
            [rows[0], [], [None, self.random.choice(VALUES)]] if rows else []
        )
        self.tables["source_rows"] += [
            (next(self._ids), object_id, cells, None, START_TIME)
            for cells in rows + edge_case_rows
        ]
        return object_id
