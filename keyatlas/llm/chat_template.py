"""Writing canonical turns as one training text with a loss mask, and reading both back, with built-in functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.batches import unused_name, with_struct_fields
from keyatlas.operators.frames import with_column_computed_once


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``role_open``, the role, ``role_close``, the text and ``turn_end``.

    No text or role can pose as a control string, be it one of these three or one that a tokenizer has ``reserved``:
    a backslash is put after its first character, and every backslash of the text is doubled.
    """

    role_open: str = "<|"
    role_close: str = "|>\n"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters, and no backslash."
            )
        for marker in (self.role_close, self.turn_end):
            if any(marker.startswith(marker[cut:]) for cut in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so the end of a text could be taken for its start."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_open, self.role_close, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        firsts = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), "|".join([r"\\", *firsts]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The turns that ``formatted`` was made from."""

        def read(piece: Column) -> Column:
            parts = F.split(
                F.substr(piece, F.lit(len(self.role_open) + 1)),
                re.escape(self.role_close),
                2,
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), read
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped."""
        masked = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescape(F.array_join(masked, ""))


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate(), turns: str = "turns"
) -> DataFrame:
    """Add the ``formatted`` text of each list of turns, and the loss mask as ``loss_spans`` (``start``, ``end``).

    The spans are in code points, end exclusive, and cover just the texts of the trained role. A null role or text
    is written as empty. No turns give an empty text, and a null list gives nulls. Every row is kept, columns with
    the new names are replaced, and nothing is shuffled.
    """

    def piece(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.role_open),
                template.escape(turn.role),
                F.lit(template.role_close),
            ).alias("head"),
            template.escape(turn.text).alias("body"),
            turn.role.eqNullSafe(template.trained_role).alias("trained"),
        )

    def advance(done: Column, piece: Column) -> Column:
        start = done["length"] + F.length(piece["head"])
        end = start + F.length(piece.body)
        spans = F.when(
            piece.trained,
            F.array_append(
                done.spans, F.struct(start.alias("start"), end.alias("end"))
            ),
        )
        return F.struct(
            (end + len(template.turn_end)).alias("length"),
            spans.otherwise(done.spans).alias("spans"),
        )

    pieces = unused_name(chats, "_pieces")
    chats = with_column_computed_once(chats, pieces, F.transform(turns, piece))
    written = F.transform(
        pieces,
        lambda piece: F.concat(piece["head"], piece.body, F.lit(template.turn_end)),
    )
    nothing = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start int, end int>>").alias("spans"),
    )
    loss_spans = F.aggregate(pieces, nothing, advance, lambda done: done.spans)
    result = F.struct(
        F.array_join(written, "").alias("formatted"), loss_spans.alias("loss_spans")
    )
    return with_struct_fields(chats, result).drop(pieces)
