"""Row count validation and per-step row count metrics."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyatlas.functions.names import qualified_name
from keyatlas.operators.frames import iter_name_lines, union_all
from keyatlas.schemas import TABLE_NAMES

log = logging.getLogger(__name__)


class InsufficientRowsError(RuntimeError):
    """Raised when a check finds fewer rows than required."""


class StepCounts(dict[str, int]):
    """Output row counts for each step of a run, observed during writes to avoid an extra scan."""

    def record(self, **counts: int) -> None:
        for step, n_rows in counts.items():
            log.info("Step %s: %d rows", step, n_rows)
        self.update(counts)

    def written(
        self,
        write: Callable[[DataFrame], DataFrame],
        frame: DataFrame,
        **counts: Column,
    ) -> DataFrame:
        """Return ``write(frame)`` and record the ``counts`` aggregates. ``write`` must fully evaluate ``frame``."""
        observation = Observation()
        result = write(
            frame.observe(
                observation,
                *(F.zeroifnull(count).alias(step) for step, count in counts.items()),
            )
        )
        self.record(**observation.get)
        return result


def count_rows(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in ``label_col`` and its row count in ``n_rows``."""
    return union_all(
        frame.agg(F.lit(name).alias(label_col), F.count("*").alias("n_rows"))
        for name, frame in frames.items()
    )


def count_steps(frame: DataFrame, **counts: Column) -> DataFrame:
    """Compute the ``counts`` aggregates in one pass over ``frame`` and return a ``(step, n_rows)`` row for each."""
    totals = frame.agg(
        *(F.zeroifnull(count).alias(step) for step, count in counts.items())
    )
    return totals.unpivot([], list(counts), "step", "n_rows")


def check_landed_rows(tables: DataFrame, rows: DataFrame, min_rows: int) -> DataFrame:
    """Check whether each table has at least ``min_rows`` landed rows. Empty tables always fail."""
    min_rows = max(min_rows, 1)
    landed_count = F.zeroifnull("count")
    return tables.join(rows.groupBy("object_id").count(), "object_id", "left").select(
        "object_id",
        qualified_name(TABLE_NAMES).alias("name"),
        F.least(landed_count, F.lit(min_rows)).alias("rows_returned"),
        (landed_count >= min_rows).alias("passed"),
    )


def require_passed(results: DataFrame) -> None:
    """If any checks in ``results`` failed, log them and raise an ``InsufficientRowsError`` listing them."""
    failure_message = F.format_string("%s (%d rows)", "name", "rows_returned")
    lines = list(iter_name_lines(results.filter(~F.col("passed")), failure_message))
    for line in lines:
        log.error("Too few rows: %s", line)
    if lines:
        raise InsufficientRowsError(f"Too few rows: {', '.join(lines)}")
