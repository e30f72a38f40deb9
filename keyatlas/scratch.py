"""Materialize intermediate results to the cluster's shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from keyatlas.jvm import HadoopPath

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyatlas-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/keyatlas/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a new scratch directory as Parquet and return a DataFrame backed by those files.

    Unlike ``checkpoint()``, Parquet gives the optimizer accurate size statistics and supports column pruning.
    The files are deleted by ``release``, when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    return _store(frame, _cleanup.get())


def _store(frame: DataFrame, cleanup: ExitStack | None) -> DataFrame:
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    frame.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    scratch_dir = _materialized_paths[materialized_df] = HadoopPath(spark, path)
    if cleanup:
        cleanup.callback(scratch_dir.delete)
    else:
        scratch_dir.delete_on_exit()
    return materialized_df


def is_materialized(frame: DataFrame) -> bool:
    return frame in _materialized_paths


def release(*frames: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if scratch_dir := _materialized_paths.pop(frame, None):
            scratch_dir.delete()


def materialize_step(
    step_fn: Callable[..., DataFrame], *args, spent: Iterable[DataFrame] = ()
) -> DataFrame:
    """Materialize one loop iteration, ``step_fn(*args)``, then delete its intermediate files and release ``spent``."""
    outer_cleanup = _cleanup.get()
    with scratch_scope():
        result_df = _store(step_fn(*args), outer_cleanup)
    release(*spent)
    return result_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete files materialized in this scope on exit, so they do not accumulate in long-running applications."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
