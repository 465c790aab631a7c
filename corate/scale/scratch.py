"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts lineage, and tells the optimizer its
true size. Each application works in a freshly named subfolder, the only thing ever removed.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from corate.scale.filesystem import resolve_hadoop_path, validate_output_folders

# Logical plan operators that are expensive to recompute.
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"(?m)^[ :+-]*(?:Aggregate|Deduplicate|Join|Window|\w+InArrow) "
)

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corate-"))
    return sc.getCheckpointDir()


@functools.cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/corate-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope ends."""
    parent = _scope.get() or _get_application_folder(spark, get_shared_folder(spark))
    return f"{parent}/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder``, which must not exist yet, or a scratch path if none is given."""
    if folder is None:
        return scratch_path(spark, "output")
    validate_output_folders(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs do not accumulate them."""
    folder = scratch_path(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Write rows as Parquet to a new folder, by default in scratch space, and read them back."""
    spark = rows.sparkSession
    folder = folder or scratch_path(spark, "table")
    rows.write.options(**options).parquet(folder, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame if its plan is expensive to recompute; otherwise return it as is."""
    plan = rows._jdf.queryExecution().analyzed().treeString()
    return materialize(rows) if _EXPENSIVE_OPERATOR_PATTERN.search(plan) else rows


def materialize_scoped(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    folder = scratch_path(spark, "table")
    with scratch_scope(spark):
        return materialize(build(), folder)


class RollingCheckpoint:
    """Checkpointed state of an iterative job. Each new checkpoint deletes the previous one.

    Checkpoints belong to the scratch scope in which this object was created.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, "loop")
        self._states = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint rows, which may derive from the previous checkpoint, and read them back."""
        self._states += 1
        checkpoint_df = materialize(rows, f"{self._folder}/{self._states}")
        fs, previous_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{self._states - 1}"
        )
        fs.delete(previous_path, True)
        return checkpoint_df
