"""Intermediate tables in the cluster's shared checkpoint directory.

Tables written here survive executor loss, so they never have to be recomputed from lineage.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sendback.sources import files, schemas
from sendback.sources.tables import Inputs, Source, is_csv, read_table, write_table

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure Spark checkpoints there.

    Only a single-machine session may go without the setting. It gets a new folder in its
    ``spark.sql.warehouse.dir``, which is removed again when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/sendback-session-{uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the current scratch scope, or else the checkpoint directory."""
    parent_dir = _scope.get() or ensure_checkpoint_dir(spark)
    return f"{parent_dir.rstrip('/')}/sendback-{purpose}-{uuid4().hex}"


def shared_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a scratch path shared by all jobs in the current scope, or else in the application."""
    ensure_checkpoint_dir(spark)
    return f"{_scope.get() or spark.sparkContext.getCheckpointDir()}/sendback-{purpose}"


def materialize(table: DataFrame) -> DataFrame:
    """Compute ``table`` once by writing it to scratch Parquet, then read it back."""
    return write_table(table, new_scratch_path(table.sparkSession, "table"))


def stage_as_parquet(spark: SparkSession, source: Source) -> Source:
    """Stage a source's CSV tables as scratch Parquet, for jobs that scan them multiple times."""
    if not isinstance(source, Inputs):
        return source
    staged_paths = {}
    for table_name in schemas.SCHEMAS_BY_TABLE:
        if is_csv(getattr(source, table_name) or ""):
            staged_paths[table_name] = new_scratch_path(spark, table_name)
            write_table(read_table(spark, source, table_name), staged_paths[table_name])
    return replace(source, **staged_paths)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a temporary directory for the block's scratch tables and delete it on exit."""
    scope_dir = new_scratch_path(spark, "scope")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)
