"""Read corpus tables and materialise intermediate tables in the shared checkpoint directory."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from sendback.operators.lookups import Lookup
from sendback.operators.sizing import memory_bytes
from sendback.sources.scratch import new_scratch_path, scratch_scope
from sendback.sources.tables import write_table

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Compressed input per task: the minimum that justifies a task, and the target that keeps it busy.
_MIN_TASK_BYTES = 256 << 10
_TARGET_TASK_BYTES = 128 << 20

# Values saved by active ``session_setting`` blocks, as a stack per (session, config key).
_conf_overrides: dict[tuple[int, str], list[str | None]] = {}
_conf_override_lock = Lock()


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def store(table: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``table`` as Parquet, which survives executor loss, and return the stored copy.

    Its shuffle files are deleted immediately, so a job's peak disk usage is that of its largest
    step rather than the sum of all steps.
    """
    spark = table.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        return write_table(table, path or new_scratch_path(spark, "table"))


def clean_up_unused_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files that ``store`` misses, such as those of a recursive query.

    Spark only deletes them after a driver garbage collection, by default every 30 minutes.
    """
    spark._jvm.System.gc()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If blocks overlap, the last to exit restores it."""
    with _conf_override_lock:
        saved_values = _conf_overrides.setdefault((id(spark), key), [])
        saved_values.append(spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            if (previous := saved_values.pop()) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialise its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(table: DataFrame, /, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(table.sparkSession, "table")
        with scratch_scope(table.sparkSession):
            return store(step(table, *args, **kwargs), path)

    return wrapper


def materialise_lookup(
    table: DataFrame, keys: Sequence[str], frequency: str | None = None
) -> Lookup:
    """Materialise and size a lookup table with one row per key, for a join that salts hot keys."""
    materialised = store(table)
    return Lookup(materialised, keys, memory_bytes(materialised), frequency)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a limit is already configured.

    By default, a batch of documents can reach 64 MB. Several copies of it are held off-heap and in
    the Python worker, and neither fully releases that memory afterwards.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def repartition_small_input(table: DataFrame) -> DataFrame:
    """Repartition an input only if it consists of a few small files that would leave cores idle."""
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    n_bytes = _estimate_input_bytes(table)
    n_tasks = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    if n_bytes > _TARGET_TASK_BYTES or max(1, len(table.inputFiles())) >= n_tasks / 2:
        return table
    return table.repartition(n_tasks)


def coalesce_small_partitions(table: DataFrame) -> DataFrame:
    """Coalesce small partitions without a shuffle, to amortise per-task warm-up costs."""
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    return table.coalesce(
        min(max(n_cores, _estimate_input_bytes(table) // _TARGET_TASK_BYTES), 2**31 - 1)
    )


def _estimate_input_bytes(table: DataFrame) -> int:
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
