"""Skew-aware many-to-one joins against lookup tables."""

import heapq
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from sendback.functions.arithmetic import hash_bucket
from sendback.operators.sizing import (
    measure,
    memory_bytes,
    slice_count,
    shuffle_partition_count,
    small_input_bytes,
    small_table_threshold_bytes,
)
from sendback.shop import LINE_ID
from sendback.sources import files
from sendback.sources.buckets import (
    MAX_BUCKETS,
    read_bucketed_table,
    write_bucketed_table,
)
from sendback.sources.schemas import schema_to_ddl
from sendback.sources.scratch import materialize
from sendback.sources.tables import create_literal_df

logger = logging.getLogger(__name__)

# Spark applies its broadcast threshold to compressed file sizes; the in-memory size may exceed
# the threshold by this factor.
_IN_MEMORY_FACTOR = 4

# Keys are counted per hash bucket. Use enough buckets that few cold keys collide with a hot key.
_BUCKETS_PER_SLICE = 8

# Maximum number of filter keys to collect, and of range predicates to push into the Parquet scan.
_MAX_IN_LIST_KEYS = 10_000
_MAX_KEY_RANGES = 64

# Key types that can hold a hash value, which is needed to spread hot-key rows across buckets.
_RANGE_PUSHDOWN_TYPES = (IntegerType(), LongType(), StringType())

# Per-task targets for a join: bytes of lookup data to hash, and input rows to read.
_TASK_BYTES = 32 * 2**20
_TASK_ROWS = 500_000

# Maximum bytes of lookup data that one task may hash for a single co-partitioned group.
_MAX_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A table with one row per join key, and its measured size.

    ``frequency`` optionally names a column with the number of probe-side rows per key, so hot keys
    can be detected without another scan of the probe side. ``n_buckets`` is set if the table is
    bucketed by its keys, in which case it is never reshuffled. If other lookups were merged in,
    ``unjoined`` holds the original table, which is a cheaper source of the frequencies.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int
    frequency: str | None = None
    n_buckets: int | None = None
    unjoined: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], frequency: str | None = None
    ) -> "Lookup":
        """Create a lookup from ``df``, measuring its size."""
        sized = measure(df)
        return cls(sized.table, keys, sized.n_bytes, frequency)

    @classmethod
    def of_keys(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup of the distinct keys in ``rows``, for semi and anti joins."""
        return cls.of(rows.select(*keys).distinct(), keys)

    @classmethod
    def stored(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize and measure a table that is reused or may have more rows than its inputs."""
        materialized_df = materialize(df)
        return cls(materialized_df, keys, memory_bytes(materialized_df))

    def save(self, folder: str) -> None:
        """Write the lookup to a new folder, bucketed if it is too large to broadcast."""
        spark = self.table.sparkSession
        path = f"{folder}/table"
        n_buckets = None
        schema = self.table.schema
        if (
            self.strategy != "broadcast"
            and schema[self.keys[0]].dataType in _RANGE_PUSHDOWN_TYPES
        ):
            n_buckets = min(shuffle_partition_count(spark), MAX_BUCKETS)
            write_bucketed_table(self.table, path, self.keys, n_buckets)
        else:
            self.table.write.parquet(path)
        metadata = {"keys": self.keys, "n_bytes": self.n_bytes, "n_buckets": n_buckets}
        files.write_json(
            spark, f"{folder}/lookup.json", metadata | {"schema": schema_to_ddl(schema)}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Lookup":
        """Load a lookup written by ``save``, reusing its recorded size."""
        metadata = files.read_json(spark, f"{folder}/lookup.json")
        path = f"{folder}/table"
        schema = metadata.pop("schema")
        n_buckets = metadata["n_buckets"]
        if n_buckets:
            return cls(
                read_bucketed_table(spark, path, schema, metadata["keys"], n_buckets),
                **metadata,
            )
        return cls(spark.read.schema(schema).parquet(path), **metadata)

    def narrowed_to(self, rows: DataFrame) -> "Lookup":
        """Prune the lookup to the keys in ``rows`` if that is small, such as a micro-batch.

        A large lookup is then scanned but not shuffled, and keeps at most one row per input row.
        """
        if self.strategy == "broadcast" or (n_bytes := small_input_bytes(rows)) is None:
            return self
        keys_df = F.broadcast(rows.select(*self.keys).distinct())
        return Lookup(
            self.table.join(keys_df, list(self.keys), "left_semi"), self.keys, n_bytes
        )

    def count_by(self, group_expr: Column, rows: DataFrame) -> DataFrame:
        """Return the ``count`` of probe-side rows, grouped by an expression over the join keys."""
        if self.frequency is None:
            return rows.groupBy(group_expr).count()
        frequency_df = self.unjoined or self.table
        return frequency_df.groupBy(group_expr).agg(
            F.sum(self.frequency).alias("count")
        )

    @cached_property
    def strategy(self) -> str:
        """The Spark hint for the cheapest join strategy that the table's size allows.

        Uses a broadcast join if the table fits in memory, a shuffle hash join if each partition
        does, and otherwise a sort-merge join, which can spill to disk.
        """
        spark = self.table.sparkSession
        limit = _IN_MEMORY_FACTOR * small_table_threshold_bytes(spark)
        if self.n_bytes <= limit:
            return "broadcast"
        return (
            "shuffle_hash"
            if self.n_bytes / shuffle_partition_count(spark) <= limit
            else "merge"
        )


def join_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    spread_by: str = LINE_ID,
    key_source: DataFrame | None = None,
    shared_key: str | None = None,
) -> DataFrame:
    """Join each lookup to ``rows`` as a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

    Broadcast joins run last, so their columns are not carried through any shuffle. Shuffle joins
    spread each hot key across tasks by hashing ``spread_by``, which should identify a row; a join
    key that includes that column is never skewed. Hot keys are detected on ``key_source``, an
    optional cheaper source of the join keys in ``rows``.

    ``shared_key`` names a low-cardinality column, such as a date. All lookups whose join key
    includes it share a single shuffle, unless one of its values would overload a task.
    """
    joined_df, key_source = rows, rows if key_source is None else key_source
    pruned_lookups = [lookup.narrowed_to(key_source) for lookup in lookups]
    broadcast_lookups = [
        lookup for lookup in pruned_lookups if lookup.strategy == "broadcast"
    ]
    shuffle_lookups = [
        lookup for lookup in pruned_lookups if lookup.strategy != "broadcast"
    ]
    if shared_lookups := [
        lookup for lookup in shuffle_lookups if shared_key in lookup.keys
    ]:
        if partition_map := _assign_keys_to_partitions(
            key_source, shared_key, shared_lookups
        ):
            joined_df = _copartitioned_join(
                rows, shared_lookups, how, shared_key, partition_map
            )
            shuffle_lookups = [
                lookup for lookup in shuffle_lookups if shared_key not in lookup.keys
            ]
    for lookup in shuffle_lookups + broadcast_lookups:
        logger.debug(
            "%s join on %s with %d bytes", lookup.strategy, lookup.keys, lookup.n_bytes
        )
        if lookup.strategy == "broadcast" or spread_by in lookup.keys:
            joined_df = joined_df.join(
                lookup.table.hint(lookup.strategy), list(lookup.keys), how
            )
        elif lookup.n_buckets:
            joined_df = _bucketed_join(joined_df, lookup, how, spread_by, key_source)
        else:
            joined_df = _salted_join(joined_df, lookup, how, spread_by, key_source)
    input_cols = rows.columns
    return joined_df.select(
        *input_cols, *(name for name in joined_df.columns if name not in input_cols)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a stored table to the rows whose keys occur in ``keys_df``.

    For a large table, range predicates on the last key are pushed down to the scan. If its files
    are sorted by that key, only the pages around the matching rows are read.
    """
    lookup = Lookup.of_keys(keys_df, keys)
    if small_input_bytes(df) is None:
        predicates = (
            F.col(keys[-1]).between(*bounds)
            for bounds in _key_ranges(lookup.table, keys[-1])
        )
        df = df.filter(reduce(or_, predicates, F.lit(False)))
    return join_lookups(df, lookup, how="left_semi", spread_by=keys[-1])


def merge_lookups(targets: Sequence[Lookup], sources: Sequence[Lookup]) -> list[Lookup]:
    """Pre-join each large source lookup to a target whose join keys include its own.

    Returns the targets and any unmerged sources. Each merge saves one shuffle of the probe side.
    Every probe-side row must have a match in all targets.
    """
    targets, unmerged = list(targets), []
    for source in sources:
        indices = [
            i
            for i, target in enumerate(targets)
            if set(source.keys) <= set(target.keys)
        ]
        if source.strategy == "broadcast" or not indices:
            unmerged.append(source)
            continue
        target = targets[indices[0]]
        merged_df = target.table.join(
            source.table.hint(source.strategy), list(source.keys), "left"
        )
        n_bytes = target.n_bytes * len(merged_df.columns) // len(target.table.columns)
        original_df = target.unjoined or target.table
        targets[indices[0]] = replace(
            target, table=merged_df, n_bytes=n_bytes, unjoined=original_df
        )
    return targets + unmerged


def _assign_keys_to_partitions(
    rows: DataFrame, key: str, lookups: Sequence[Lookup]
) -> dict[int, int]:
    """Greedily assign each hash of ``key`` to the least loaded partition, most frequent first.

    Returns an empty dict if one value would cause a straggler task, or if its share of the lookups
    might not fit in memory.
    """
    spark = rows.sparkSession
    lookup_bytes = sum(lookup.n_bytes for lookup in lookups)
    counts = dict(lookups[0].count_by(_key_hash(rows, [key]), rows).collect())
    n_rows = sum(counts.values())
    cores = spark.sparkContext.defaultParallelism
    max_share = max(counts.values(), default=0) / max(1, n_rows)
    if (
        max_share * min(cores, shuffle_partition_count(spark)) > 1
        or max_share * lookup_bytes > _MAX_GROUP_BYTES
    ):
        return {}
    n_partitions = math.ceil(
        max(cores, lookup_bytes / _TASK_BYTES, n_rows / _TASK_ROWS)
    )
    load_heap = [(0, partition_id) for partition_id in range(n_partitions)]
    partition_map = {}
    for key_hash in sorted(counts, key=lambda h: (-counts[h], h)):
        load, partition_map[key_hash] = load_heap[0]
        heapq.heapreplace(load_heap, (load + counts[key_hash], partition_map[key_hash]))
    return partition_map


def _copartitioned_join(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    how: str,
    key: str,
    partition_map: Mapping[int, int],
) -> DataFrame:
    """Co-partition ``rows`` and all lookups by ``key``, then join them without further shuffles."""
    key_hash = _key_hash(rows, [key])
    mapping_df = F.broadcast(
        create_literal_df(
            rows.sparkSession, partition_map.items(), "_group long, _task int"
        )
    )

    def repartition_by_key(df: DataFrame) -> DataFrame:
        assigned_df = (
            df.withColumn("_group", key_hash)
            .join(mapping_df, "_group", "left")
            .drop("_group")
        )
        return assigned_df.fillna({"_task": 0}).repartitionById(
            max(partition_map.values()) + 1, "_task"
        )

    joined_df = repartition_by_key(rows)
    for lookup in lookups:
        joined_df = joined_df.join(
            repartition_by_key(lookup.table).hint("shuffle_hash"),
            [*lookup.keys, "_task"],
            how,
        )
    return joined_df.drop("_task")


def _salted_join(
    rows: DataFrame, lookup: Lookup, how: str, spread_by: str, key_source: DataFrame
) -> DataFrame:
    """Join with salted hot keys, replicating each hot key's lookup row once per salt.

    Salts are hash-based rather than random, so task retries are deterministic. A lookup that is too
    large for the session's shuffle partition count gets more partitions to avoid a sort-merge join.
    """
    key_hash = _key_hash(rows, lookup.keys)
    bucket = hash_bucket(key_hash, _BUCKETS_PER_SLICE * slice_count(rows.sparkSession))
    counts_df = lookup.count_by(bucket.alias("_bucket"), key_source)
    hot_buckets_df = F.broadcast(_find_hot_buckets(counts_df))
    n_salts = F.coalesce(F.col("_n_salts"), F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.withColumn("_bucket", bucket).join(
            hot_buckets_df, "_bucket", "left"
        )
        return flagged_df.select(*df.columns, salt.alias("_salt"))

    salted_df = add_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_df = add_salt(lookup.table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    join_keys = [*lookup.keys, "_salt"]
    n_partitions = math.ceil(lookup.n_bytes / _TASK_BYTES)
    if n_partitions <= shuffle_partition_count(rows.sparkSession):
        return salted_df.join(replicated_df.hint(lookup.strategy), join_keys, how).drop(
            "_salt"
        )
    partition_id = F.pmod(F.hash(key_hash, "_salt"), F.lit(n_partitions))
    left_df, right_df = (
        df.withColumn("_task", partition_id).repartitionById(n_partitions, "_task")
        for df in (salted_df, replicated_df)
    )
    return left_df.join(right_df.hint("shuffle_hash"), [*join_keys, "_task"], how).drop(
        "_salt", "_task"
    )


def _bucketed_join(
    rows: DataFrame, lookup: Lookup, how: str, spread_by: str, key_source: DataFrame
) -> DataFrame:
    """Join to a bucketed lookup, shuffling only ``rows``.

    Salting would break the bucketing. Instead, the lookup entries for hot keys (fewer than
    ``slice_count``) are broadcast, and hot-key rows go through the bucketed join with hashed
    placeholder keys to avoid skew.
    """
    keys, (first_key, *other_keys) = list(lookup.keys), lookup.keys
    entries_df = lookup.table.select(*keys, F.struct("*").alias("_entry"))
    rows_per_slice = key_source.agg(
        F.count("*") / slice_count(rows.sparkSession)
    ).scalar()
    hot_keys_df = materialize(
        key_source.groupBy(*keys).count().filter(F.col("count") > rows_per_slice)
    )
    hot_keys_df = hot_keys_df.join(
        entries_df.join(F.broadcast(hot_keys_df), keys, "left_semi"), keys, "left"
    )
    flagged_df = rows.join(
        F.broadcast(materialize(hot_keys_df.toDF(*keys, "_heat", "_hot"))), keys, "left"
    )

    is_hot = F.isnotnull("_heat")
    stored_keys = [f"_stored_{key}" for key in keys]
    placeholder_key = F.hash(spread_by).cast(lookup.table.schema[first_key].dataType)
    probe_keys = [
        F.when(is_hot, placeholder_key).otherwise(F.col(first_key)),
        *map(F.col, other_keys),
    ]
    conditions = [
        probe_key == F.col(name) for probe_key, name in zip(probe_keys, stored_keys)
    ]
    joined_df = flagged_df.join(
        entries_df.toDF(*stored_keys, "_cold").hint(lookup.strategy), conditions, "left"
    )
    entry = F.when(is_hot, F.col("_hot")).otherwise(F.col("_cold"))
    if how != "left":
        joined_df = joined_df.filter(
            entry.isNull() if how == "left_anti" else entry.isNotNull()
        )
    value_cols = [name for name in lookup.table.columns if name not in keys]
    added_cols = (
        entry[name].alias(name) for name in value_cols if how in ("left", "inner")
    )
    return joined_df.select(*rows.columns, *added_cols)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``rows`` so both sides produce the same hash."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _find_hot_buckets(counts_df: DataFrame) -> DataFrame:
    """Return the buckets whose ``count`` exceeds one slice of the rows, with their salt counts.

    The number of buckets is fixed regardless of table size, and fewer than ``slice_count`` of them
    can be hot.
    """
    buckets = F.collect_list(F.struct("_bucket", "count")).alias("buckets")
    rows_per_slice = (F.sum("count") / slice_count(counts_df.sparkSession) + 1).alias(
        "piece_rows"
    )
    return (
        counts_df.agg(buckets, rows_per_slice)
        .select(F.inline("buckets"), "piece_rows")
        .select(
            "_bucket", F.ceil(F.col("count") / F.col("piece_rows")).alias("_n_salts")
        )
        .filter(F.col("_n_salts") > 1)
    )


def _key_ranges(keys_df: DataFrame, key: str) -> list[tuple]:
    """Return a few ranges covering an integer or string column, split at the widest gaps."""
    values = sorted(
        row[0] for row in keys_df.select(key).dropna().take(_MAX_IN_LIST_KEYS + 1)
    )
    if len(values) > _MAX_IN_LIST_KEYS:
        return [keys_df.agg(F.min(key), F.max(key)).first()]
    ordinals = [
        (
            int.from_bytes(value.encode()[:16].ljust(16, b"\0"))
            if isinstance(value, str)
            else value
        )
        for value in values
    ]
    indices_by_gap = sorted(
        range(1, len(values)), key=lambda i: ordinals[i - 1] - ordinals[i]
    )
    bounds = sorted({0, *indices_by_gap[: _MAX_KEY_RANGES - 1], len(values)})
    return [(values[start], values[stop - 1]) for start, stop in pairwise(bounds)]
