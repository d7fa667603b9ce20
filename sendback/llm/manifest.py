"""A Merkle manifest of a table: one root hash for all rows and an inclusion proof for each row.

The rows of each partition (``part``), such as a language, are the leaves of a subtree whose root
is the partition's *subroot*. The subroots are in turn the leaves of a top-level tree with the
overall *root*. Each node is stored as a row with a parent reference and its sibling hashes. To
verify a row, a recursive CTE follows the parent edges from its leaf, appending the siblings to its
proof and folding them into its hash.

All paths converge on the highest nodes, which would make those hot keys in the recursive join. To
avoid this skew, the same query first runs on a few upper levels, top down, and compresses each
node's path into one shortcut edge to the root. Only the few paths below such a node then share a
join key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import integer_quotient
from sendback.llm.tables import clean_up_unused_shuffles, session_setting, store
from sendback.operators.ordering import running_totals, with_rank
from sendback.sources import files
from sendback.sources.scratch import new_scratch_path

# Number of levels traversed before taking a shortcut edge, from the leaves up; the last value
# repeats. Every step shuffles the partial proofs, so the largest levels take the fewest steps.
_STRETCHES = (3, 4, 12)

# Levels shrink quickly. Up to this many nodes, a single task is faster than a shuffle.
_FEW_NODES = 20_000

_RECURSION_ROW_LIMIT_KEY = "spark.sql.cteRecursionRowLimit"

# Hashes are stored and shuffled as binary, which is half the size of hex strings.
_NODE_TYPE = "struct<level int, part string, position long>"
_PROOF_TYPE = "array<struct<before binary, after binary>>"
_ROW_TYPE = "struct<doc_id long, copy long>"
_NODES_SCHEMA = f"node {_NODE_TYPE}, parent {_NODE_TYPE}, hash binary, proof {_PROOF_TYPE}, row {_ROW_TYPE}, level int"

_PARENT_HASH_SQL = "unhex(sha2(lower(hex(concat(step.before, own, step.after))), 256))"

ROOT_TRAVERSAL_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT climber, node AS reached, proof, subroot, folded FROM {{starts}}
    UNION ALL
    SELECT {{hints}} climber, link.parent, concat(climb.proof, link.proof),
        coalesce(climb.subroot, link.subroot),
        aggregate(link.proof, folded, (own, step) -> {_PARENT_HASH_SQL})
    FROM climb JOIN {{links}} AS link ON link.node = climb.reached
)
SELECT climber, proof, subroot, folded FROM climb WHERE reached IS NULL
"""


@dataclass(frozen=True)
class MerkleTreeSpec:
    """The ``fields`` hashed into each leaf, the partition and sort columns, and the tree's arity.

    A leaf is the SHA-256 of its fields, each encoded as ``-`` if null and otherwise as its length
    in UTF-8 bytes, ``:`` and its text. A parent is the SHA-256 of the concatenated lowercase hex
    hashes of ``arity`` consecutive nodes, or fewer in the last group. Levels are added until one
    node remains.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    part: str = "lang"
    doc_id: str = "doc_id"
    arity: int = 2

    def __post_init__(self) -> None:
        if not self.fields or self.arity < 2:
            raise ValueError(
                "a leaf needs at least one field, and a node room for two children"
            )

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``part``, ``hash`` and ``row`` key (id and rank within that id)."""
        values = (F.col(name).cast("string") for name in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(value), F.lit(":"), value) for value in values
        )
        content = F.concat(
            *(F.coalesce(encoded, F.lit("-")) for encoded in length_prefixed)
        )
        hashed = docs.select(
            F.col(self.doc_id).cast("long").alias("doc_id"),
            F.col(self.part).cast("string").alias("part"),
            F.unhex(F.sha2(content, 256)).alias("hash"),
        )
        # Add a unique tiebreaker so a large group of duplicates can be ranked across several tasks.
        hashed = store(hashed.withColumn("serial", F.monotonically_increasing_id()))
        if hashed.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
            ranked = hashed.withColumn("copy", F.lit(1))
        else:
            ranked = with_rank(hashed, ["doc_id"], ["hash", "serial"], "copy")
        return ranked.select(
            "part", "hash", F.struct("doc_id", "copy").cast(_ROW_TYPE).alias("row")
        )

    def n_levels(self, n_leaves: int) -> int:
        """Return the number of levels in a tree, including the leaf and root levels."""
        return 1 if n_leaves <= 1 else 1 + self.n_levels(-(-n_leaves // self.arity))


@dataclass(frozen=True)
class Manifest:
    """The persisted ``nodes`` of a table's Merkle tree and its ``root`` (``None`` if it is empty).

    The subroots are stored again at ``subroot_level``, above all partition subtrees, as the leaves
    of the top-level tree. ``n_levels`` is the total across the subtrees and the top-level tree.
    """

    nodes: DataFrame
    shape: MerkleTreeSpec
    root: str | None
    subroot_level: int
    n_levels: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        shape: MerkleTreeSpec = MerkleTreeSpec(),
    ) -> "Manifest":
        """Hash all rows and write their tree into a new ``folder``, by default in scratch space.

        Partitions are sorted bytewise and leaves by id, both ascending with nulls first. Rows with
        the same id are sorted by hash, and each duplicate row gets its own leaf. Null, empty and
        long values are all hashed as described in ``MerkleTreeSpec``, and other columns are
        ignored. Only hashes are shuffled.
        """
        spark = docs.sparkSession
        folder = folder or new_scratch_path(spark, "manifest")
        leaves = store(_with_group_position(shape.leaves(docs), ["part"], "row"))
        aggregates = F.count("*"), F.count_if(F.col("position") == 0), F.max("size")
        n_leaves, n_parts, max_part_size = leaves.agg(*aggregates).first()
        subroot_level = shape.n_levels(max_part_size or 0)
        n_levels = subroot_level + shape.n_levels(n_parts)

        part, null = F.col("part"), F.lit(None)
        leaves = leaves.withColumn("node", _node_struct(0, part, F.col("position")))
        max_nodes_by_level = {
            level: n_leaves // shape.arity**level + n_parts
            for level in range(subroot_level)
        }
        _write_levels(
            leaves,
            max_nodes_by_level,
            _node_struct(subroot_level, part, F.lit(0)),
            shape.arity,
            folder,
        )

        subroots = _read_nodes(spark, folder).filter(
            F.col("parent.level") == subroot_level
        )
        top_leaves = _with_group_position(
            subroots.select(F.col("parent").alias("node"), "hash"), [], "node"
        )
        top_leaves = top_leaves.withColumns(
            {"part": null.cast("string"), "row": null.cast(_ROW_TYPE)}
        )
        max_nodes_by_level = {
            subroot_level + n: n_parts // shape.arity**n + 1
            for n in range(n_levels - subroot_level)
        }
        root_df = _write_levels(
            top_leaves, max_nodes_by_level, null, shape.arity, folder
        )

        root = root_df.agg(F.first(_to_hex(F.col("hash")))).first()[0]
        metadata = {"root": root, "subroot_level": subroot_level, "n_levels": n_levels}
        files.write_json(
            spark, f"{folder}/manifest.json", {"shape": asdict(shape), **metadata}
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest written by ``build``."""
        metadata = files.read_json(spark, f"{folder}/manifest.json")
        return cls(
            _read_nodes(spark, folder),
            MerkleTreeSpec(**metadata.pop("shape")),
            **metadata,
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the table against the manifest, row by row.

        Returns ``doc_id`` with the row's ``leaf``, ``subroot``, ``root`` and ``proof`` from the
        manifest. The proof lists the sibling hashes ``before`` and ``after`` the node at each
        level. ``folded_root`` is the root recomputed from the input row and that proof, and
        ``verified`` is true if it equals ``root``.

        A row present on only one side has a null ``folded_root``, and also a null ``leaf`` if it is
        missing from the manifest. Rows with the same id, including null, are paired in hash order,
        so changing one of them can make the others fail too.
        """
        actual_leaves = self.shape.leaves(docs).select(
            "row", F.col("hash").alias("folded")
        )
        joined = self.nodes.filter(F.col("level") == 0).join(
            actual_leaves, "row", "full"
        )
        origin = F.struct("row.doc_id", F.col("hash").alias("leaf"))
        paths = _traverse_to_root(
            joined.withColumn("climber", origin), self._links_of_leaves()
        )

        def step_to_hex(step: Column) -> Column:
            return F.struct(
                *(_to_hex(step[side]).alias(side) for side in ("before", "after"))
            )

        root = F.lit(self.root).cast("string")
        computed_root = F.when(F.isnotnull("climber.leaf"), _to_hex(F.col("folded")))
        return paths.select(
            "climber.doc_id",
            _to_hex(F.col("climber.leaf")).alias("leaf"),
            _to_hex(F.col("subroot")).alias("subroot"),
            root.alias("root"),
            F.transform("proof", step_to_hex).alias("proof"),
            computed_root.alias("folded_root"),
            F.coalesce(computed_root == root, F.lit(False)).alias("verified"),
        )

    def _links_of_leaves(self) -> DataFrame:
        """Return the lowest levels' parent edges, plus shortcut edges from there to the root."""
        level = F.col("level")
        subroot_level = self.subroot_level
        nodes = self.nodes.withColumn(
            "subroot", F.when(level == subroot_level, F.col("hash"))
        )
        level_offsets = list(
            accumulate([0, *_STRETCHES, *_STRETCHES[-1:] * self.n_levels])
        )
        tree_ranges = pairwise([0, subroot_level, self.n_levels])
        boundaries = [
            *(
                low + n
                for low, high in tree_ranges
                for n in level_offsets
                if low + n < high
            ),
            self.n_levels,
        ]
        shortcut_edges: dict[int, DataFrame] = {}

        def get_edges_between(low: int, high: int) -> DataFrame:
            edges = nodes.filter(level.between(low, high - 1))
            # A small partition has a shallower subtree, which links directly to the subroot level.
            for end_level in {high, subroot_level} & shortcut_edges.keys():
                edges = edges.unionByName(
                    shortcut_edges[end_level], allowMissingColumns=True
                )
            return edges.select("node", "parent", "proof", "subroot")

        for low, high in reversed(list(pairwise(boundaries[1:]))):
            start_nodes = nodes.filter(level == low).withColumn(
                "climber", F.col("node")
            )
            edges = get_edges_between(low, high)
            use_broadcast = edges.count() <= _FEW_NODES
            paths = _traverse_to_root(
                start_nodes.withColumn("folded", F.lit(None)), edges, use_broadcast
            )
            shortcut_edges[low] = paths.select(
                F.col("climber").alias("node"), "proof", "subroot"
            )
        return get_edges_between(*boundaries[:2])


def compute_proof_digests(verification_df: DataFrame) -> DataFrame:
    """Replace each ``Manifest.verify`` proof with the SHA-256 of its sibling hashes, for audits."""
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    with_digests = verification_df.withColumn(
        "proof", F.sha2(F.array_join(siblings, ""), 256)
    )
    return with_digests.withColumnRenamed("proof", "proof_sha256")


def _traverse_to_root(
    start_nodes: DataFrame, edges: DataFrame, use_broadcast: bool = False
) -> DataFrame:
    """Follow ``edges`` from each start ``node`` to the root, hashing the proof into ``folded``."""
    spark = start_nodes.sparkSession
    anchor = start_nodes.select(
        "climber",
        "node",
        F.array().cast(_PROOF_TYPE).alias("proof"),
        F.lit(None).cast("binary").alias("subroot"),
        F.col("folded").cast("binary"),
    )

    def traverse(edges_df: DataFrame, hints: str = "") -> DataFrame:
        return spark.sql(
            ROOT_TRAVERSAL_SQL.replace("{hints}", hints), starts=anchor, links=edges_df
        )

    # Disable Spark's recursion row limit, since this recursion is bounded by the tree's height.
    with session_setting(spark, _RECURSION_ROW_LIMIT_KEY, "-1"):
        if use_broadcast:
            return store(
                traverse(edges, "/*+ BROADCAST(link), COALESCE(1) */").coalesce(1)
            )
        # Partition the edges by join key and cache them to avoid a shuffle on every iteration.
        cached_edges = edges.repartition("node").persist()
        try:
            return store(traverse(cached_edges))
        finally:
            cached_edges.unpersist()
            clean_up_unused_shuffles(spark)


def _write_levels(
    nodes: DataFrame,
    max_nodes_by_level: Mapping[int, int],
    root_parent: Column,
    arity: int,
    folder: str,
) -> DataFrame:
    """Build and write the trees over ``nodes`` one level at a time, and return the last level.

    Each sibling group is its own window partition, so a large ``part`` causes no skew. The root of
    each tree has no siblings, and its parent is ``root_parent``.
    """
    parent_position = integer_quotient(F.col("position"), arity)
    is_root = F.col("size") == 1
    sibling_window = Window.partitionBy("part", parent_position).orderBy("position")

    def concat_siblings(offsets: range) -> Column:
        return F.concat(
            *(
                F.coalesce(F.lead("hash", n).over(sibling_window), F.lit(b""))
                for n in offsets
            )
        )

    step = F.struct(
        concat_siblings(range(1 - arity, 0)), concat_siblings(range(1, arity))
    )
    proof = F.when(is_root, F.array()).otherwise(F.array(step)).cast(_PROOF_TYPE)
    for level, max_nodes in max_nodes_by_level.items():
        nodes = nodes.coalesce(1) if max_nodes <= _FEW_NODES else nodes
        parent = F.when(is_root, root_parent).otherwise(
            _node_struct(level + 1, F.col("part"), parent_position)
        )
        level_df = nodes.withColumns({"parent": parent, "proof": proof})
        level_df = store(level_df, f"{folder}/nodes/level={level}")
        nodes = level_df.filter(~is_root & (F.col("position") % arity == 0)).select(
            F.col("parent").alias("node"),
            "part",
            parent_position.alias("position"),
            integer_quotient(F.col("size") + arity - 1, arity).alias("size"),
            F.expr(f"aggregate(proof, hash, (own, step) -> {_PARENT_HASH_SQL})").alias(
                "hash"
            ),
            F.lit(None).cast(_ROW_TYPE).alias("row"),
        )
    return level_df


def _with_group_position(
    df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the group's ``size``."""
    with_totals = running_totals(df, group_cols, [order], {"rows": F.lit(1)})
    position = (F.col("running_rows") - 1).alias("position")
    return with_totals.select(*df.columns, position, F.col("total_rows").alias("size"))


def _node_struct(level: int, part: Column, position: Column) -> Column:
    return F.struct(F.lit(level), part, position).cast(_NODE_TYPE)


def _read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_NODES_SCHEMA).parquet(f"{folder}/nodes")


def _to_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))
