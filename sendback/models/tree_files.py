"""Hand trees that were grown on binned lines to MLlib, through the files of a saved model."""

import json
from collections.abc import Iterator, Sequence
from math import nan
from uuid import uuid4

import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sendback.concurrency import call_concurrently
from sendback.models import learners
from sendback.models.binned_trees import Tree
from sendback.sources.scratch import new_scratch_path, scratch_scope

# Per family: the package, the model, and its parameter for the number of trees.
_MODELS = {
    "forest": ("regression", learners.RandomForestRegressionModel, "numTrees"),
    "boosted": ("classification", learners.GBTClassificationModel, "maxIter"),
}

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def to_mllib_model(spark: SparkSession, family: str, trees: Sequence[Tree]) -> Model:
    """Return the MLlib model with these trees. Nodes have their gain, but no impurity."""
    package, model_class, count = _MODELS[family]
    name = f"{package}.{model_class.__name__}"
    sizes = {"numFeatures": len(trees[0].edges), "numTrees": len(trees)}
    about = _build_metadata_json(spark, name, {count: len(trees)}, **sizes)
    about_tree = _build_metadata_json(
        spark, "regression.DecisionTreeRegressionModel", {}
    )
    weights = [(number, about_tree, tree.weight) for number, tree in enumerate(trees)]
    nodes = [
        (number, node) for number, tree in enumerate(trees) for node in _node_rows(tree)
    ]

    def write(rows: Sequence[tuple], ddl: str, file_format: str, part: str) -> None:
        fields = pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))
        table = spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(rows, fields))
        )
        table.coalesce(1).write.format(file_format).save(f"{folder}/{part}")

    with scratch_scope(spark):
        folder = new_scratch_path(spark, "trees")
        call_concurrently(
            spark,
            lambda: write([(about,)], "value string", "text", "metadata"),
            lambda: write(weights, _TREE_SCHEMA, "parquet", "treesMetadata"),
            lambda: write(nodes, _NODE_SCHEMA, "parquet", "data"),
        )
        reader = getattr(spark._jvm, f"org.apache.spark.ml.{name}").read()
        return model_class(reader.session(spark._jsparkSession).load(folder))


def _build_metadata_json(
    spark: SparkSession, name: str, params: dict[str, int], **sizes: int
) -> str:
    described = {
        "class": f"org.apache.spark.ml.{name}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": f"trees_{uuid4().hex}",
        "paramMap": {"impurity": "variance", **params},
        "defaultParamMap": {},
    }
    return json.dumps(described | sizes)


def _node_rows(tree: Tree) -> Iterator[tuple]:
    ids = {node: number for number, node in enumerate(tree.walk())}
    for node, number in ids.items():
        n_lines, mean, gain = tree.nodes[node]
        branches = -1, -1, (-1, [], -1)
        if node in tree.splits:
            feature, last_bin = tree.splits[node]
            split = feature, [tree.edges[feature][last_bin]], -1
            branches = ids[2 * node], ids[2 * node + 1], split
        yield number, mean, nan, [n_lines, n_lines * mean, nan], int(
            n_lines
        ), gain, *branches
