"""Synthetic test data and pure-Python reference implementations of shared operator logic."""

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sendback.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "en": ["th", "er", "ing", "on", "st", "ly"],
    "de": ["sch", "ü", "ung", "ei", "pf", "ß"],
    "fr": ["eau", "é", "oi", "que", "ç", "eux"],
    "es": ["ción", "ñ", "os", "rr", "ja", "í"],
}


def generate_text(seed: Hashable, n_words: int, language: str = "en") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows distributed across several partitions."""
    return create_literal_df(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal ones, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "odd.name"))
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(corpus_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a corpus directory."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "conversations", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_jvm_only_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    forbidden_operators = ("Python", "Pandas", "Arrow", "RDD", "Cartesian")
    assert [operator for operator in forbidden_operators if operator in plan] == []
