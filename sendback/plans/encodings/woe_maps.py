"""Persist the weight-of-evidence (WoE) map and update it incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.operators import changes, information
from sendback.operators.cleaning import align_ids
from sendback.operators.encoding import Encoding, LevelScores
from sendback.operators.information import WOE_SMOOTHING
from sendback.operators.levels import LEVEL_KEY
from sendback.plans.ingestion.line_updates import record_new_messages
from sendback.shop import CATEGORIES
from sendback.sources.scratch import new_scratch_path
from sendback.sources.tables import Source, read_table, get_shop_rules, write_table
from sendback.sources.versions import get_current_version_path, new_version

_COUNTS_SCHEMA = "feature string, level string, n_lines bigint, n_returned bigint"


def woe_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit and persist the weight of evidence for every level of every categorical feature.

    Writes the ``map`` table, and the ``counts`` table needed for incremental updates.
    """
    with new_version(spark, output) as folder:
        return _write_woe_map(
            _count_category_outcomes(read_table(spark, source, "known_lines"), source),
            folder,
        )


def load_woe_map(spark: SparkSession, output: str) -> LevelScores:
    """Load the current WoE map under ``output``, for encoding rows that use catalogue ids."""
    scores_df = _read_woe_map(spark, get_current_version_path(spark, output)).select(
        *LEVEL_KEY, F.lit(True).alias("has_values"), F.col("woe").alias("score")
    )
    return LevelScores(Encoding("woe", CATEGORIES, correction=WOE_SMOOTHING), scores_df)


def update_woe_map(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Apply the change feed to the WoE map under ``output`` and return the new and old scores.

    Only the order lines referenced in the feed are recounted: their previous states are subtracted
    from the stored counts and their new states are added. ``source`` must contain the labelled
    rows that the map was originally fitted on.
    """
    previous_path = get_current_version_path(spark, output)
    with new_version(spark, output) as folder:
        messages = record_new_messages(spark, source, previous_path, folder)
        affected_df, _ = changes.split_by_mention(
            read_table(spark, source, "known_lines"), messages.new
        )
        previous_states_df = changes.states_before(
            affected_df, messages.applied, messages.new
        )
        counts_df = (
            spark.read.schema(_COUNTS_SCHEMA)
            .parquet(f"{previous_path}/counts")
            .union(
                changes.negated(
                    _count_category_outcomes(previous_states_df, source), LEVEL_KEY
                )
            )
            .union(
                _count_category_outcomes(changes.labelled_lines(messages.new), source)
            )
        )
        new_map_df = _write_woe_map(
            changes.summed(counts_df, LEVEL_KEY).filter(F.col("n_lines") > 0), folder
        )
    old_map_df = _read_woe_map(spark, previous_path).select(
        *LEVEL_KEY, F.col("woe").alias("old_woe")
    )
    return new_map_df.join(old_map_df, list(LEVEL_KEY), "full").fillna(
        0, ["n_lines", "n_returned"]
    )


def refresh_woe_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit and persist the WoE map, then apply the change feed to it.

    A level with no remaining order lines is returned with a null score, and a new level has a null
    ``old_woe``.
    """
    output = output or new_scratch_path(spark, "output")
    woe_map(spark, source, output)
    return update_woe_map(spark, source, output)


def _count_category_outcomes(lines: DataFrame, source: Source) -> DataFrame:
    return information.count_outcomes(
        align_ids(lines, get_shop_rules(source)), CATEGORIES
    )


def _write_woe_map(counts_df: DataFrame, folder: str) -> DataFrame:
    stored_counts_df = write_table(counts_df, f"{folder}/counts")
    class_totals = information.class_totals_from_counts(stored_counts_df, CATEGORIES[0])
    return write_table(
        information.woe_table(stored_counts_df, class_totals), f"{folder}/map"
    )


def _read_woe_map(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_COUNTS_SCHEMA}, woe double").parquet(f"{folder}/map")
