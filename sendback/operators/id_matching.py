"""Check whether IDs are consistent between the labelled and unlabelled datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.flags import is_labelled
from sendback.operators.profiling import price_statistics
from sendback.operators.reshaping import complete, to_long

# Maps (ID feature, candidate name) to an expression that recodes ``key_id``.
Recodings = Mapping[tuple[str, str], Column]


def id_totals(combined_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute row and price counts and price statistics per ``feature``, ``key_id`` and dataset."""
    counts = F.count("*").alias("n_lines"), F.count("item_price").alias("n_prices")
    ids_df = _unpivot_ids(combined_df, features, "item_price")
    return ids_df.groupBy("feature", "key_id", "known").agg(
        *counts, *price_statistics()
    )


def prices_by_id(totals: DataFrame, dataset_size: Column) -> DataFrame:
    """Report the price statistics from ``id_totals`` with each ID's share of its dataset."""
    share = (F.col("n_lines") / dataset_size).alias("share")
    return totals.select(
        "feature", "key_id", "known", "n_lines", share, "mean_price", "std_price"
    )


def id_overlap(totals: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each feature's IDs in each dataset and in both, with shares, from ``id_totals``."""
    counts = (
        totals.groupBy("feature", "key_id")
        .agg(
            F.max(is_labelled()).alias("in_known"),
            F.max(~is_labelled()).alias("in_unknown"),
        )
        .groupBy("feature")
        .agg(
            F.count_if("in_known").alias("n_known"),
            F.count_if("in_unknown").alias("n_unknown"),
            F.count_if(F.col("in_known") & F.col("in_unknown")).alias("n_shared"),
        )
    )
    n_known = F.col("n_known")
    n_unknown = F.col("n_unknown")
    n_shared = F.col("n_shared")
    return complete(counts, {"feature": features}, counts.columns[1:]).withColumns(
        {
            "known_only_share": F.try_divide(n_known - n_shared, n_known),
            "unknown_only_share": F.try_divide(n_unknown - n_shared, n_unknown),
            "overlap_share": F.try_divide(n_shared, n_unknown),
        }
    )


def compare_id_recodings(
    combined_df: DataFrame, recodings: Recodings, tolerance: float = 1e-9
) -> DataFrame:
    """Measure how similar the two datasets are under each candidate recoding of the labelled IDs.

    ``share_distance`` is the total variation distance between their ID distributions, and
    ``price_gap`` is the mean absolute difference in mean price per ID. ``is_best`` flags each
    feature's closest candidate; ties within ``tolerance`` go to the first one listed.
    """
    distances = (
        _differences_by_id(_recoded_totals(combined_df, recodings))
        .groupBy("position")
        .agg(
            F.count_if("is_shared").alias("shared_ids"),
            (F.sum("share_gap") / 2).alias("share_distance"),
            F.avg("price_gap").alias("price_gap"),
        )
    )
    position = F.col("position")
    feature_window = Window.partitionBy("feature")
    is_closest = (
        F.col("share_distance")
        <= F.min("share_distance").over(feature_window) + tolerance
    )
    best_position = F.min(F.when(F.col("closest"), position)).over(feature_window)
    return (
        complete(
            distances,
            {"position": range(len(recodings))},
            ["shared_ids", "share_distance"],
        )
        .withColumn("feature", F.lit([feature for feature, _ in recodings])[position])
        .withColumn("candidate", F.lit([name for _, name in recodings])[position])
        .withColumn("closest", is_closest)
        .withColumn("is_best", position == best_position)
        .select(
            "feature",
            "candidate",
            "shared_ids",
            "share_distance",
            "price_gap",
            "is_best",
        )
    )


def _recoded_totals(combined_df: DataFrame, recodings: Recodings) -> DataFrame:
    """Aggregate by dataset and original ID, then explode to one ``recoded_id`` per candidate."""
    recoded_ids = (
        F.when(
            F.col("feature") == feature,
            F.when(is_labelled(), recoded).otherwise(F.col("key_id")),
        )
        for (feature, _), recoded in recodings.items()
    )
    return (
        _unpivot_ids(combined_df, [feature for feature, _ in recodings], "item_price")
        .groupBy("known", "feature", "key_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("item_price").alias("n_prices"),
            F.sum("item_price").alias("price_sum"),
        )
        .withColumn("share", F.col("n_lines") / input_size(combined_df))
        .select(
            "*", F.posexplode(F.array(*recoded_ids)).alias("position", "recoded_id")
        )
        .dropna(subset="recoded_id")
    )


def _differences_by_id(totals: DataFrame) -> DataFrame:
    """Compute the absolute differences between datasets in row share and mean price per ID."""

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    def share_where(condition: Column) -> Column:
        return F.coalesce(sum_where("share", condition), F.lit(0.0))

    def mean_price_where(condition: Column) -> Column:
        return F.try_divide(
            sum_where("price_sum", condition), sum_where("n_prices", condition)
        )

    labelled = is_labelled()
    unlabelled = ~is_labelled()
    return totals.groupBy("position", "recoded_id").agg(
        (F.max(labelled) & F.max(unlabelled)).alias("is_shared"),
        F.abs(share_where(labelled) - share_where(unlabelled)).alias("share_gap"),
        F.abs(mean_price_where(labelled) - mean_price_where(unlabelled)).alias(
            "price_gap"
        ),
    )


def _unpivot_ids(
    combined_df: DataFrame, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Unpivot to one row per order line and ID column: ``known``, ``feature`` and ``key_id``."""
    id_columns = {name: F.col(name) for name in features}
    return to_long(
        combined_df,
        ["known", *extra_columns],
        id_columns,
        ("feature", "key_id"),
        "long",
    )


def input_size(combined_df: DataFrame) -> Column:
    """Return the row count of the dataset each row belongs to, based on its ``known`` flag."""
    n_known, n_unknown = (
        combined_df.filter(F.col("known") == flag).agg(F.count("*")).scalar()
        for flag in (1, 0)
    )
    return F.when(is_labelled(), n_known).otherwise(n_unknown)
