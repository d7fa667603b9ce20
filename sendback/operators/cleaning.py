"""Clean and standardize the labelled and unlabelled sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions import durations
from sendback.functions.arithmetic import integer_quotient
from sendback.functions.flags import is_labelled
from sendback.operators.quantiles import overall_medians
from sendback.shop import DEFAULT_SHOP_RULES, ShopRules


def decode_id(encoded_id: Column, factor: int = 1, shift: int = 0) -> Column:
    """Return ``encoded_id / factor - shift``, truncated toward zero, using integer arithmetic."""
    return integer_quotient(encoded_id - shift * factor, factor)


def align_ids(
    labelled_df: DataFrame, rules: ShopRules = DEFAULT_SHOP_RULES
) -> DataFrame:
    """Convert the labelled source's item and brand IDs to catalogue IDs."""
    return labelled_df.withColumns(
        {
            "item_id": decode_id(
                F.col("item_id"), rules.item_id_factor, rules.item_id_shift
            ),
            "brand_id": F.col("brand_id") - rules.brand_id_shift,
        }
    )


def union_inputs(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Union both inputs and add a 0/1 ``known`` flag. Unlabelled lines get a null label."""
    return labelled_df.select(F.lit(1).alias("known"), "*").unionByName(
        unlabelled_df.select(F.lit(0).alias("known"), "*"), allowMissingColumns=True
    )


def split_inputs(combined_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the combined input into labelled and unlabelled lines, dropping the ``known`` flag."""
    return combined_df.filter(is_labelled()).drop("known"), combined_df.filter(
        ~is_labelled()
    ).drop("known")


def nullify_placeholder_birth_dates(
    lines: DataFrame, rules: ShopRules = DEFAULT_SHOP_RULES
) -> DataFrame:
    """Replace implausibly early birth dates with null."""
    is_plausible = F.year("user_dob") > rules.last_placeholder_birth_year
    return lines.withColumn("user_dob", F.when(is_plausible, F.col("user_dob")))


def with_default_ages_imputed(
    combined_df: DataFrame, rules: ShopRules = DEFAULT_SHOP_RULES
) -> DataFrame:
    """Add an unrounded ``age`` and an ``imputed`` flag for ages set by ``compute_median_age``."""
    return with_imputed_ages(combined_df, compute_median_age(combined_df, rules), rules)


def with_imputed_ages(
    combined_df: DataFrame,
    fill_value: float | None,
    rules: ShopRules = DEFAULT_SHOP_RULES,
) -> DataFrame:
    """Like ``with_default_ages_imputed``, but impute a precomputed ``fill_value``."""
    needs_imputation = _is_birth_date_missing_or_default(rules)
    age = F.when(needs_imputation, fill_value).otherwise(durations.age())
    return combined_df.withColumns({"age": age, "imputed": needs_imputation})


def compute_median_age(
    combined_df: DataFrame, rules: ShopRules = DEFAULT_SHOP_RULES
) -> float | None:
    """Return the median age over labelled lines, excluding missing and default birth dates."""
    valid_df = combined_df.filter(
        is_labelled() & ~_is_birth_date_missing_or_default(rules)
    )
    return overall_medians(valid_df, {"age": durations.age()})["age"]


def _is_birth_date_missing_or_default(rules: ShopRules) -> Column:
    birth_date = F.col("user_dob")
    return birth_date.isNull() | birth_date.isin(list(rules.default_birth_dates))
