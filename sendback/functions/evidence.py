"""Weight of evidence (WoE), information value (IV) and related statistics for category levels."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# WoE is rounded to four decimal places.
_WOE_SCALE = 1e4

# Conventional IV strength bands, each with its exclusive upper bound.
SUSPICIOUS_IV = 0.5
IV_GRADES = (
    ("useless", 0.02),
    ("weak", 0.1),
    ("medium", 0.3),
    ("strong", SUSPICIOUS_IV),
)


class OutcomeCounts(NamedTuple):
    """Counts of labelled and returned order lines for a category level or an entire table."""

    labelled: Column
    returned: Column

    @property
    def kept(self) -> Column:
        return self.labelled - self.returned


def _class_shares(level: OutcomeCounts, total: OutcomeCounts) -> tuple[Column, Column]:
    return F.try_divide(level.kept, total.kept), F.try_divide(
        level.returned, total.returned
    )


def weight_of_evidence(
    level: OutcomeCounts, total: OutcomeCounts, correction: float
) -> Column:
    """Compute the log ratio of the level's share of kept lines to its share of returned lines.

    A share of exactly 0 is replaced by ``correction``. WoE is 0 if the table lacks either class.
    """
    kept_share, returned_share = (
        F.when(share == 0, correction).otherwise(share)
        for share in _class_shares(level, total)
    )
    scaled_woe = F.rint(F.log(kept_share / returned_share) * _WOE_SCALE).cast("long")
    return F.coalesce(scaled_woe / _WOE_SCALE, F.lit(0.0))


def information_term(
    level: OutcomeCounts, total: OutcomeCounts, correction: float
) -> Column:
    """Compute the level's contribution to the IV of its categorical feature."""
    kept_share, returned_share = _class_shares(level, total)
    return F.coalesce(
        (kept_share - returned_share) * weight_of_evidence(level, total, correction),
        F.lit(0.0),
    )


def log_odds_of_keeping(level: OutcomeCounts, correction: float) -> Column:
    """Compute the log-odds that an order line is kept rather than returned.

    Return rates of 0 and 1 are replaced by ``correction`` and ``1 - correction``. The result is 0
    for a level with no labelled lines.
    """
    rate = return_rate(level)
    rate = F.when(rate == 0, correction).when(rate == 1, 1 - correction).otherwise(rate)
    return F.log((1 - rate) / rate)


def return_rate(level: OutcomeCounts) -> Column:
    """Compute the fraction of the level's labelled lines that were returned (0.5 if unlabelled)."""
    return F.coalesce(F.try_divide(level.returned, level.labelled), F.lit(0.5))


def iv_strength(iv: Column) -> Column:
    """Map an IV to its strength band. The top band indicates that the feature likely overfits."""
    band_exprs = (F.when(iv < upper_bound, label) for label, upper_bound in IV_GRADES)
    return F.coalesce(*band_exprs, F.lit("suspicious"))
