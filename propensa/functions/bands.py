"""Rank-based quantile binning: score deciles and unequally sized execution groups."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Quantile boundaries between a period's execution groups, in ascending TLV order.
GROUP_QUANTILES = (0.035, 0.087, 0.237, 0.393, 0.529, 0.664, 0.787, 0.862, 0.95)
LOWEST_GROUP = len(GROUP_QUANTILES) + 1

DECILES = 10


def execution_group(rank: str, row_count: str) -> Column:
    """Map an ascending rank among ``row_count`` rows to its group: 10 for the lowest, 1 for the highest."""
    return LOWEST_GROUP - _count_quantiles_below(rank, row_count, GROUP_QUANTILES)


def quantile_band(rank: str, row_count: str, n_bands: int = DECILES) -> Column:
    """Map a rank among ``row_count`` rows to a 1-based band, using equally spaced quantiles.

    Unlike ``ntile``, which puts all remainder rows in the first bands, this spreads them across the bands.
    """
    return 1 + _count_quantiles_below(
        rank, row_count, [k / n_bands for k in range(1, n_bands)]
    )


def _count_quantiles_below(
    rank: str, row_count: str, quantiles: Sequence[float]
) -> Column:
    """Count the interpolated quantiles of the ranks 1..row_count that are below ``rank``."""
    indicators = [
        f"int({rank} > 1 + ({row_count} - 1) * {quantile!r}D)" for quantile in quantiles
    ]
    return expr(" + ".join(["0", *indicators]))
