"""Lower confidence bounds for observed rates."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_bound(successes: Column, trials: Column, confidence: float) -> Column:
    """Return the one-sided Wilson score lower bound.

    Counts may be fractional, and ``trials`` must be positive. The bound also closely approximates
    the lower quantile of Beta(successes, trials - successes).
    """
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(
        F.greatest(successes * (1 - successes / trials), F.lit(0.0)) + z * z / 4
    )
    return F.greatest((successes + z * z / 2 - margin) / (trials + z * z), F.lit(0.0))
