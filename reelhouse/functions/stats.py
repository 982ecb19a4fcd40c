"""Aggregate and scalar helpers: exact rounded means, guarded correlation, banding, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type used to sum values exactly before averaging. Six decimals hold every
# catalogue metric (ratings have one, the rest none); 26 digits leave room for large sums,
# and dividing such a sum by a count keeps 18 decimals, ample for exact rounding.
EXACT_TYPE = "decimal(26,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum of the non-null values as a decimal: the same whatever order partial sums meet in.

    Values of over 20 digits are beyond any real metric and count as missing."""
    return F.sum(exact(c))


def exact(c: Column | str) -> Column:
    """The value as a decimal, null if it doesn't fit."""
    return _col(c).try_cast(EXACT_TYPE)


def varies(c: Column | str) -> Column:
    """Whether an aggregate's non-null values differ. A deviation computed from equal values can miss
    zero by a rounding error, so it can't tell."""
    return F.min(_col(c)) < F.max(_col(c))


def rounded_ratio(total: Column | str, count: Column | str, digits: int) -> Column:
    """`total / count` rounded half away from zero to `digits` decimals; null if count is 0.

    `total` should be an exact (decimal) sum, so a mean lying exactly on a half rounds up
    rather than following the binary representation of a double.
    """
    quotient = F.try_divide(_col(total).cast(EXACT_TYPE), _col(count))
    return F.round(quotient, digits).cast("double")


def rounded_mean(c: Column | str, digits: int) -> Column:
    """Mean of the non-null values, rounded half away from zero; null when there is none."""
    return rounded_ratio(exact_sum(c), F.count(exact(c)), digits)


def guarded_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the rows where both values are present.

    Null, never an error, when fewer than two pairs count or either side is constant.
    Built from covariance and standard deviations, which Spark accumulates with a
    numerically stable update and merges across partitions.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.when(varies(xs) & varies(ys),
                  F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)))


# Rating bands: inclusive lower edges 5.0, 6.5 and 8.0, labels from lowest to highest band.
RATING_BAND_EDGES = (5.0, 6.5, 8.0)
RATING_BAND_LABELS = ("poor", "average", "good", "excellent")


def band(c: Column | str, edges: Sequence[float] = RATING_BAND_EDGES,
         labels: Sequence[str] = RATING_BAND_LABELS) -> Column:
    """Label of the band a value falls in; lower edges are inclusive, null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in sorted(zip(edges, labels[1:]), reverse=True):
        expr = expr.when(c >= edge, F.lit(label))
    return expr.otherwise(F.lit(labels[0]))


def shorten(c: Column | str, width: int = 20, ellipsis: str = "…") -> Column:
    """The text if it has at most `width` characters, else its first `width` and an ellipsis."""
    c = _col(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit(ellipsis))).otherwise(c)


# Labels of scores above a threshold, below its negative, and between the two.
Z_LABELS = ("high", "low", "normal")


def z_category(z: Column | str, threshold: float = 2.0, high: str = Z_LABELS[0], low: str = Z_LABELS[1],
               normal: str = Z_LABELS[2]) -> Column:
    """'high' above +threshold, 'low' below -threshold, otherwise (null included) 'normal'."""
    z = _col(z)
    return F.when(z > threshold, F.lit(high)).when(z < -threshold, F.lit(low)).otherwise(F.lit(normal))
