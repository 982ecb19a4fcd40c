"""Latest version of each key in a feed of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row greatest in `order` (a lexicographic tuple).

    Written as max over a struct that leads with the ordering columns, so it is an ordinary
    aggregate with map-side partial results: a key with a huge number of versions is reduced
    inside each task before anything is shuffled, and exact copies of a row change nothing.
    Rows whose ordering columns are null lose to any row with values.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in (columns if columns is not None else df.columns) if c not in key + order]
    winner = F.max(F.struct(*order, *rest)).alias("_latest")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col("_latest." + c).alias(c)
                                                       for c in order + rest])
