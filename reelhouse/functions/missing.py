"""Missing-value markers of catalogue exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default missing-value strings of pandas.read_csv, which the catalogue's exports use.
# A value equal to one of them, whole and case-sensitive, means "no value".
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def null_if_marker(col: Column | str, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """The value, or null when it equals a missing marker. Nulls stay null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(markers)), c)


def normalize_missing(df: DataFrame, columns: Iterable[str] | None = None,
                      markers: Iterable[str] = MISSING_MARKERS) -> DataFrame:
    """Null every marker value in the given string columns (all string columns by default).

    One narrow projection: column order, names and row count are unchanged.
    """
    markers = list(markers)
    if columns is None:
        targets = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    else:
        targets = set(columns)
    return df.select(*[
        null_if_marker(F.col(name), markers).alias(name) if name in targets else F.col(name)
        for name in df.columns
    ])
