"""Multi-valued attributes stored as comma lists: tokens, token dimension and bridge."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.keys import dense_keys


def split_tokens(c: Column | str, sep: str = ",") -> Column:
    """The list split at every separator, each piece with leading and trailing spaces removed.

    Empty pieces, such as the one after a trailing comma, are kept as empty tokens.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.transform(F.split(c, re.escape(sep), -1), lambda t: F.trim(t))


def first_token(c: Column | str, sep: str = ",") -> Column:
    """The trimmed text before the first separator (the whole text when there is none)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.split_part(c, F.lit(sep), F.lit(1)))


def token_dimension(df: DataFrame, list_col: str, key: str, name: str, sep: str = ",") -> DataFrame:
    """One row per distinct token of `list_col`, keyed 1..n in code-point order of the token."""
    tokens = (df.where(F.col(list_col).isNotNull())
              .select(F.explode(split_tokens(list_col, sep)).alias(name))
              .distinct())
    return dense_keys(tokens, [F.col(name)], key)


def token_bridge(df: DataFrame, id_col: str, list_col: str, dim: DataFrame, key: str,
                 name: str, sep: str = ",") -> DataFrame:
    """One row per input row and token of its list, with the token's key; nothing deduplicated.

    The bridge grows with the input, the dimension with the vocabulary; the join is left to
    the planner, which broadcasts the dimension when its measured size allows.
    """
    exploded = (df.where(F.col(list_col).isNotNull())
                .select(F.col(id_col), F.explode(split_tokens(list_col, sep)).alias(name)))
    return exploded.join(dim, name, "inner").select(id_col, key)
