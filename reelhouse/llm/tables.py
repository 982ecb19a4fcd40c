"""Small steps the operators share: whole rows as one column, stored intermediates, sized joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and
# carriage return; no-break and other Unicode spaces are part of words.
WORD = r"[^\x20\x09-\x0D]+"
WORDS_AND_SPACE = WORD + r"[\x20\x09-\x0D]*"  # each word with the white space behind it

# Rows a table may hold to be copied to every executor.
BROADCAST_ROWS = 200_000


def as_row(df: DataFrame) -> Column:
    """All columns as one struct, so an operator's own columns can't clash with theirs."""
    return F.struct(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns]).alias("row")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame) -> DataFrame:
    """`df` written once to the checkpoint folder all executors share, and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(small: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table as a join side: broadcast if its count is at most `rows`, else shuffled."""
    return F.broadcast(small) if small.count() <= rows else small
