"""Removal of site furniture: lines that stand on a large share of one site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import as_row, sized, stored


def _key(line: Column) -> Column:
    """A hash of the line without the white space around it; 0 for blank lines."""
    inner = F.trim(line, F.lit(" \t\r\v\f"))
    return F.when(inner == "", F.lit(0)).otherwise(F.xxhash64(inner))


def common_lines(pages: DataFrame, text: str, host: str, ratio: float, min_pages: int) -> DataFrame:
    """`host` and `lines`, the hashes of the lines on more than `ratio` of the host's pages.

    Pages of a host with the same lines count as one, so copies alone don't make a line common. A
    host with pages of n lines on average has fewer than n / ratio of them."""
    lines = F.array_remove(F.array_distinct(F.transform(F.split(text, "\n"), _key)), 0)
    different = stored(pages.select(F.col(host).alias("host"), lines.alias("lines")).distinct())
    total = different.groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    seen = (different.select("host", F.explode("lines").alias("line"))
            .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_pages))
    return (seen.alias("a").join(total.alias("b"), F.expr("a.host <=> b.host"))
            .where(F.col("n") > ratio * F.col("total"))
            .groupBy("a.host").agg(F.collect_set("line").alias("lines")))


def drop_site_lines(pages: DataFrame, text: str = "text", host: str = "source", ratio: float = 0.05,
                    min_pages: int = 2) -> DataFrame:
    """Drop from each text the lines that over `ratio` of its host's pages hold, `min_pages` at least.

    Copies count as one page. The minimum only keeps the ratio from judging lines on a single page. Lines are
    compared without the white space around them; blank lines stay. A text of nothing but such
    lines becomes empty. Null hosts are one host; a null text stays null. All rows and columns stay,
    the text among them, and `dropped_lines` is added or replaced.
    """
    common = sized(stored(common_lines(pages, text, host, ratio, min_pages)), rows=10_000)
    rows = pages.select(as_row(pages), F.col(host).alias("host"), F.col(text).alias("text"))
    own = F.filter(F.split("a.text", "\n"), lambda line: ~F.array_contains("lines", _key(line)))
    found = (rows.alias("a").join(common.alias("b"), F.expr("a.host <=> b.host"), "left")
             .select("row", F.col("a.text").alias("old"), F.when(F.col("lines").isNotNull(), own)
                     .alias("own")))
    # null for a null text and on hosts without common lines
    lost = F.array_size(F.split("old", "\n")) - F.array_size("own")
    new = F.when(lost > 0, F.array_join("own", "\n")).otherwise(F.col("old"))
    return found.select(
        *[(new if c == text else F.col("row")[c]).alias(c) for c in pages.columns if c != "dropped_lines"],
        F.coalesce(lost, F.lit(0)).cast("long").alias("dropped_lines"))
