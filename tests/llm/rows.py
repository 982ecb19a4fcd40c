"""Small made-up tables for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# names that operators use for columns of their own
CLASHING = ("row", "key", "host", "lines", "size", "runs", "group", "fp", "part", "target", "score",
            "words", "taken", "bucket", "place", "turn", "text_hash", "spans", "old", "new")
WORDS = "the of and river stone light under north early green paper window market".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, a very long one, one word, other scripts, repeated texts."""
    return [None, "", " \n\t ", prose(1, 6000), "one", "漢字 é 😀 x", "a\r\nb\n\nc",
            prose(2, 40), prose(2, 40), prose(3, 40)]


def documents(spark: SparkSession, texts: list[str | None] | None = None,
              sources: int = 3) -> DataFrame:
    """Odd documents with null and repeated ids and sources, and columns with clashing names."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, "en", f"s{i % sources}", len(t or "")) for i, t in enumerate(texts)]
    if rows:
        rows += [rows[-1], rows[0][:1] + rows[-1][1:], (None, texts[-1], None, None, None),
                 (None, None, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    for name in CLASHING:
        table = table.selectExpr("*", f"'own' AS `{name}`")
    return table
