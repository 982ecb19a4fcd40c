"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, in the columns of
`documents`; the last returns the parts of the sequences. `run` stores what every stage
returns in the cluster's shared folder and reads it again, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.lines import drop_site_lines
from reelhouse.llm.mixing import mixed_texts
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.quality import score_quality, train_quality
from reelhouse.llm.queries import GOOD
from reelhouse.llm.simhash import drop_near_duplicates
from reelhouse.llm.tables import word_count
from reelhouse.session import new_run_dir
from reelhouse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learned from `labels` doesn't reject."""
    weights = train_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, weights, score="quality_score").where(F.col("quality_score") >= GOOD) \
        .select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the lines that much of their source repeats."""
    return _measured(drop_site_lines(docs).drop("dropped_lines"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What a mix of the sources by weight takes; a document taken twice has two rows."""
    return _measured(mixed_texts(docs, word_count(F.col("text"))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Parts of sequences of 2,048 words; a document taken twice isn't in one sequence twice."""
    return pack_documents(_measured(docs), word_count(F.col("text")), F.xxhash64("doc_id"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; returns the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
