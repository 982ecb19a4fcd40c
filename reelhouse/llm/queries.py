"""The operators applied to whole tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import connected_components
from reelhouse.llm.lines import drop_site_lines
from reelhouse.llm.maxscore import top_inner_products
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.multi_index import nearest_vectors
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.page_text import extract_main_text
from reelhouse.llm.quality import score_quality, train_quality
from reelhouse.llm.secret_scan import RULES, find_secrets
from reelhouse.llm.simhash import near_duplicates
from reelhouse.llm.tables import sized, stored, word_count
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.llm.tokens import count_tokens
from reelhouse.llm.whitening import fit_whitening, identity_error, whiten
from reelhouse.session import new_run_dir
from reelhouse.sources.tables import read_table

GOOD = 0.3  # the least score of a text worth training on


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten other vectors with the highest integer scores, for every hundredth vector."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("key") % 100 == 0, k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["words"])
    return mix_sources(docs, F.col("size")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def held_out(key: Column) -> Column:
    """A fifth of all documents, on which the classifier doesn't learn."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other vectors found, for every twentieth vector."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("key") % 20 == 0, k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the vocabulary in TOKENIZER_DIR, to plan training budgets."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model, ranked=True).select(
        "doc_id", "source", "n_chars", "n_tokens")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies for every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words; copies and near copies don't share one."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text", F.xxhash64(F.lower(F.trim("text"))).alias("copies"))
    # texts that differ in the case of any letter are copies, whatever their fingerprints
    near = near_duplicates(docs, key="copies", shingle=3, max_bits=2)
    groups = stored(connected_components(near.selectExpr("copies AS a", "component AS b")))
    grouped = docs.join(sized(groups), F.col("copies") == F.col("node"), "left").select(
        "doc_id", "source", "text", F.coalesce("root", "copies").alias("copies"))
    return pack_documents(grouped, word_count(F.col("text")), F.col("copies")).drop("copies")


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that much of its source repeats."""
    return drop_site_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "text", "dropped_lines")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(rule.kind) for rule in RULES], F.sha2(listed, 256).alias("base_sha256"),
                        listed.alias("spans"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors along the 32 directions in which they vary most, each scaled to variance 1."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, scale=64, components=32)
    whitened = whiten(vectors, model)
    error = identity_error(whitened, len(model.components))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whitened.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the token files."""
    folder = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), folder,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, by_word=True)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
