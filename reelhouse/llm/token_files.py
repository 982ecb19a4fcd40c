"""Token ids of a corpus in compact binary files.

The more often an id occurs in the corpus, the smaller the number that stands for it, so most numbers
fit one byte. A number takes one to four whole bytes. The lengths of four numbers make one control
byte, and control bytes are stored apart from the data: a reader looks up where the bytes of all
numbers belong in one table, without a loop over them.

A folder of token files holds `documents`, Parquet files in the order of the documents, and `numbers`,
the id behind each number. Each part of `documents`, in the order of `part`, was written by one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelhouse.session import new_run_dir

# Which of the 16 bytes of four numbers are stored, by control byte: two bits a number, its length less one.
STORED = (np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]).reshape(256, 16)
KNOWN_WORDS = 700_000  # whose ids a worker remembers before it starts afresh

# Latin letters but the dotted capital I: composed, and alone in lower case.
_LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_MARKS = r"!-&(-/:-@\[-`{-~"  # ASCII characters but letters, digits and the apostrophe
_MARKED = re.compile(rf"([A-Za-z]+)([{_MARKS}]+)".encode())
_PIECES = re.compile(rf"[0-9]|[{_LATIN}]+(?=[{_MARKS}])|[^0-9]+")
_LETTERS = re.compile(f"[{_LATIN}]+")


class WordIds(dict):
    """Token ids of words, as bytes, for a tokenizer that looks at each word by itself.

    It must put texts in lower case and composed form, drop white space, split off digits one by one and
    letters from all else, and merge bytes. Words are looked up as UTF-8 between ASCII white space. New
    ones are split where the tokenizer splits for certain, and plain letters go straight to its merges."""

    def __init__(self, tokenizer: Tokenizer, kind: str) -> None:
        super().__init__()
        self.encode, self.merge, self.kind = tokenizer.encode, tokenizer.model.tokenize, kind
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # the character that stands for each UTF-8 byte of Latin letters
        self.shown = {byte: sign for letter in map(chr, (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x250)))
                      for byte, sign in zip(letter.encode(), as_bytes(letter)[0][0])}

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only
            ids = self._merged(word.lower().decode())
        elif marked := _MARKED.fullmatch(word):
            ids = self[marked[1]] + self[marked[2]]
        elif len(pieces := _PIECES.findall(word.decode())) > 1:
            ids = b"".join([self[piece.encode()] for piece in pieces])
        elif _LETTERS.fullmatch(pieces[0]):
            ids = self._merged(pieces[0].lower().encode().decode("latin-1").translate(self.shown))
        else:
            ids = np.array(self.encode(pieces[0], add_special_tokens=False).ids, self.kind).tobytes()
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _merged(self, letters: str) -> bytes:
        return np.array([token.id for token in self.merge(letters)], self.kind).tobytes()


@lru_cache(maxsize=1)
def _word_ids(rules: str, kind: str) -> WordIds:
    """A worker keeps its tokenizer, with the words it knows, from task to task."""
    return WordIds(Tokenizer.from_str(rules), kind)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers; zeros fill up the last four."""
    filled = np.pad(numbers.astype("<u4"), (0, -len(numbers) % 4))
    longer = (filled > 0xFF).astype("u1") + (filled > 0xFFFF) + (filled > 0xFFFFFF)
    control = np.bitwise_or.reduce(longer.reshape(-1, 4) << np.arange(0, 8, 2, "u1"), axis=1)
    return control.tobytes(), filled.view("u1").reshape(-1, 16)[STORED[control]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first `count` numbers of what `pack` returned."""
    used = STORED[np.frombuffer(control, "u1")]
    filled = np.zeros(used.shape, "u1")
    filled[used] = np.frombuffer(data, "u1")
    return filled.view("<u4").ravel()[:count]


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int, key: str, text: str, by_word: bool,
              kind: str) -> DataFrame:
    """`key` and `ids`, the ids of each whole text as bytes of numpy type `kind`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _word_ids(rules.value, kind)
        last = np.array([end_id], kind).tobytes()
        for batch in batches:
            texts = (text or "" for text in batch)
            if by_word:
                ids = (b"".join([known[word] for word in text.encode().split()]) for text in texts)
            else:
                ids = (np.array(known.encode(text, add_special_tokens=False).ids, kind).tobytes()
                       for text in texts)
            yield pd.Series([found + last for found in ids], dtype=object)

    return docs.select(F.col(key).alias("key"), encoded(F.col(text)).alias("ids"))


def _count_ids(tokens: DataFrame, kind: str) -> DataFrame:
    """`id` and `n`, how often each id occurs."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, "int64")
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch["ids"]), kind))
            total = np.pad(total, (0, max(len(seen) - len(total), 0)))
            total[:len(seen)] += seen
        found = np.flatnonzero(total)
        yield pd.DataFrame({"id": found, "n": total[found]})

    return tokens.select("ids").mapInPandas(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                      text: str = "text", by_word: bool = False) -> None:
    """Write the token ids of all texts, each with `end_id` behind it, to the new folder `path`.

    Documents are in ascending order of `key`, null keys first; those with equal keys follow each other.
    Null texts are empty. `by_word` is faster and gives the same ids for tokenizers as `WordIds`
    describes them. The tokenizer's file is read where the job is started.
    """
    spark = docs.sparkSession
    kind = "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 > end_id else "<u4"
    # texts are tokenized once, and their ids read twice: to count them, then to write them
    folder = new_run_dir(spark, "token_ids")
    token_ids(docs, tokenizer_file, end_id, key, text, by_word, kind) \
        .write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    # one row for each id of the vocabulary at most
    ids = _count_ids(tokens, kind).orderBy(F.col("n").desc(), "id").select("id").toPandas()["id"].to_numpy()
    spark.createDataFrame(pd.DataFrame({"number": np.arange(len(ids)), "id": ids}), "number long, id long") \
        .coalesce(1).write.parquet(f"{path}/numbers")
    numbers = np.zeros(ids.max(initial=0) + 1, "<u4")
    numbers[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(numbers)

    @F.pandas_udf("before long, n_tokens long, control binary, data binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        before = 0
        for batch in batches:
            rows = []
            for ids in batch:
                ids = np.frombuffer(ids, kind)
                rows.append((before, len(ids), *pack(shared.value[ids])))
                before += len(ids)
            yield pd.DataFrame(rows, columns=["before", "n_tokens", "control", "data"])

    # a random last key spreads rows that are equal in all else over several files
    (tokens.orderBy("key", F.xxhash64("ids"), F.rand(seed=11))
     .select("key", F.spark_partition_id().alias("part"), packed.asNondeterministic()("ids").alias("packed"))
     .select("key", "part", "packed.*").write.option("compression", "lz4").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """`key`, `start`, `n_tokens` and `ids` of every document in the folder `path`.

    `start` is the number of ids before the document, `ids` its ids as little-endian unsigned 32-bit
    numbers, as numpy.frombuffer reads them."""
    numbers = spark.read.parquet(f"{path}/numbers").toPandas().sort_values("number")["id"]
    shared = spark.sparkContext.broadcast(numbers.to_numpy("<u4"))

    @F.pandas_udf("binary")
    def unpacked(control: pd.Series, data: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([shared.value[unpack(*row)].tobytes() for row in zip(control, data, count)],
                         dtype=object)

    docs = spark.read.parquet(f"{path}/documents")
    # one row for each part, which is what one task wrote
    parts = docs.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("earlier"))
    return docs.join(F.broadcast(earlier), "part").select(
        F.col("key").alias(key), (F.col("earlier") + F.col("before")).alias("start"), "n_tokens",
        unpacked("control", "data", "n_tokens").alias("ids"))
