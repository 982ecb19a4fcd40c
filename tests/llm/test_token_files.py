"""Token files: exact round trips, and the ids of the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelhouse.llm import queries
from reelhouse.llm.token_files import WordIds, pack, read_token_files, unpack, write_token_files
from tests.llm.rows import documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["äb 1̈x", "ΑΣ Σ5Σ", "it's 5's 'Ll we've,they'd", "x\x1cy\x85z\xa0q", "<|endoftext|>a 3", "漢字1二³ ½ ١٢",
       "é ́ 5⃣", "İstanbul DŽ ß", "", "　", "각 각", "a≠b", "x" * 200, "Straße,Élan…!"]


@given(st.lists(st.integers(0, 2 ** 32 - 1) | st.sampled_from([0, 255, 256, 65535, 65536, 2 ** 24])))
def test_numbers_survive_packing(numbers):
    control, data = pack(np.array(numbers, "<u4"))
    assert len(control) == -(-len(numbers) // 4)
    assert unpack(control, data, len(numbers)).tolist() == numbers


@given(st.text() | st.sampled_from(ODD))
def test_ids_by_word_equal_those_of_the_text(text):
    text = text.encode(errors="ignore").decode()
    found = b"".join(IDS[word] for word in text.encode().split())
    assert np.frombuffer(found, "<u2").tolist() == PLAIN.encode(text, add_special_tokens=False).ids


PLAIN = Tokenizer.from_file(TOKENIZER)
IDS = WordIds(PLAIN, "<u2")


def expected(texts) -> list[tuple]:
    """(start, number, ids) of each text in order."""
    out, start = [], 0
    for text in texts:
        ids = np.array(PLAIN.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        out.append((start, len(ids), ids.tobytes()))
        start += len(ids)
    return out


def test_files_hold_every_text_in_order(spark, scratch):
    texts = [*ODD, None, prose(4, 9000), *[prose(5, 30)] * 40]
    docs = documents(spark, texts).where("lang is not null").dropDuplicates(["doc_id"])
    for by_word in (False, True):
        path = f"{scratch}/tokens_{by_word}"
        write_token_files(docs.repartition(5), path, TOKENIZER, end_id=2, by_word=by_word)
        got = sorted(map(tuple, read_token_files(spark, path).collect()))
        want = expected([r.text for r in docs.orderBy("doc_id").collect()])
        assert [row[1:3] + (bytes(row[3]),) for row in got] == want


def test_null_and_repeated_keys_and_empty_tables(spark, scratch):
    docs = documents(spark)
    write_token_files(docs, f"{scratch}/tokens_odd", TOKENIZER, end_id=2)
    rows = sorted(read_token_files(spark, f"{scratch}/tokens_odd").collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k)) and len(keys) == docs.count()
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    write_token_files(docs.limit(0), f"{scratch}/tokens_none", TOKENIZER, end_id=2)
    assert read_token_files(spark, f"{scratch}/tokens_none").count() == 0


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").orderBy("doc_id").collect()
    got = sorted(map(tuple, queries.stored_token_ids(spark, f"{data_root}/odd").collect()))
    assert got == [(doc.doc_id, start, count, zlib.crc32(ids))
                   for doc, (start, count, ids) in zip(docs, expected([d.text for d in docs]), strict=True)]
