"""What the queries over whole tables return, against plain Python on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest
from xxhash import xxh64_intdigest

from reelhouse.llm import queries
from tests.llm.rows import SCHEMA, odd_texts, prose
from tests.llm.test_texts import plain_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    # made-up credentials for the test
    secret = "my password = 'made-up-value-1' and AKIAMADEUPKEY0123 then " + "0123456789abcdef" * 2
    return [*odd_texts(), secret, f"{secret}\n{secret}", *[prose(i % 40, 30 + i % 40) for i in range(90)]]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, len(texts), 2)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    vectors = [(i, [math.sin(i * (j + 1)) for j in range(6)], i % 3) for i in range(450)]
    vectors += [(900, None, 1), (1000, [float("nan")] * 6, 1), (1100, [0.5, None, 0.0, 0.0, 0.0, 0.0], 2), (1200, [0.0] * 6, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def whole(vectors, scale):
    return {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}


@pytest.fixture(scope="module")
def vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return {r.vec_id: r.embedding for r in rows
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}


def test_highest_scores(spark, folder, vectors):
    units, want = whole(vectors, 1024), set()
    for query in (i for i in units if i % 100 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(units[query], v)), i) for i, v in units.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(ranked[:10], 1)}
    rows = queries.highest_scores(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_neighbours_have_exact_scores_in_order(spark, folder, vectors):
    rows = queries.vector_neighbours(spark, folder).orderBy("query_id", "rank").collect()
    asked = [i for i, v in vectors.items() if i % 20 == 0 and any(v)]
    assert [(r.query_id, r["rank"]) for r in rows] == [(i, rank) for i in sorted(asked) for rank in range(1, 21)]
    for a, b in zip(rows, rows[1:]):
        assert a.score == pytest.approx(sum(x * y for x, y in zip(vectors[a.query_id], vectors[a.vec_id])))
        assert a.query_id != b.query_id or (-a.score, a.vec_id) < (-b.score, b.vec_id)


def test_source_mix(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_quality_scores(spark, folder, texts):
    rows = queries.quality_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_duplicate_groups(spark, folder, texts):
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # links carry over
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    rows = queries.duplicate_groups(spark, folder).collect()
    assert sorted(map(tuple, rows)) == [(i, f"{prints[i]:016x}", group[i]) for i in range(len(texts))]


def test_secret_spans(spark, folder, texts):
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts) and sum(r.n_assign for r in rows) == 3
    for r in rows:
        found = plain_scan(texts[r.doc_id] or "")
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(f[0] == kind for f in found) for kind in ("assign", "access", "hex")]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        assert r.spans == listed and r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
