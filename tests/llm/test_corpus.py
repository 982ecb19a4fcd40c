"""Operators that compare documents with each other."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelhouse.llm import mixing
from reelhouse.llm.components import connected_components
from reelhouse.llm.lines import drop_site_lines
from reelhouse.llm.mixing import mix_sources, mixed_texts, shuffled_number, source_targets
from reelhouse.llm.packing import pack, pack_documents
from reelhouse.llm.queries import packed_sequences
from reelhouse.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates
from reelhouse.llm.tables import word_count
from tests.llm.rows import documents, prose


def roots(nodes, links):
    """The least node that each node can reach."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def differing(a: int, b: int) -> int:
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (60, 50)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = roots({n for link in links for n in link}, links)
    assert {r.node: r.root for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("max_bits, paired", [(2, 64), (2, 1), (1, 1), (3, 64)])
def test_links_lose_no_close_fingerprints(spark, max_bits, paired):
    pick, found = random.Random(max_bits), set()
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(6):
            found.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(pick.randint(1, max_bits + 1)):
                value ^= 1 << pick.randrange(64)
    want = roots(found, [p for p in combinations(found, 2) if differing(*p) <= max_bits])
    points = spark.createDataFrame([(f,) for f in found], "fp long")
    got = {r.node: r.root for r in
           connected_components(link_fingerprints(points, max_bits, paired)).collect()}
    assert {f: got.get(f, f) for f in found} == want


def test_fingerprint_by_hand():
    words = "the cat SAT on the cat sat on".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 6)
    assert fingerprint("The cat\tSAT on\n the cat sat on ", 3) % (1 << 64) == want
    assert fingerprint("Two words", 3) % (1 << 64) == xxh64_intdigest("two words", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark)
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.fingerprint for r in rows}
    want = roots(prints, [p for p in combinations(prints, 2) if differing(*p) <= 2])
    least = defaultdict(lambda: float("inf"))
    for r in rows:
        if r.doc_id is not None:
            least[want[r.fingerprint]] = min(least[want[r.fingerprint]], r.doc_id)
    assert all(r.component == least[want[r.fingerprint]] for r in rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(want.values()))
    assert {r.doc_id for r in kept.collect()} == set(least.values())
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_site_lines_go_and_copies_stay(spark):
    own = [f"{prose(i, 20)}\n\n  Accept all  \n{prose(100 + i, 5)}" for i in range(30)]
    copies = [prose(500, 20) + "\n" + prose(501, 20)] * 12
    docs = documents(spark, own + copies, sources=1)
    rows = drop_site_lines(docs).where("doc_id > 0").collect()
    for r in rows:
        whole = (own + copies)[r.doc_id]
        assert r.text == whole.replace("  Accept all  \n", "") and r.dropped_lines == (r.doc_id < 30)
    odd = documents(spark)
    assert Counter(r.text for r in drop_site_lines(odd).collect()) == Counter(
        r.text for r in odd.collect())
    assert drop_site_lines(odd.limit(0)).count() == 0


def test_site_lines_go_from_small_sites_too(spark):
    own = [f"{prose(i, 20)}\nAccept all\n{prose(100 + i, 5)}" for i in range(9)]
    copies = [prose(500, 20) + "\n" + prose(501, 20)] * 5
    rows = drop_site_lines(documents(spark, own + copies, sources=1)).where("doc_id > 0").collect()
    for r in rows:
        assert r.text == (own + copies)[r.doc_id].replace("Accept all\n", "")


def test_lines_of_windows_files_and_of_sites_with_two_pages(spark):
    texts = [f"{prose(i, 9)}\r\n\r\n Accept all\t\r\n\r\n{prose(100 + i, 5)}" for i in range(2)]
    rows = drop_site_lines(documents(spark, texts, sources=1).where("source IS NOT NULL")).collect()
    assert {r.text for r in rows} == {text.replace(" Accept all\t\r\n", "") for text in texts}


def test_short_pages_lose_long_footers(spark):
    footer = prose(900, 30) + "\n" + prose(901, 30)
    own = [prose(i, 4) for i in range(20)] + [""]
    rows = drop_site_lines(documents(spark, [f"{t}\n{footer}" if t else footer for t in own], sources=1))
    for r in rows.where("doc_id > 0").collect():
        assert r.text == own[r.doc_id] and r.dropped_lines == 2


def shared_out(sizes: dict[str, int]) -> dict[str, float]:
    """Targets by sharing the excess again and again."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))}
    target, left, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while free and left > 1e-9:
        unit, left = left / sum(weight[s] for s in free), 0.0
        for s in list(free):
            target[s] += unit * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                free.discard(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1, "c": 1, "d": 500}, {"a": 0, "b": 7}, {"a": 0},
                                   {"a": 9000, "b": 10, "c": 20, "d": 30, "e": 4}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in rows.collect()} == pytest.approx(shared_out(sizes))


def test_permutation_is_one_to_one(spark):
    for count in (1, 2, 37, 1000):
        numbers = spark.range(count).select(
            shuffled_number(F.col("id"), F.lit(count).cast("long"), F.lit(5)).alias("n"))
        assert sorted(r.n for r in numbers.collect()) == list(range(count))


def test_mix_reaches_its_targets(spark):
    texts = [prose(i, 3 + 37 * i % 400) for i in range(90)] + [None, ""]
    docs = documents(spark, texts, sources=5)
    size = word_count(F.col("text"))
    rows = mix_sources(docs, size, block=16).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len((r.text or "").split())
        turns = [(run.turn, w) for run in r.runs for w in range(run.start, run.start + run.words)]
        assert len(turns) == len(set(turns)) and all(t < 3 and 0 <= w < r.size for t, w in turns)
        taken[r.source] += len(turns)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    again = mix_sources(docs.repartition(7), size, block=16).collect()
    assert Counter(map(str, again)) == Counter(map(str, rows))
    mixed = mixed_texts(docs, size)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(size)).first()[0] == pytest.approx(sum(target.values()), abs=3)
    assert mixed_texts(docs.limit(0), size).count() == 0


def test_slots_of_the_mix_are_spread_over_tasks(spark):
    docs = documents(spark, [prose(i, 30) for i in range(300)]).select(
        "source", F.lit(None).cast("long").alias("key"), F.length("text").cast("long").alias("size"))
    buckets = mixing._buckets(docs.where("size > 0"), 16).checkpoint()
    assert buckets.count() > 50  # though all keys are null
    slots = mixing._slots(buckets, 16, 64, 7)
    assert slots.select(F.spark_partition_id()).distinct().count() > 4
    assert "Window" not in slots._jdf.queryExecution().executedPlan().toString()


def test_best_fit_takes_the_tightest_free_sequence():
    # 7 and 6 open two sequences; 3 fits the first exactly; 4 may not join its own source there
    assert pack([7, 6, 3, 4], [0, 1, 2, 1], [0, 1, 2, 3], 10) == [(0, 0), (1, 0), (0, 7), (2, 0)]
    assert pack([], [], [], 10) == []


def test_packing_keeps_every_word_and_every_rule(spark):
    texts = [prose(i % 70, 1 + 53 * i % 300) for i in range(150)] + [None, "", prose(9, 1000)]
    docs = documents(spark, texts, sources=12)
    copies = F.xxhash64("text")
    rows = pack_documents(docs, word_count(F.col("text")), copies, room=256, window=50).collect()
    inside = defaultdict(list)
    for r in rows:
        assert r.words == len((r.text or "").split())
        inside[r.sequence_id].append(r)
    for parts in inside.values():
        assert len({r.source for r in parts}) == len(parts)
        end = 0
        for r in sorted(parts, key=lambda r: (r.place, r.words)):
            assert r.place == end
            end += r.words
        assert end <= 256
    words = Counter(w for r in rows for w in (r.text or "").split())
    assert words == Counter(w for r in docs.collect() for w in (r.text or "").split())
    assert pack_documents(docs.limit(0), word_count(F.col("text")), copies).count() == 0


def test_sequences_do_not_depend_on_batches(spark):
    docs = documents(spark, [prose(i, 9 + i % 50) for i in range(300)], sources=40).repartition(1).checkpoint()
    results = []
    for rows in (7, 64, 10_000):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
        packed = pack_documents(docs, word_count(F.col("text")), F.col("doc_id"), room=100, window=64)
        results.append(Counter(packed.select("doc_id", "text", "sequence_id", "place").collect()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert results[0] == results[1] == results[2]


def test_rows_stored_by_source_fill_sequences(spark):
    rows = [(i, prose(i, 20), f"s{i // 100}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    packed = pack_documents(docs, word_count(F.col("text")), F.col("doc_id"), room=100, window=100)
    used = packed.select("sequence_id").distinct().count()
    assert 800 * 20 / (used * 100) > 0.8


def test_near_copies_of_other_sources_do_not_share_a_sequence(spark, tmp_path):
    base = prose(1, 400)
    near = [t for t in (f"{base} end{i}" for i in range(60))
            if differing(fingerprint(t, 3), fingerprint(base, 3)) <= 2][:4]
    texts = [base, *near, "ÉTÉ À LA MER", "été à la mer"]
    assert len(texts) > 4
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    at = {r.doc_id: r.sequence_id for r in packed_sequences(spark, str(tmp_path)).collect()}
    assert len(at) == len(texts) and len({at[i] for i in range(len(near) + 1)}) == len(near) + 1
    assert at[len(texts) - 2] != at[len(texts) - 1]
