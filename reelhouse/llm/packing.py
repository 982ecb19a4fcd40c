"""Best-fit packing of documents into training sequences of a fixed number of words.

Two texts of one source, or of one group of copies, don't share a sequence. Open sequences are
ordered by the room they have left. A text goes to the fullest one it fits in; if that one already
holds its source or its group, the search goes on to the next with more room. Bitmaps of the
sources and groups inside make that check two bit operations.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import WORDS_AND_SPACE, as_row


def pack(sizes: list[int], sources: list[int], groups: list[int], room: int) -> list[tuple[int, int]]:
    """(sequence, offset in it) of each text, the largest texts first; no size exceeds `room`.

    `sources` and `groups` are numbers from 0, the places of their bits."""
    bins: list[tuple[int, int]] = []  # (room left, sequence), ascending
    used: list[tuple[int, int]] = []  # bitmaps of sources and groups by sequence
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        source, group = 1 << sources[i], 1 << groups[i]
        for at in range(bisect_left(bins, (sizes[i], -1)), len(bins)):
            left, number = bins[at]
            if not (used[number][0] & source or used[number][1] & group):
                del bins[at]
                break
        else:
            left, number = room, len(used)
            used.append((0, 0))
        places[i] = number, room - left
        used[number] = used[number][0] | source, used[number][1] | group
        insort(bins, (left - sizes[i], number))
    return places


def _cut(text: Column, room: int) -> Column:
    """The text in parts of `room` words, white space kept; short texts stay as they are."""
    words = F.regexp_extract_all(text, F.lit(WORDS_AND_SPACE), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(room))
    return F.transform(starts, lambda at: F.array_join(F.slice(words, at, room), ""))


def _windows(batches: Iterator[tuple[pd.Series, ...]], window: int) -> Iterator[pd.DataFrame]:
    """The rows of all batches, `window` at a time, however many a batch has."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(pd.concat(batch, axis=1, keys=range(len(batch))))
        rows += len(waiting[-1])
        if rows >= window:
            together = pd.concat(waiting, ignore_index=True)
            whole = rows - rows % window
            yield from (together[at:at + window] for at in range(0, whole, window))
            waiting, rows = [together[whole:]], rows - whole
    if rows:
        yield pd.concat(waiting, ignore_index=True)


def pack_documents(docs: DataFrame, size: Column, group: Column, text: str = "text",
                   source: str = "source", room: int = 2048, window: int = 4096,
                   key: str = "doc_id") -> DataFrame:
    """One row per text part: the document's columns, then `sequence_id`, `place` and `words`.

    `size`: the words of a text, 0 if it has none; `group`: equal for copies of a text. Texts over
    `room` words are cut into parts of `room`, and their other columns repeated. `place` is the
    position of a part's first word in its sequence. Null sources are one source, null groups one
    group. Parts are spread over the tasks, and put in order there, by a hash of `key`, text and part
    number: however the rows are stored, each task sees a mix of all sources. It packs `window`
    parts at a time, which bounds memory; no sequence spans two windows. Columns that have the names
    of the new ones are replaced.
    """
    new = ("sequence_id", "place", "words")
    kept = [c for c in docs.columns if c not in new]
    rows = docs.select(
        as_row(docs.drop(text)), F.xxhash64(F.col(key), F.col(text)).alias("spread"), F.col(text).alias("text"), size.alias("size"),
        F.coalesce(F.xxhash64(F.col(source)), F.lit(0)).alias("s"),
        F.coalesce(group.cast("long"), F.lit(0)).alias("g"))
    parts = F.when(F.col("size") > room, _cut(F.col("text"), room)).otherwise(F.array("text"))
    cut = rows.select("row", "spread", "size", "s", "g", F.posexplode(parts).alias("part", "text"))
    words = F.least(F.lit(room), F.col("size") - F.col("part") * room).cast("long")
    spread = F.xxhash64("spread", "part")
    mixed = cut.select("row", "text", "s", "g", words.alias("words"), spread.alias("spread")) \
        .repartition("spread").sortWithinPartitions("spread")

    @F.pandas_udf("sequence_id long, place long")
    def packed(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        for part in _windows(batches, window):
            found = pack(part[0].tolist(), pd.factorize(part[1])[0].tolist(), pd.factorize(part[2])[0].tolist(), room)
            yield pd.DataFrame([(first + number, place) for number, place in found],
                               columns=["sequence_id", "place"], dtype="int64")
            first += 1 + max(number for number, _ in found)

    # places depend on the order of the rows, which Spark may drop for a deterministic function
    placed = mixed.select("row", "text", "words",
                          packed.asNondeterministic()("words", "s", "g").alias("at"))
    return placed.select(*[F.col("text") if c == text else F.col("row")[c].alias(c) for c in kept],
                         "at.sequence_id", "at.place", "words")
