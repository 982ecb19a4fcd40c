"""Token counts of a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces that end at each character. Going over
them once, the count-only Viterbi search keeps, for each position, the score of the best split so
far and its number of pieces.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0  # how far an unknown character scores below the worst piece
KNOWN_WORDS = 300_000  # counts a worker remembers before it starts afresh


class PieceCounter:
    """Counts the pieces of the best split of a text, as the tokenizer that holds `model` does.

    Equal scores follow its rule: of two splits up to a position, the one whose last piece is
    longer stays. Unknown characters count as their bytes if the vocabulary has byte pieces, else
    each run of them counts as one.

    `ranked`: the file holds a merge vocabulary, whose scores are negative ranks; a piece then gets
    the log-probability that Zipf's law gives its rank.
    """

    def __init__(self, model: bytes, ranked: bool = False) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        self.bytes = any(map(self.processor.is_byte, ids))
        pieces = {self.processor.id_to_piece(i): self._log_probability(i, ranked) for i in ids
                  if not (self.processor.is_byte(i) or self.processor.is_control(i)
                          or self.processor.is_unknown(i))}
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.single = frozenset(p for p in pieces if len(p) == 1)
        self.unknown_run = re.compile(f"[^{re.escape(''.join(self.single))}]+" if self.single
                                      else "(?s:.+)")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        # where no piece reaches from a word into the next, words can be split one by one
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else "(?s:.+)")
        self.known: dict[str, int] = {}

    def _log_probability(self, piece: int, ranked: bool) -> float:
        score = self.processor.get_score(piece)
        return -math.log(2 - score) if ranked else score

    def _best(self, word: str) -> int:
        matches = self.automaton.iter(word)
        if not self.single.issuperset(word):
            matches = self._with_unknown(word, matches)
        score, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        for end, (length, points, pieces) in matches:
            start = end + 1 - length
            points += score[start]
            if points > score[end + 1]:
                score[end + 1], count[end + 1] = points, count[start] + pieces
        return count[-1]

    def _with_unknown(self, word: str, matches: Iterable) -> list:
        """The matches and each run of unknown characters, by end; longer ones first."""
        found = [(end, piece) for end, piece in matches]
        for run in self.unknown_run.finditer(word):
            for at in range(run.start(), run.end()):
                pieces = len(word[at].encode()) if self.bytes else int(at == run.start())
                found.append((at, (1, self.unknown, pieces)))
        return sorted(found, key=lambda m: (m[0], -m[1][0]))

    def count(self, text: str | None) -> int:
        total, known = 0, self.known
        for word in self.words.findall(self.processor.normalize(text)) if text else ():
            if word not in known:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                known[word] = self._best(word)
            total += known[word]
        return total


@lru_cache(maxsize=1)
def _counter(model: bytes, ranked: bool) -> PieceCounter:
    """A worker keeps its counter, with the words it knows, from task to task."""
    return PieceCounter(model, ranked)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text",
                 tokens: str = "n_tokens", ranked: bool = False) -> DataFrame:
    """Add `tokens`, the number of tokens of each whole text by the vocabulary in `model_file`.

    `ranked`: its scores are ranks, not log-probabilities. Null and empty texts have none. The file is read where the job is started. All rows and columns
    stay; a column named `tokens` is replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model.value, ranked)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return docs.withColumn(tokens, counted(F.col(text)))
