"""Removing repeated word passages with suffix automata.

A window of consecutive words is removed when the same words also start in a
document with a smaller key.  The corpus is its own reference, so it cannot be
broadcast; instead the passages that may repeat are dealt by their anchors (see
``strata.llm.passages``), and each anchor's passages are one shard of the
reference.  A shard's documents stream by in key order: the suffix automaton of
the earlier documents gives the longest match ending at each word, every match of
a whole window is removed, and only then the document joins the automaton.
Passages that repeat as a whole are recognised before the automaton is asked, so
it holds and reads different contents only.

Defined cases: null and empty texts have no words; texts shorter than a window
lose nothing; rows that repeat a key count as one document, so they remove
nothing from each other.  Windows are judged on the input, not on what is left.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm import arrays, passages
from strata.llm.tables import read

WINDOW = 13
GRAM = 4


class SuffixAutomaton:
    """All substrings of the word sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The part of target that is reached from state by word, as a state of its own."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            state = last
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            last = self._state({}, 0, self.length[state] + 1)
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word, self.next[state][word])

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known sequence that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            else:
                length = 0
            yield length


def _search(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        anchor = key = automaton = None
        seen: dict[bytes, object] = {}  # content -> first key that has it
        fresh: list[bytes] = []  # of the current key, not yet in the reference
        waiting: list[bytes] = []  # in the reference, not yet in the automaton
        for batch in batches:
            which, first, number = [], [], []
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3).to_pylist())
            for i, (a, k, content) in enumerate(rows):
                if a != anchor:
                    anchor, key, automaton, seen, fresh, waiting = a, k, None, {}, [], []
                elif k != key:
                    key, fresh = k, waiting.extend(fresh) or []
                if content in seen:
                    spans = [(0, len(content.split(b" ")) - window + 1)] if seen[content] != k else []
                    if not spans and not waiting and automaton is None:
                        continue
                else:
                    spans = None
                    seen[content] = k
                    fresh.append(content)
                if not spans:
                    if not waiting and automaton is None:
                        continue
                    automaton = automaton or SuffixAutomaton()
                    for known in waiting:
                        automaton.add(known.split(b" "))
                    waiting.clear()
                    ends = np.fromiter(automaton.matches(content.split(b" ")), np.int64) >= window
                    spans = [(s - window + 1, e - s) for s, e in zip(*arrays.runs(ends))]
                for place in batch.column(2)[i].as_py() if spans else ():
                    for s, n in spans:
                        which.append(i)
                        first.append(place + s)
                        number.append(n)
            yield batch.column(1).take(pa.array(which, pa.int64())), np.array(first, np.int64), np.array(number, np.int64)

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept): kept holds the remaining words, joined by single spaces."""
    units = passages.Units(True, window, min(GRAM, window))
    marked = passages.with_repeats(docs, units, _search(window), False, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for block in arrays.blocks(batch.column(1)):
                w = arrays.words(block, arrays.NOT_SPACE)
                gone = passages.removed(batch.column(2).slice(block.first, block.rows), w.first, window)
                data = block.data.tobytes()
                for row, (a, b) in enumerate(zip(w.first[:-1].tolist(), w.first[1:].tolist())):
                    own = data[block.offsets[row] : block.offsets[row + 1]].split()
                    n = int(gone[a:b].sum())
                    if n:
                        own = [own[i] for i in np.flatnonzero(~gone[a:b]).tolist()]
                    n_words.append(b - a)
                    n_removed.append(n)
                    kept.append(b" ".join(own).decode())
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                  [key, "n_words", "n_removed", "kept"])

    return marked.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string")


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat earlier documents, and a digest of the rest."""
    return remove_repeats(read(spark, data_dir, "documents")).selectExpr("doc_id", "n_words", "n_removed", "sha2(cast(kept AS binary), 256) AS kept_sha256")
