"""Licence scan: an exact set-similarity join of runs of words with licence notices.

A text carries a notice when some run of its words holds at least the given share
of the notice's distinct words and also what tells the licence from others, such as
its name and version.  A run is longer than its notice by the same share at most, so
that words scattered over a paragraph don't add up to a short notice.
Runs cross line ends, since notices are usually wrapped.  Texts are cut into
blocks that overlap by the length of the longest run, so every run lies within a block.  To
find the blocks to look at closely without comparing everything, words are ordered
by their frequency in the whole corpus, rarest first:

* prefix filter: a block that shares enough words with a notice of n words must
  hold one of its n - needed + 1 rarest words, so only blocks with such a word
  are looked at;
* length filter: the block must hold as many known words as are needed;
* positional filter: from the first shared word on, the words that remain on
  both sides must still suffice.

Besides, fixed phrases that name a licence are found wherever their words stand
consecutively.

Words are runs of letters and digits (any non-ASCII character counts as a
letter), compared with A-Z in lower case.  Defined cases: null and empty texts
have no words and no labels; equal frequencies are ordered by word; repeated rows
each get their own row; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.tables import read

#: Phrases that name a licence, with their labels.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]
#: Typical sentences of licence texts and of the notices that refer to them, with their labels.
NOTICES = [
    ("mit-notice", "Released under the MIT License"),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("isc-notice", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0-notice", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0-notice", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl-notice", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("agpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd-notice", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"),
    ("unlicense-notice", "This is free and unencumbered software released into the public domain"),
    ("mpl-2.0-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc-4.0-notice", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0-notice", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "Copyright. All rights reserved"),
]
#: What a run must hold besides to carry a notice: of each group, one of the phrases.
TELLING = {
    "Released under the MIT License": [["mit license", "mit licence"]],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": [
        ["software and associated documentation"]],
    "Licensed under the Apache License, Version 2.0": [["apache"], ["2 0", "version 2"]],
    "This work is licensed under the GNU General Public License, version 3": [["gnu general public"], ["version 3", "v 3", "v3", "license 3"]],
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": [["gnu general public"]],
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": [
        ["gnu lesser general public", "gnu library general public"]],
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": [
        ["affero general public"]],
    "This is free and unencumbered software released into the public domain": [["unencumbered software"]],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": [["mozilla"], ["2 0", "v 2", "version 2"]],
    "Licensed under CC BY-NC 4.0": [["by nc 4", "by nc license 4", "by nc version 4"]],
    "This work is licensed under a Creative Commons Attribution 4.0 International License": [["attribution 4", "attribution international 4", "attribution version 4"]],
    "Copyright. All rights reserved": [["all rights reserved", "all rights are reserved"]],
}
CONTAINMENT = 0.8


def _inside(runs: np.ndarray, size: int, places: np.ndarray) -> np.ndarray:
    """Whether each run of the given size, by its start, holds one of the (sorted) places."""
    return np.searchsorted(places, runs) < np.searchsorted(places, runs + size)


def _hashes(text: str) -> np.ndarray:
    (block,) = arrays.blocks(pa.array([text]))
    return arrays.words(block, arrays.LETTERS_DIGITS, lower=True).hash


@dataclass
class Notices:
    """The notices' words, numbered rarest first, and the notices as sets of these numbers."""

    known: np.ndarray  # sorted word hashes
    number: np.ndarray  # number of each
    sets: list[tuple[str, np.ndarray, int, int]]  # label, sorted numbers, words needed, longest run
    prefixes: dict[int, list[int]]  # word number -> notices that have it in their prefix
    telling: list[list[list[np.ndarray]]]  # for each notice, groups of phrases as word hashes
    run_words: int  # of the longest run of all

    def matches(self, words: np.ndarray, h: np.ndarray) -> Iterator[tuple[str, float]]:
        """Notices that a run within a block carries, with their highest containment,
        given the number (-1 if unknown) and the hash of each word."""
        for which in self.candidates(np.unique(words[words >= 0])):
            label, own, needed, size = self.sets[which]
            runs = np.arange(max(1, len(words) - size + 1))
            shared = sum(_inside(runs, size, np.flatnonzero(words == x)).astype(int) for x in own)
            for group in self.telling[which]:
                shared = shared * np.any([_inside(runs, size - len(p) + 1, _phrase_starts(h, np.zeros(len(h)), p)) for p in group], axis=0)
            if shared.max() >= needed:
                yield label, int(shared.max()) / len(own)

    def candidates(self, numbers: np.ndarray) -> Iterator[int]:
        """Notices that share enough words with a block of these (sorted, distinct) known words."""
        place = {int(x): i for i, x in enumerate(numbers)}
        seen: set[int] = set()
        for j, x in enumerate(numbers.tolist()):
            for which in self.prefixes.get(x, ()):
                _, own, needed, _ = self.sets[which]
                if which in seen or len(numbers) < needed:
                    continue
                seen.add(which)
                i = int(np.searchsorted(own, x))
                if 1 + min(len(own) - i - 1, len(numbers) - j - 1) < needed:
                    continue
                if sum(int(y) in place for y in own[i:]) >= needed:
                    yield which


def order_notices(docs: DataFrame, notices: list[tuple[str, str]], text: str = "text", containment: float = CONTAINMENT,
                  telling: dict[str, list[list[str]]] = TELLING) -> Notices:
    """Number the notices' words by their frequency in all of docs, rarest first."""
    sets = [(label, np.unique(_hashes(notice)), len(_hashes(notice))) for label, notice in notices]
    known = np.unique(np.concatenate([s for _, s, _ in sets]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for block in arrays.blocks(batch.column(0)):
                h = arrays.words(block, arrays.LETTERS_DIGITS, lower=True).hash
                at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                total += np.bincount(at[known[at] == h], minlength=len(known))
        yield pa.record_batch([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(known), np.int64)
    for word, n in counts:
        frequency[word] = n
    number = np.empty(len(known), np.int64)
    number[np.lexsort((known, frequency))] = np.arange(len(known))
    ordered, prefixes = [], {}
    for which, (label, own, n) in enumerate(sets):
        own = np.sort(number[np.searchsorted(known, own)])
        needed = max(1, math.ceil(containment * len(own) - 1e-9))
        ordered.append((label, own, needed, int(n / containment)))
        for x in own[: len(own) - needed + 1].tolist():
            prefixes.setdefault(x, []).append(which)
    groups = [[[_hashes(phrase) for phrase in group] for group in telling.get(notice, [])] for _, notice in notices]
    return Notices(known, number, ordered, prefixes, groups, max(size for *_, size in ordered))


def _phrase_starts(h: np.ndarray, row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    n = len(h) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    found = row[:n] == row[len(phrase) - 1 :]
    for i, x in enumerate(phrase):
        found &= h[i : i + n] == x
    return np.flatnonzero(found)


def scan(docs: DataFrame, notices: Notices, phrases: list[tuple[str, str]] = PHRASES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its words, the places of phrases (number, first and last word),
    the labels of phrases, of phrases and notices together, and the highest
    containment of a notice (1 where a phrase is found)."""
    spelled = [(_hashes(phrase), label) for phrase, label in phrases]
    shared = docs.sparkSession.sparkContext.broadcast(notices)
    rare = np.zeros(len(notices.known), bool)
    rare[np.isin(notices.number, list(notices.prefixes))] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            rows = []
            for block in arrays.blocks(batch.column(1)):
                w = arrays.words(block, arrays.LETTERS_DIGITS, lower=True)
                places: list[list[int]] = [[] for _ in range(block.rows)]
                base: list[set[str]] = [set() for _ in range(block.rows)]
                labels: list[set[str]] = [set() for _ in range(block.rows)]
                score = [0.0] * block.rows
                for phrase, label in spelled:
                    for i in _phrase_starts(w.hash, w.row, phrase).tolist():
                        r = int(w.row[i])
                        places[r].append(i - int(w.first[r]))
                        base[r].add(label)
                        score[r] = 1.0
                at = np.minimum(np.searchsorted(m.known, w.hash), len(m.known) - 1)
                known = m.known[at] == w.hash
                numbers = np.where(known, m.number[at], -1)
                done = set()
                for i in np.flatnonzero(known & rare[at]).tolist():
                    r = int(w.row[i])
                    start, end = int(w.first[r]), int(w.first[r + 1])
                    part = (i - start) // m.run_words
                    for a in {start + max(0, part - 1) * m.run_words, start + part * m.run_words}:
                        if a in done:
                            continue
                        done.add(a)
                        for label, containment in m.matches(numbers[a : (b := min(a + 2 * m.run_words, end))], w.hash[a:b]):
                            labels[r].add(label)
                            score[r] = max(score[r], containment)
                for r, n in enumerate(w.counts().tolist()):
                    p = places[r]
                    rows.append((n, len(p), min(p, default=None), max(p, default=None), sorted(base[r]), sorted(base[r] | labels[r]), score[r]))
            names = ["n_words", "n_places", "first_word", "last_word", "phrase_labels", "labels", "score"]
            kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
            yield pa.record_batch([batch.column(0), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))], [key, *names])

    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words bigint, n_places bigint, first_word bigint, last_word bigint, "
              "phrase_labels array<string>, labels array<string>, score double")
    return docs.select(key, text).mapInArrow(run, schema)


def licence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    docs = read(spark, data_dir, "documents")
    found = scan(docs, order_notices(docs, NOTICES))
    return found.select("doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
