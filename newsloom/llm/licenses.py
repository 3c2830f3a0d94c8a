"""License notices in documents: a set-similarity join between text and notice templates.

A block is a run of as many words as a template has.  A block matches when it holds at least the
share ``containment`` of the template's distinct words.  Template words are ordered by how often they
occur in all documents, rarest first.  A matching block must hold one of the first few of them (the prefix),
so only blocks around such words are counted, and only in texts long enough to match (length filter); a block
is given up when the words after its prefix word cannot make up the rest (positional filter).

Some short phrases are matched exactly: their words must stand in order, one after another.
Null or empty texts have no words and no notice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.words import Words, hash_words, read_words, slices, with_text_columns
from newsloom.sources.tables import load

#: Phrases whose every place is counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that license holders ask to be copied, by label.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2.0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by-nc 4.0"),
    ("cc-by-sa-4.0", "licensed under cc by-sa 4.0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related rights"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the gnu general public license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


def word_frequencies(docs: DataFrame, words: list[str], text: str = "text") -> dict[str, int]:
    """How often each of a few given words occurs in all documents."""
    hashes = {w: hash_words(w)[0] for w in words}
    asked = np.sort(np.array(list(hashes.values()), np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(asked), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = read_words(part.column("text")).hashes
                at = np.minimum(np.searchsorted(asked, found), len(asked) - 1)
                total += np.bincount(at[asked[at] == found], minlength=len(asked))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked))), pa.array(total)], ["word", "n"])

    rows = (docs.select(F.col(text).alias("text")).mapInArrow(count, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    n = {int(asked[r.word]): r.n for r in rows}
    return {w: n.get(int(h), 0) for w, h in hashes.items()}


class Template:
    """A notice as a set of words, rarest first."""

    def __init__(self, label: str, text: str, frequencies: dict[str, int], containment: float):
        words = "".join(c if c.isalnum() else " " for c in text).split()
        self.label, self.size = label, len(words)
        ranked = sorted(set(words), key=lambda w: (frequencies[w], w))
        self.words = np.array([hash_words(w)[0] for w in ranked], np.uint64)
        self.needed = math.ceil(containment * len(ranked) - 1e-9)
        self.prefix = len(ranked) - self.needed + 1

    def best(self, words: Words, places: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts with a matching block and the greatest share found in each.

        ``places`` are where any template word stands, in order; ``ranks`` tell its rank here, or -1.
        """
        none = np.empty(0, np.int64), np.empty(0)
        places, ranks = places[ranks >= 0], ranks[ranks >= 0]
        seeds = places[ranks < self.prefix]
        if not len(seeds):
            return none
        text = np.searchsorted(words.first, seeds, "right") - 1
        first, last = words.first[text], words.first[text + 1] - self.size
        starts = np.concatenate([np.clip(seeds - shift, first, np.maximum(last, first)) for shift in range(self.size)])
        starts = np.unique(starts)
        held = np.zeros(len(starts), np.int64)
        for rank in range(len(self.words)):  # a block that lacks too many of the rarest words is given up
            own = places[ranks == rank]
            text = np.searchsorted(words.first, starts, "right") - 1
            stop = np.minimum(starts + self.size, words.first[text + 1])
            held += np.searchsorted(own, stop) > np.searchsorted(own, starts)
            keep = held + len(self.words) - rank - 1 >= self.needed
            starts, held = starts[keep], held[keep]
            if not len(starts):
                return none
        text = np.searchsorted(words.first, starts, "right") - 1
        share = np.zeros(len(words.first) - 1)
        np.maximum.at(share, text, held / len(self.words))
        text = np.unique(text)
        return text, share[text]


def _phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand in a row within one text."""
    at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        at = at[words.hashes[at + i] == word]
    text = np.searchsorted(words.first, at, "right") - 1
    return at[at + len(phrase) <= words.first[text + 1]]


def find_licenses(docs: DataFrame, keep: list[str], text: str = "text", containment: float = 0.9,
                  notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """The columns ``keep`` of every document with the license notices of its text.

    Adds ``n_words``; ``n_base``, the number of places of the exact phrases; ``first_word`` and
    ``last_word``, their smallest and largest start (null without one); ``base_labels``, their labels;
    ``labels``, those and the labels of all matching templates; and ``score``, the greatest share of
    a template's words found in one block (1 with an exact phrase, 0 without a match).  The
    documents are read twice: once to order the template words by frequency.
    """
    vocabulary = sorted({w for _, t in notices for w in "".join(c if c.isalnum() else " " for c in t).split()})
    frequencies = word_frequencies(docs, vocabulary, text)
    templates = [Template(label, t, frequencies, containment) for label, t in notices]
    exact = [(hash_words(p), label) for p, label in phrases.items()]
    known = np.unique(np.concatenate([t.words for t in templates]))
    ranks = np.full((len(templates), len(known)), -1)
    for i, t in enumerate(templates):
        ranks[i, np.searchsorted(known, t.words)] = np.arange(len(t.words))

    def scan(column: pa.Array) -> list:
        words = read_words(column)
        n = len(column)
        labels, base = [set() for _ in range(n)], [set() for _ in range(n)]
        count, low, high = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        score = np.zeros(n)
        for phrase, label in exact:
            at = _phrase_places(words, phrase)
            owner = np.searchsorted(words.first, at, "right") - 1
            count += np.bincount(owner, minlength=n)
            np.minimum.at(low, owner, at - words.first[owner])
            np.maximum.at(high, owner, at - words.first[owner])
            for i in np.unique(owner):
                base[i].add(label)
                labels[i].add(label)
                score[i] = 1.0
        if len(words.hashes):
            slot = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            places = np.flatnonzero(known[slot] == words.hashes)
            for t, rank in zip(templates, ranks):
                for i, share in zip(*t.best(words, places, rank[slot[places]])):
                    labels[i].add(t.label)
                    score[i] = max(score[i], share)
        none = count == 0
        return [words.counts().astype(np.int64), count, pa.array(low, mask=none), pa.array(high, mask=none),
                [",".join(sorted(x)) for x in base], [",".join(sorted(x)) for x in labels], score]

    return with_text_columns(docs, scan, "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                         "base_labels string, labels string, score double", keep, text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document: where known phrases stand and which notices the text holds."""
    return find_licenses(load(spark, root, "documents"), ["doc_id"])
