"""Language of text, word by word.

Every word gets a score for each language it can belong to: first the scripts of its letters narrow
the languages down to those that use them, then the frequencies of its letter triples in each
language are added up.  A Viterbi pass over all words of a text finds the best labels when every change
of language costs a penalty, so spans of another language are found and single odd words are not.

The model is fitted on a bounded sample of labelled texts; whole texts are labelled, however long.
Null texts and texts without a letter are ``und``.  So is everything if no labelled text was given.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.words import with_text_columns
from newsloom.sources.tables import load

UNKNOWN = "und"

#: First code points of ranges of letters, and the script of each range.
SCRIPTS = [
    (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "Lao"),
    (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"),
    (0x13A0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"),
    (0x3130, "Hangul"), (0x3190, "Kana"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD800, "other"),
    (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"), (0x40000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_TRIPLES = 1 << 16
#: Bytes of text read at a time: letters take up to a hundred times their space while they are read.
PART = 512 << 10
_tables: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For every code point: 0 if it isn't a letter, else 1 plus the number of its script."""
    if not _tables:
        first = np.array([a for a, _ in SCRIPTS])
        script = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.uint8)
        is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        at = np.searchsorted(first, np.arange(0x110000), "right") - 1
        _tables.append(np.where(is_letter, script[np.maximum(at, 0)] + 1, 0).astype(np.uint8))
    return _tables[0]


@dataclass
class Letters:
    """All words of some texts, as runs of letters: ``first[i]`` is the first word of text ``i``."""

    first: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    triples: np.ndarray
    scripts: np.ndarray
    codes: np.ndarray

    @classmethod
    def read(cls, texts: list[str | None]) -> Letters:
        joined = "\n".join(t or "" for t in texts) + "\n"
        codes = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
        script = _letters()[codes]
        inside = script > 0
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, stops = edge[::2], edge[1::2]
        codes = np.where(inside, codes, 0)
        ahead, behind = np.roll(codes, -1), np.roll(codes, 1)
        triples = ((behind * np.uint32(0x9E3779B1) + codes) * np.uint32(0x85EBCA77) + ahead) * np.uint32(0xC2B2AE3D)
        # A text's own end is the first line end past its length; small letters can differ in number.
        lengths = np.array([len((t or "").lower()) + 1 for t in texts])
        return cls(np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])), starts, stops - starts,
                   (triples >> np.uint32(16)).astype(np.int32), script[starts] - 1, codes)


@dataclass
class LanguageModel:
    names: list[str]
    triples: np.ndarray  # logarithms of frequencies, by triple and language
    scripts: np.ndarray  # whether a language uses a script, by script and language

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        names = sorted(set(languages))
        counts = np.ones((_TRIPLES, len(names)))
        scripts = np.zeros((len(SCRIPT_NAMES), len(names)))
        for i, name in enumerate(names):
            own = [t for t, lang in zip(texts, languages) if lang == name]
            for low in range(0, len(own), 100):
                letters = Letters.read(own[low:low + 100])
                counts[:, i] += np.bincount(letters.triples[letters.codes > 0], minlength=_TRIPLES)
                scripts[:, i] += np.bincount(letters.scripts, letters.sizes, len(SCRIPT_NAMES))
        used = scripts >= 0.01 * np.maximum(1, scripts.sum(0))
        used[~used.any(1)] = True  # a script that no language uses rules none out
        return cls(names, np.log(counts / counts.sum(0)).astype(np.float32), used)

    def word_scores(self, letters: Letters) -> np.ndarray:
        if not len(letters.starts):
            return np.zeros((0, len(self.names)), np.float32)
        # Runs between words hold no letters and would add the same to all languages' sums.
        edges = np.empty(2 * len(letters.starts), np.int64)
        edges[::2], edges[1::2] = letters.starts, letters.starts + letters.sizes
        scores = np.stack([np.add.reduceat(column[letters.triples], edges)[::2] for column in self.triples.T], axis=1)
        return np.where(self.scripts[letters.scripts], scores, scores.min(axis=1, keepdims=True) - 30)

    def label(self, letters: Letters, penalty: float) -> np.ndarray:
        """The best language of every word, with ``penalty`` for each change within a text."""
        scores = self.word_scores(letters)
        counts = np.diff(letters.first)
        labels = np.zeros(len(scores), np.int32)
        order = np.argsort(-counts, kind="stable")
        while len(order) and counts[order[0]]:  # texts of similar length together, a word of each at a time
            size = max(1, min(len(order), 400_000 // counts[order[0]]))
            own, order = order[:size], order[size:]
            _viterbi(scores, letters.first[own], counts[own], penalty, labels)
        return labels


def _viterbi(scores: np.ndarray, first: np.ndarray, counts: np.ndarray, penalty: float, labels: np.ndarray) -> None:
    """Write the labels of texts given in order of falling length."""
    active = len(counts) - np.searchsorted(counts[::-1], np.arange(1, counts[0] + 1))
    best = scores[first[:active[0]]].astype(np.float64) if counts[0] else None
    came = [None]
    for step in range(1, counts[0]):
        n = active[step]
        top = best[:n].argmax(axis=1)
        limit = best[np.arange(n), top] - penalty
        change = best[:n] < limit[:, None]
        came.append((change, top))
        best[:n] = np.where(change, limit[:, None], best[:n]) + scores[first[:n] + step]
    label = best.argmax(axis=1)
    for step in range(counts[0] - 1, -1, -1):
        n = active[step]
        labels[first[:n] + step] = label[:n]
        if step:
            change, top = came[step]
            label[:n] = np.where(change[np.arange(n), label[:n]], top, label[:n])


def fit_languages(docs: DataFrame, rows: int = 4000, text: str = "text", lang: str = "lang", order: str = "doc_id",
                  longest: int = 20_000) -> LanguageModel | None:
    """Fit a model on at most ``rows`` labelled texts, chosen by a hash of ``order``.

    Texts of more than ``longest`` characters are not used for fitting, which bounds the sample.
    """
    labelled = (docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & (F.length(text) <= longest))
                .select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(order, text).alias("at")))
    last = labelled.select("at").distinct().orderBy("at").limit(rows).agg(F.max("at")).first()[0]
    if last is None:
        return None
    sample = labelled.where(F.col("at") <= last).dropDuplicates(["at"]).toPandas()
    return LanguageModel.fit(sample.text.tolist(), sample.lang.tolist())


def label_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str], text: str = "text",
                    penalty: float = 12.0) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, the language of most letters, ``score``, its share of
    the letters, and ``spans``, the runs of words in one language (``lang``, ``words``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(column: pa.Array) -> list:
        own = shared.value
        letters = Letters.read(column.to_pylist())
        names = own.names if own else []
        labels = own.label(letters, penalty) if own else np.zeros(len(letters.starts), np.int32)
        text_of = np.repeat(np.arange(len(column)), np.diff(letters.first))
        share = np.bincount(text_of * max(1, len(names)) + labels, letters.sizes,
                            len(column) * max(1, len(names))).reshape(len(column), -1)
        total = share.sum(axis=1)
        known = (total > 0) & (len(names) > 0)
        pred = [names[i] if ok else UNKNOWN for i, ok in zip(share.argmax(axis=1), known)]
        score = np.where(known, share.max(axis=1) / np.maximum(total, 1), 0.0)
        new = np.flatnonzero((np.diff(text_of, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        if not own:
            new = new[:0]
        lengths = np.diff(new, append=len(labels)) if len(new) else new
        spans = pa.StructArray.from_arrays(
            [pa.array([names[i] for i in labels[new]], pa.string()), pa.array(lengths, pa.int32())], ["lang", "words"])
        ends = np.searchsorted(text_of[new], np.arange(len(column) + 1)).astype(np.int32)
        return [pred, score, pa.ListArray.from_arrays(pa.array(ends), spans)]

    return with_text_columns(docs, label, "lang_pred string, score double, spans array<struct<lang: string, words: int>>",
                             keep, text, most=PART)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = load(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return label_languages(docs, model, ["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score", "spans")
