"""Toxic documents, found by a convolutional text classifier trained in numpy.

A word is the sum of two hashed embeddings: one of the whole word and one of its stem (the first four
letters), so inflected forms are known from each other.  Filters of one, two and three words slide over
the whole text, the strongest answer of each filter counts, and a logistic unit weighs them.
Embeddings start from how much more often a word stands in toxic texts; everything is then trained by
gradient descent.  Finally, a threshold is chosen for each language on texts kept out of training, and scores
are shifted so that 0.5 is the threshold.  The language of a text is told from its letters.

The classifier is fitted on a bounded sample of labelled documents.  Every text is scored whole; null texts and texts
without a letter score as texts without any known word.  Without labels of both kinds nothing is toxic.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.languages import PART, LanguageModel, Letters
from newsloom.llm.words import mix, with_text_columns
from newsloom.sources.tables import load

WIDTHS = (1, 2, 3)
_SLOTS = 1 << 20


def _word_keys(letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their stems.  A word is known by its length, first eight and last four letters."""
    whole, stem = letters.sizes.astype(np.uint64), np.ones(len(letters.sizes), np.uint64)
    step = np.uint64(0x9E3779B97F4A7C15)
    for i in range(12):
        at = letters.starts + (i if i < 8 else letters.sizes + 7 - i)
        inside = (letters.sizes > i) if i < 8 else (letters.sizes > i - 8)
        code = np.where(inside, letters.codes[np.clip(at, 0, len(letters.codes) - 1)], 0).astype(np.uint64)
        whole = (whole + code) * step
        whole ^= whole >> np.uint64(31)
        if i < 4:
            stem = (stem + code) * step
            stem ^= stem >> np.uint64(31)
    return mix(whole), mix(stem + np.uint64(1))


@dataclass
class Vocabulary:
    """Rows of known words in a hash table; row 0 stands for all others."""

    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Vocabulary:
        """Where two keys fall on one slot, the more frequent one has it."""
        order = np.argsort(counts, kind="stable")
        table, rows = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        slot = (keys[order] & np.uint64(_SLOTS - 1)).astype(np.int64)
        table[slot], rows[slot] = keys[order], order + 1
        return cls(table, rows)

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        """Only the slots in use are sent to other processes."""
        used = np.flatnonzero(self.rows)
        return self.keys[used], self.rows[used]

    def __setstate__(self, used: tuple[np.ndarray, np.ndarray]) -> None:
        self.keys, self.rows = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        slot = (used[0] & np.uint64(_SLOTS - 1)).astype(np.int64)
        self.keys[slot], self.rows[slot] = used

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        return np.where(self.keys[slot] == keys, self.rows[slot], 0)


def _responses(products: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Sum of products of consecutive words; what lies past the end of a text adds nothing."""
    total = products[0].copy()
    for shift, more in enumerate(products[1:], 1):
        moved = np.zeros_like(more)
        moved[:-shift] = more[shift:]
        for back in range(1, shift + 1):
            ends = first[1:] - back
            moved[ends[ends >= first[:-1]]] = 0
        total += moved
    return total


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    words: np.ndarray
    filters: list[np.ndarray]  # for each width: word in the window, embedding, filter
    bias: np.ndarray
    weights: np.ndarray
    languages: LanguageModel | None
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.0

    def __post_init__(self) -> None:
        self.steps: dict[str, np.ndarray] = {}
        self.tables: list | None = None

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, languages: list[str | None], size: int = 8, filters: int = 4,
            epochs: int = 8, seed: int = 1) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        words_of = [np.stack(_word_keys(x), axis=1) for x in (Letters.read([t]) for t in texts)]
        first = np.cumsum([0, *map(len, words_of)])
        once = [np.unique(x) for x in words_of]  # each word once for a text
        known, word = np.unique(np.concatenate(once), return_inverse=True)
        text = np.repeat(np.arange(len(texts)), [len(x) for x in once])
        kept_out = rng.random(len(texts)) < 0.2
        bad = np.bincount(word, toxic[text] * ~kept_out[text], len(known))
        good = np.bincount(word, (1 - toxic[text]) * ~kept_out[text], len(known))
        often = bad + good >= 2
        lift = np.log((bad + 0.5) / (toxic[~kept_out].sum() + 1)) - np.log((good + 0.5) / ((1 - toxic)[~kept_out].sum() + 1))
        words = rng.normal(0, 0.05, (often.sum() + 1, size))
        words[0], words[1:, 0] = 0, lift[often] / 4
        layers = [rng.normal(0, 0.1, (w, size, filters)) for w in WIDTHS]
        for layer in layers:
            layer[:, 0, :] = np.abs(layer[:, 0, :]) + 0.5 / len(layer)
        known_langs = [(t, lang) for t, lang in zip(texts, languages) if isinstance(lang, str)]
        model = cls(Vocabulary.of(known[often], (bad + good)[often]), words, layers, np.zeros(filters * len(WIDTHS)),
                    np.append(np.full(filters * len(WIDTHS), 0.5), -1.0),
                    LanguageModel.fit(*map(list, zip(*known_langs))) if known_langs else None)
        rows = np.concatenate([model.vocabulary.find(x).astype(np.int32) for x in words_of])
        del words_of, once, known, word, text, bad, good, lift
        used = np.flatnonzero(~kept_out & (np.diff(first) > 0))
        balance = np.where(toxic == 1, (1 - toxic).sum(), toxic.sum()) / len(toxic)
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
                model._train(rows, first, batch, toxic, balance)
        model.words = model.words.astype(np.float32)
        model._calibrate([t for t, out in zip(texts, kept_out) if out], toxic[kept_out])
        return model

    def _step(self, name: str, value: np.ndarray, slope: np.ndarray, rate: float = 0.05) -> None:
        """One step of gradient descent with a rate of its own for each number."""
        seen = self.steps.setdefault(name, np.full_like(value, 1e-4))
        seen += slope ** 2
        value -= rate * slope / np.sqrt(seen)

    def _train(self, rows, first, batch, toxic, balance) -> None:
        counts = first[batch + 1] - first[batch]
        ends = np.concatenate([[0], np.cumsum(counts)])
        own = rows[np.repeat(first[batch] - ends[:-1], counts) + np.arange(ends[-1])]
        vectors = self.words[own[:, 0]] + self.words[own[:, 1]]
        n = self.filters[0].shape[2]
        best, pooled = [], []
        for layer in self.filters:
            answers = _responses([vectors @ part for part in layer], ends)
            best.append(np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(ends, ends[1:])]))
            pooled.append(np.take_along_axis(answers, best[-1], axis=0))
        pooled = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights[:-1] + self.weights[-1], -30, 30))) - toxic[batch])
        error = (error * balance[batch] / len(batch))[:, None]
        back = error * self.weights[:-1] * (pooled > 0)
        word_slope = np.zeros_like(vectors)
        for i, (layer, place) in enumerate(zip(self.filters, best)):
            part, slope = back[:, i * n:(i + 1) * n], np.zeros_like(layer)
            for j in range(len(layer)):
                inside = place + j < ends[1:, None]
                at, pull = np.where(inside, place + j, 0), np.where(inside, part, 0)
                slope[j] = np.einsum("df,dfe->ef", pull, vectors[at])
                np.add.at(word_slope, at, pull[:, :, None] * layer[j].T[None])
            self._step(f"filter{i}", layer, slope, 0.02)
        self._step("weights", self.weights, np.append((error * pooled).sum(0), error.sum()))
        self._step("bias", self.bias, back.sum(0))
        touched = np.flatnonzero(word_slope.any(axis=1))
        slope = np.zeros_like(self.words)
        np.add.at(slope, own[touched].T, word_slope[touched][None])
        slope[0] = 0
        changed = np.flatnonzero(slope.any(axis=1))
        seen = self.steps.setdefault("words", np.full_like(self.words, 1e-4))
        seen[changed] += slope[changed] ** 2
        self.words[changed] -= 0.02 * slope[changed] / np.sqrt(seen[changed])

    def logits(self, letters: Letters) -> np.ndarray:
        if self.tables is None:  # every word's share in the answers of all filters
            self.tables = [[(self.words @ part).astype(np.float32) for part in layer] for layer in self.filters]
        rows = [self.vocabulary.find(k) for k in _word_keys(letters)]
        full = np.flatnonzero(np.diff(letters.first) > 0)
        n = self.filters[0].shape[2]
        pooled = np.tile(np.maximum(self.bias, 0), (len(letters.first) - 1, 1))
        for i, layer in enumerate(self.tables if len(full) else []):
            answers = _responses([table[rows[0]] + table[rows[1]] for table in layer], letters.first)
            own = slice(i * n, (i + 1) * n)
            pooled[full, own] = np.maximum(np.maximum.reduceat(answers, letters.first[full]) + self.bias[own], 0)
        return pooled @ self.weights[:-1] + self.weights[-1]

    def _languages(self, letters: Letters) -> list[str | None]:
        if not self.languages:
            return [None] * (len(letters.first) - 1)
        sums = np.concatenate([np.zeros((1, len(self.languages.names))),
                               np.cumsum(self.languages.word_scores(letters), axis=0, dtype=np.float64)])
        best = (sums[letters.first[1:]] - sums[letters.first[:-1]]).argmax(axis=1)
        return [self.languages.names[i] for i in best]

    def _calibrate(self, texts: list[str], toxic: np.ndarray, least: int = 5) -> None:
        """Thresholds with the fewest errors on texts kept out of training; a language with few of them takes the common one."""
        parts = [Letters.read([t]) for t in texts]
        logits = np.concatenate([np.empty(0), *map(self.logits, parts)])
        langs = np.array([self._languages(x)[0] for x in parts], dtype=object)
        self.threshold = _best_cut(logits, toxic, 0.0)
        for lang in {x for x in langs if x}:
            own = langs == lang
            if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= least:
                self.thresholds[lang] = _best_cut(logits[own], toxic[own], self.threshold)
        self.steps, self.tables = {}, None  # not needed, or quickly made again, where the model is used

    def score(self, texts: list[str | None]) -> np.ndarray:
        letters = Letters.read(texts)
        cut = np.array([self.thresholds.get(x, self.threshold) for x in self._languages(letters)])
        return 1 / (1 + np.exp(-np.clip(self.logits(letters) - cut, -30, 30)))


def _best_cut(logits: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """Middle of the widest gap between two scores among those with the fewest errors."""
    if not 0 < toxic.sum() < len(toxic):
        return default
    order = np.argsort(logits)
    value, label = logits[order], toxic[order]
    errors = np.cumsum(label)[:-1] + (1 - label)[::-1].cumsum()[::-1][1:]
    gap = np.where(errors == errors.min(), np.diff(value), -1)
    at = gap.argmax()
    return float(value[at] + value[at + 1]) / 2


def _fit_stored(rows: pa.Table) -> pa.Table:
    """The pickled classifier, or no row if the sample lacks toxic or other texts."""
    rows = rows.sort_by("at")  # reruns see the texts in the same order
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    models = []
    if 0 < toxic.sum() < len(toxic):
        models.append(pickle.dumps(ToxicityModel.fit(rows.column("text").to_pylist(), toxic, rows.column("lang").to_pylist())))
        pa.default_memory_pool().release_unused()
    return pa.table({"model": pa.array(models, pa.binary())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 1500, key: str = "doc_id", text: str = "text",
                 lang: str = "lang", label: str = "toxic", longest: int = 20_000) -> ToxicityModel | None:
    """Fit a classifier on at most ``rows`` toxic and ``2 * rows`` other documents, chosen by a hash of their id.

    Texts of more than ``longest`` characters are not used for fitting, which bounds the sample.  One task trains on it;
    the driver only gets the model.
    """
    order = F.xxhash64(key)
    marked = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("toxic"))
    chosen = (marked.where("toxic = 1").orderBy(order).limit(rows)
              .unionByName(marked.where("toxic = 0").orderBy(order).limit(2 * rows)))
    sample = (docs.select(F.col(key), F.col(text).alias("text"), F.col(lang).alias("lang"))
              .where(F.col("text").isNotNull() & (F.length("text") <= longest))
              .join(F.broadcast(chosen), key).dropDuplicates([key]).select("text", "lang", "toxic", order.alias("at")))
    found = sample.groupBy().applyInArrow(_fit_stored, "model binary").collect()
    return pickle.loads(found[0].model) if found else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: list[str], text: str = "text",
                   only_clean: bool = False) -> DataFrame:
    """The columns ``keep`` with ``score`` (from 0 to 1) and ``predicted`` (1 from 0.5 on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list:
        own = shared.value
        found = own.score(column.to_pylist()) if own else np.zeros(len(column))
        return [found, (found >= 0.5).astype(np.int32), found < 0.5]

    scored = with_text_columns(docs, score, "score double, predicted int, clean boolean", keep, text,
                               "clean" if only_clean else None, PART)
    return scored.drop("clean")


def _learnt_from(key: str = "doc_id") -> F.Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 != 0


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a classifier fitted on ``labels`` doesn't find toxic, with all their columns."""
    model = fit_toxicity(docs, labels.where(_learnt_from()))
    hidden = docs.withColumnsRenamed({c: f"__{i}" for i, c in enumerate(docs.columns)})
    text = hidden.columns[docs.columns.index("text")]
    kept = score_toxicity(hidden, model, hidden.columns, text, only_clean=True)
    return kept.select(*(F.col(f"__{i}").alias(c) for i, c in enumerate(docs.columns)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs = load(spark, root, "documents")
    model = fit_toxicity(docs, load(spark, root, "labels").where(_learnt_from()))
    rows = docs.select("doc_id", "text", F.coalesce(~_learnt_from(), F.lit(False)).alias("held_out"))
    return score_toxicity(rows, model, ["doc_id", "held_out"])
