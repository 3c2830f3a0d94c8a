"""BPE encoding and decoding of whole texts, with shared chunks encoded once.

Texts are cut where a rolling hash of the last few bytes hits a fixed value.  Such cuts follow the
content, so copies and shared passages fall into the same chunks wherever they stand, and a chunk
that was met before needs no encoding: its ids are taken from a table.

A cut can fall inside a word, where the ids of two chunks don't join up.  The tokenizer never looks across
white space, so both sides agree with the whole text from the nearest white space on.  The stretch
between, a word as a rule, is encoded anew; it reaches over as many chunks as have no white space.  The
result equals the tokenizer's ids for the whole text.

Every Python worker keeps tables of bounded size; what is dropped is encoded again.  Null texts are
empty and have no ids.  Repeated rows have a result each.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.encoding import BLANK, MARK, IdTable, PieceEncoder, WordTable, inner_bytes, latin_letters, load_tokenizer
from newsloom.llm.words import text_bytes, with_text_columns, within
from newsloom.sources.tables import load

#: White space that stands in no word, whatever the tokenizer.
WHITE = BLANK & ~np.isin(np.arange(256), [28, 29, 30, 31])
_SPREAD = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)


def content_cuts(data: np.ndarray, bits: int = 7) -> np.ndarray:
    """Places where a rolling hash of the eight bytes before ends in ``bits`` zeros: every 128 bytes or so."""
    rolled = _SPREAD[data]
    for step in (1, 2, 4):  # hashes of two, four and eight bytes
        turned = (rolled << np.uint32(step)) | (rolled >> np.uint32(32 - step))
        rolled = rolled.copy()
        rolled[step:] ^= turned[:-step]
    return np.flatnonzero(rolled >> np.uint32(32 - bits) == 0) + 1


class ChunkEncoder:
    """Encodes texts with a tokenizer that drops white space, and remembers chunks and words."""

    def __init__(self, path: str, chunks: int = 400_000):
        self.tokenizer = load_tokenizer(path)
        self.words = WordTable(PieceEncoder(self.tokenizer, "[a-zß-öø-ÿ]+"))
        self.chunks = IdTable(chunks)
        self.inside = inner_bytes(self.tokenizer)
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        data, ends = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        white = np.flatnonzero(WHITE[data])
        edges = np.union1d(ends, content_cuts(data))
        edges = edges[edges <= len(data)]
        # The part of every chunk from its first white space to its last.
        low, high = np.searchsorted(white, edges[:-1]), np.searchsorted(white, edges[1:]) - 1
        low, high = low[low <= high], high[low <= high]
        inner, after = white[low], white[high] + 1
        # Between two such parts, and at the ends of texts, lies a stretch without white space.
        first, last = np.sort(np.append(ends[:-1], after)), np.sort(np.append(inner, ends[1:]))
        filled = first < last
        first, last = first[filled], last[filled]

        word_ids, n_word = self.words.words(data, first, last)  # copied: the table may be emptied by new chunks
        at_chunk, n_chunk = self.chunks.look_up(data, inner, after, lambda a, b: self._learn(data, a, b))
        place = np.argsort(np.append(first, inner), kind="stable")
        sizes = np.append(n_word, n_chunk)
        begin = np.empty(len(sizes), np.int64)
        begin[place] = np.cumsum(sizes[place], dtype=np.int64) - sizes[place]
        ids = np.empty(int(sizes.sum()), np.int32)
        ids[within(begin[:len(first)], n_word)] = word_ids
        ids[within(begin[len(first):], n_chunk)] = self.chunks.ids[within(at_chunk, n_chunk)]
        text = np.searchsorted(ends, np.append(first, inner), "right") - 1
        return ids, np.bincount(text, sizes, len(texts)).astype(np.int64)

    def _learn(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new chunks, which begin and end with white space."""
        sizes = stops - starts
        own = data[within(starts, sizes)]
        white = WHITE[own]
        letter = latin_letters(own)
        cut = np.diff(white, prepend=True)
        cut[1:] |= letter[:-1] & MARK[own[1:]] & ~self.inside[own[1:]]
        at = np.flatnonzero(cut)
        at, until = at, np.append(at[1:], len(own))
        word = ~white[at]
        at, until = at[word], until[word]
        ids, n = self.words.words(own, at, until)
        chunk = np.searchsorted(np.cumsum(sizes), at, "right")
        return ids, np.bincount(chunk, n, len(starts)).astype(np.int32)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The texts that the ids stand for: this tokenizer's tokens, joined by blanks."""
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), self.tokens.take(pa.array(ids))), " ")


_encoders: dict[str, ChunkEncoder] = {}


def encode_texts(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``tokens``, the ids of each text, and ``decoded``, the text made from them."""
    return _with_ids(docs, tokenizer, keep, text, "tokens array<int>, decoded string", lambda ids, ends, decoded: [
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), decoded])


def encoding_digests(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``n_tokens`` and the SHA-256 of the ids (as 32-bit integers) and of the decoded text."""
    def digests(ids: np.ndarray, ends: np.ndarray, decoded: pa.Array) -> list:
        ids = ids.astype("<u4")
        texts, at = text_bytes(decoded)
        return [np.diff(ends), [sha256(ids[a:b]).hexdigest() for a, b in zip(ends, ends[1:])],
                [sha256(texts[a:b]).hexdigest() for a, b in zip(at, at[1:])]]

    return _with_ids(docs, tokenizer, keep, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def _with_ids(docs: DataFrame, tokenizer: str, keep: list[str], text: str, schema: str, describe) -> DataFrame:
    def compute(column: pa.Array) -> list:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = ChunkEncoder(tokenizer)
        encoder = _encoders[tokenizer]
        ids, sizes = encoder.encode(column)
        return describe(ids, np.concatenate([[0], np.cumsum(sizes)]), encoder.decode(ids, sizes))

    return with_text_columns(docs, compute, schema, keep, text, most=2 << 20)


def document_encodings(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, and checksums of its ids and of the text decoded from them.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(load(spark, root, "documents"), tokenizer, ["doc_id"])
