"""Texts encoded chunk by chunk, compared with the tokenizer itself."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa

from newsloom.llm import chunks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", " ", "  ", "\n", ".", "'", "'s", "re", "é", "É", "×", "\u3000", "12", "<|endoftext|>", "|>", "日本", "\r\n", "“", "Σ", "\u0301", "the ",
         "Word"]


def reference(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_chunked_encoding_equals_tokenizer():
    """Random mixes of made-up parts, long enough for several chunks, met for the first and the second time."""
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(PARTS, n)) for n in rng.choice([0, 1, 5, 900], 400)] + [None, "x" * 5000, " " * 900]
    encoder = chunks.ChunkEncoder(PATH)
    want = [reference(encoder.tokenizer, t) for t in texts]
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [x for x, _ in want]
        assert encoder.decode(ids, sizes).to_pylist() == [y for _, y in want]


def test_small_tables_give_the_same_ids():
    encoder = chunks.ChunkEncoder(PATH, chunks=3)
    encoder.words.most = 3
    texts = [" ".join(f"{w}{i}" for i in range(200)) for w in "abca"]
    for text in texts:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == reference(encoder.tokenizer, text)[0]


def test_shared_passages_fall_into_shared_chunks():
    passage = " ".join(f"word{i}" for i in range(500))
    encoder = chunks.ChunkEncoder(PATH)
    encoder.encode(pa.array(["one start " + passage]))
    known = len(encoder.chunks.keys)
    encoder.encode(pa.array(["quite another beginning of it, " + passage + " and end"]))
    assert len(encoder.chunks.keys) - known <= 4 < known


def test_table_of_texts(spark):
    """Repeated rows, a null text and columns named like results."""
    rows = [(1, "A b.", "x"), (1, "A b.", "x"), (2, None, "y"), (3, "", None), (None, "é\n", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    encoder = chunks.ChunkEncoder(PATH)
    want = Counter()
    for i, text, _ in rows:
        ids, decoded = reference(encoder.tokenizer, text)
        want[i, tuple(ids), decoded] += 1
    got = chunks.encode_texts(docs, PATH, ["doc_id", "tokens"])
    assert Counter((r.doc_id, tuple(r.tokens), r.decoded) for r in got.collect()) == want
    digests = Counter()
    for (i, ids, decoded), n in want.items():
        digests[i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()] += n
    assert Counter(map(tuple, chunks.encoding_digests(docs, PATH, ["doc_id"]).collect())) == digests
    assert chunks.encoding_digests(docs.limit(0), PATH, ["doc_id"]).count() == 0
