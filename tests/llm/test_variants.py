"""Spelling variants compared with brute force over all pairs of words."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(n, seed=5, letters="abcdéÿ×", low=5, high=9):
    rng = np.random.default_rng(seed)
    return sorted({"".join(rng.choice(list(letters), rng.integers(low, high))) for _ in range(n)})


def test_near_pairs_match_brute_force():
    words = made_up_words(300) + ["aaaaa", "aaaaaa", "z" * 300, "z" * 301]
    got = set(zip(*(x.tolist() for x in variants.near_pairs(pa.array(words), pa.array(words), step=64))))
    assert got == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b)}


@pytest.mark.parametrize("part", [3, 4096])
def test_blocks_lose_no_pair(spark, part):
    """Also with blocks split into many parts, and an alphabet that fills only some classes."""
    words = made_up_words(250)
    table = spark.createDataFrame([(w,) for w in words], "word string")
    got = Counter(map(tuple, variants.near_words(table, part=part).collect()))
    assert got == Counter((a, b) for a in words for b in words if one_edit(a, b))


def reference(docs):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(small)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            n[run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_documents_match_brute_force(spark, workdir):
    """Made-up documents: chains of forms, ties, repeated rows, capitals, null and empty texts, a clashing column."""
    rng = np.random.default_rng(2)
    words = made_up_words(60, 8, "abcÉ", 4, 8)
    docs = [(i, " ".join(rng.choice(words, 400, p=(p := 1 / np.arange(1, len(words) + 1)) / p.sum()))) for i in range(40)]
    chain = "letter " * 48 + "lettes " * 12 + "lettas " * 3 + "LETTER letteer letteer letteer ab1cdefgh"
    docs += [(100, chain), (101, None), (102, ""), (None, "nobody nobody nobody"), docs[0], docs[0]]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, run string")
    table.write.parquet(f"{workdir}/documents.parquet")
    got = variants.document_spellings(spark, workdir)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, got.collect()))
    want = reference(docs)
    assert len(rows) == len(want) and set(rows) == want
    assert any(r[1] != r[2] for r in rows if r[1])


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert variants.spelling_forms(variants.word_counts(variants.with_slips(variants.text_runs(none)))).count() == 0
