"""Phrase statistics compared with counting every phrase of every text."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsloom.llm import phrases

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_counts(docs):
    """For each language, how often every phrase of up to four words occurs."""
    counts = defaultdict(Counter)
    for _, text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def reference(docs, least=30, most=2000):
    rows = set()
    for lang, f in phrase_counts(docs).items():
        total = sum(n for p, n in f.items() if " " not in p)
        often = {p: n for p, n in f.items() if " " in p and n >= least}
        covered = set()
        for p, n in often.items():
            words = p.split(" ")
            for size in range(2, len(words)):
                for i in range(len(words) - size + 1):
                    inner = " ".join(words[i:i + size])
                    if 100 * n >= 80 * f[inner]:
                        covered.add(inner)
        found = []
        for p, a in often.items():
            words = p.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])], k) for k in range(1, len(words))]
            score, k, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
            if p not in covered:
                found.append((-score, -a, p.encode(), p, a, left, right))
        rows |= {(lang, i + 1, p, a, x, y, total, -s) for i, (s, _, _, p, a, x, y) in enumerate(sorted(found)[:most])}
    return rows


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: fixed phrases in noise, copies, runs of one word, odd white space, nulls, a long text."""
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["New", "york", "new york", "état major général", "a b c d", "x\x0by", "!", ".", ", ", "\t", "  ", "\r\n"]
    weight = 1 / np.arange(3, len(vocabulary) + 3)
    text = lambda n: " ".join(rng.choice(vocabulary, n, p=weight / weight.sum()))
    shared = text(300)
    rows = [(i, text(int(rng.integers(1, 200))) + (" " + shared if i % 3 == 0 else ""), ["en", "fr", None][i % 3]) for i in range(90)]
    return rows + [rows[0], rows[0], (200, None, "en"), (201, "", "de"), (202, "same " * 500, "en"), (203, text(8000), "fr"), (204, "und", "und")]


def test_documents_match_counting_everything(spark, docs, workdir):
    table = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, lang string, phrase string")
    table.repartition(5).write.parquet(f"{workdir}/documents.parquet")
    got = phrases.document_phrases(spark, workdir)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    rows, want = list(map(tuple, got.collect())), reference(docs)
    assert len(rows) == len(want) and set(rows) == want and len(want) > 100


def test_frequent_phrases_and_limit(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = phrases.frequent_phrases(table, least=5, longest=3)
    want = {(lang, p, n) for lang, f in phrase_counts(docs).items() for p, n in f.items() if n >= 5 and p.count(" ") < 3}
    assert {(r.lang, r.phrase, r.n) for r in found.where("phrase is not null").collect()} == want
    top = phrases.collocations(found, most=3).groupBy("lang").count().collect()
    assert all(r["count"] <= 3 for r in top)


def test_chunks_stand_for_copies(spark, docs, workdir):
    """A second copy of every text adds no chunk."""
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    once = phrases.chunk_dictionary(table, f"{workdir}/once")
    twice = phrases.chunk_dictionary(table.union(table), f"{workdir}/twice")
    assert once.count() == twice.count() and twice.selectExpr("sum(n)").first()[0] == 2 * once.selectExpr("sum(n)").first()[0]


def test_no_documents(spark, docs):
    none = spark.createDataFrame(docs, "doc_id long, text string, lang string").limit(0)
    assert phrases.collocations(phrases.frequent_phrases(none)).count() == 0
