"""Corpus operations on small invented documents, compared with plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import archives, contamination, languages, licenses, mixing, neighbours, overlaps, shards, tokens, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, shard string"


def numbered(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: empty and null ones, ties, repeated rows, a long text, and columns named like results."""
    near = numbered(200)
    texts = [near, near, near + " more", numbered(200, 500), None, "", " \n", "one two", "One TWO", numbered(30_000),
             "x " + numbered(12, 40) + " y", "Released under CC BY-NC 4.0. All rights\nreserved.", "ÉTÉ des cafés"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[3], (None, "no id", None, None, None, None)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination_matches_brute_force(spark, docs):
    items = spark.createDataFrame([(1, numbered(12, 40)), (2, "one two"), (3, None), (10, numbered(10, 505))],
                                  "item_id long, text string")
    got = contamination.contamination(docs, items)
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    want = Counter()
    for row in docs.collect():
        words, hit, found = re.findall(word, lower(row.text)), set(), set()
        for item in items.collect():
            own = re.findall(word, lower(item.text))
            for run in [own[i:i + 10] for i in range(max(1, len(own) - 9))] if own else []:
                for i in range(len(words) - len(run) + 1):
                    if words[i:i + len(run)] == run:
                        hit.update(range(i, i + len(run)))
                        found.add(str(item.item_id))
        want[row.doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got.collect()) == want
    clean = contamination.without_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in want.items() if not k[2])
    assert "SortMergeJoin" not in clean._jdf.queryExecution().executedPlan().toString()  # texts are not shuffled


def test_contamination_with_slack_finds_near_phrases(spark):
    rows = spark.createDataFrame([(1, "a b x c d"), (2, "d c b a")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c d")], "item_id string, text string")
    index = contamination.build_index(rows, contamination.scratch_dir(spark, "postings"))
    assert contamination.find_passages(index, items).count() == 0
    assert [r.row for r in contamination.find_passages(index, items, slack=1).collect()] == [0] or \
        contamination.find_passages(index, items, slack=1).count() == 1


def test_licenses(docs):
    found = {r.doc_id: r for r in licenses.find_licenses(docs, ["doc_id"]).collect()}
    row = found[11]
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (2, 2, 7, "cc-by,reserved")
    assert found[4].n_words == 0 and found[4].first_word is None and found[9].n_words == 30_000


def test_overlaps_match_brute_force(docs):
    got = overlaps.similar_sets(docs, width=3, percent=90).collect()
    assert len(got) == docs.count()
    group = {r.doc_id: r.group_key for r in got}
    assert group[0] == group[1] == group[2] != group[3] and group[7] == group[8]
    assert group[4] is None and group[5] is None and group[6] is None
    kept = overlaps.one_of_each(docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and ids[0] == ids[3] == ids[7] == 1 and not ids[1] + ids[2] + ids[8]
    assert ids[4] and ids[5] and ids[6] and ids[None]


def test_similar_sets_have_an_equal_part():
    rng = np.random.default_rng(6)
    hashes = lambda n: rng.integers(0, 2**64, n, np.uint64)
    for percent in (80, 90):
        for n in [*range(4, 40), 100, 777]:
            for _ in range(20):
                shared = hashes(n)
                extra = n * (100 - percent) // percent  # as many as the limit allows, on one side or on both
                left = rng.integers(0, extra + 1)
                a, b = (np.unique(np.append(shared, hashes(k))) for k in (left, extra - left))
                assert 100 * n >= percent * (n + extra)
                assert np.array_equal(a, b) or np.intersect1d(overlaps._parts(a, percent), overlaps._parts(b, percent)).size


def test_sets_that_share_a_phrase_do_not_meet(spark):
    words = np.random.default_rng(7).integers(0, 10**9, (60, 12)).astype(str)
    docs = spark.createDataFrame([(" ".join([*row, "all rights are reserved"]),) for row in words], "text string")
    assert overlaps._candidates(overlaps._with_sets(docs, 3, 90, [])).count() < 60


def test_prefix_tree_matches_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.choice(500, 60, replace=False)
    sets = [np.unique(np.append(rng.choice(base, 60 - rng.integers(0, 6), replace=False), rng.integers(500, 900, rng.integers(0, 4))))
            for _ in range(60)] + [rng.choice(500, 20, replace=False) for _ in range(20)]
    sizes = np.array([len(s) for s in sets])
    label = overlaps.PrefixTree(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), sizes).components(90)
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if both * 100 >= 90 * (len(a) + len(b) - both):
                want = [want[j] if x == want[i] else x for x in want]
    pairs = lambda x: {(i, j) for i in range(len(x)) for j in range(i) if x[i] == x[j]}
    assert pairs(list(label)) == pairs(want)


def test_token_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = tokens.write_tokens(docs, tokens.scratch_dir(spark, "tokens"), path, 2)
    encoder, want = Tokenizer.from_file(path), Counter()
    for row in docs.collect():
        want[row.doc_id, (*encoder.encode(row.text or "", add_special_tokens=False).ids, 2)] += 1
    assert Counter((r.doc_id, tuple(r.tokens)) for r in stored.collect()) == want
    rows = sorted(tokens.token_checksums(tokens.with_starts(stored), ["doc_id", "start", "n_tokens"]).collect(),
                  key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    sums = {(i, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in want}
    assert {(r.doc_id, r.ids_crc32) for r in rows} == sums


ODD_TEXTS = ["a  b", " a", "a ", "a\n b\n\nc", "x's don't I'LL", "é b\xa0c\u3000d", "日本語 t\tq", "\n", "x.\n\nY z", "A.B C..D!! e",
             "ÿß × µ ª", "x.\nY's q", "<|endoftext|> a", "", None, "a<|endoftext|>b", "e\u0301 =\u0338 x", "“q” r", "x\x1c y", "w" * 3000]


def test_text_encoder_equals_tokenizer():
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1]):  # the second time, from the table
        ids, sizes = encoder.encode(pa.array(texts))
        want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sizes(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sizes(docs).collect()), key=str)
    assert mixing.mix_documents(docs).columns == docs.columns
    targets = mixing.source_targets({"a": 100, "b": 100, "c": 1000, None: 10})
    assert targets["a"] == 300 and targets[None] == 30 and sum(targets.values()) == pytest.approx(1210)


def test_mix_keeps_columns_of_any_name(spark, docs):
    names = ["s", "c", "low", "last", "whole", "target", "source_size", "copies", "missing", "rank", "at", "size"]
    wide = docs.select("*", *(shards.F.lit(f"own {n}").alias(n) for n in names))
    mixed = mixing.mix_documents(wide)
    assert mixed.columns == wide.columns
    rows = mixed.collect()
    assert rows and all(r[n] == f"own {n}" for r in rows for n in names)
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in mixing.mix_documents(docs).collect())


def test_components_match_union_find(spark):
    """A long chain, a star, a triangle with repeated and reversed links, and a link of a set with itself."""
    rng = np.random.default_rng(6)
    keys = [int(k) for k in rng.integers(-2**63, 2**63 - 1, 400)]
    links = ([(keys[i], keys[i + 1]) for i in range(150)] + [(keys[200], keys[i]) for i in range(201, 300)]
             + [(keys[310], keys[311]), (keys[311], keys[312]), (keys[312], keys[310]), (keys[310], keys[312])] + [(keys[320], keys[320])])
    want = {k: k for k in keys}
    for a, b in links:
        low, high = sorted((want[a], want[b]))
        want = {k: low if v == high else v for k, v in want.items()}
    got = overlaps._components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {r.set_key: r.component for r in got} == {k: want[k] for a, b in links if a != b for k in (a, b)}
    assert len(got) == len({r.set_key for r in got})


def test_more_than_127_languages():
    """Invented languages, each with a letter of its own."""
    names = [f"l{i:03}" for i in range(150)]
    texts = [" ".join([chr(0x4E00 + i) * 3] * 20) for i in range(150)]
    model = languages.LanguageModel.fit(texts, names)
    labels = model.label(languages.Letters.read(texts), 12.0)
    assert [model.names[i] for i in labels[::20]] == names


def test_shards_are_a_permutation(spark, docs):
    for n in (1, 2, 5, 1000):
        permutation = shards.Permutation(n, 7)
        places = permutation.place(np.arange(n))
        assert sorted(places) == list(range(n)) and (permutation.row(places) == np.arange(n)).all()
    placed = shards.assign_shards(docs, [shards.F.xxhash64(*docs.columns)], 4).collect()
    slots = Counter(r.shard for r in placed)
    assert len(placed) == docs.count() and max(slots.values()) - min(slots.values()) <= 1
    assert {(r.shard, r.slot) for r in placed} == {(s, i) for s, n in slots.items() for i in range(n)}


def test_shared_test_passages_are_searched_once():
    """Made-up hashes: 500 items share 12 words, and each has a word of its own after them."""
    shared = np.arange(1, 13, dtype=np.uint64)
    items = [(f"i{n}", np.append(shared, np.uint64(100 + n))) for n in range(500)] + [("short", shared[:4])]
    phrases = contamination.Phrases(items, 10)
    assert len(phrases.words) == 3 + 500 + 1
    text = np.concatenate([shared, shared])
    order = np.argsort(text, kind="stable")
    found, start = phrases.search(shared, np.arange(2, 26, 2), order.astype(np.uint32), np.array([0, 24]))
    assert sorted(start.tolist()) == [0, 0, 1, 2, 12, 12, 13, 14]
    assert set(phrases.holders(found)) == {name for name, _ in items}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.1, 20).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 20), (303, [float("nan")] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.top_products(table, table.where("vec_id % 50 = 0"), 5, block_rows=4, slice_rows=70)
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows[:301]}
    want = {(q, r + 1, i, s) for q in range(0, 301, 50) for r, (s, i) in enumerate(
        (-s, i) for s, i in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])}
    assert {tuple(r) for r in got.collect()} == want


def test_repeated_large_and_missing_vectors(spark):
    """Copies are ranked one by one, scores beyond 2^53 stay exact, and empty tables give no rows."""
    big = float(2 ** 20 + 1)
    rows = [(0, [big, 1.0])] + [(7, [big, 2.0])] * 9 + [(8, [big]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.top_products(table, table.where("vec_id = 0"), 3, scale=256.0, slice_rows=2)
    score = (256 * int(big)) ** 2 + 256 * 512
    assert sorted(map(tuple, got.collect())) == [(0, rank, 7, score) for rank in (1, 2, 3)]
    assert neighbours.top_products(table, table.where("vec_id < 0"), 3).count() == 0
    assert neighbours.top_products(table.where("vec_id < 0"), table.where("vec_id = 0"), 3).count() == 0


def test_bounds_spare_most_products():
    vectors = np.floor(256 * np.random.default_rng(5).normal(0, 0.125, (8000, 64)))
    block = neighbours.QueryBlock(np.arange(100), vectors[:100], 5)
    block.search(np.arange(8000), vectors)
    assert block.multiplied < 0.5 * 100 * 8000
    best = np.argsort(-(vectors[3] @ vectors[np.arange(8000) != 3].T), kind="stable")[:5]
    assert (block.vec[block.query == 3] == best + (best >= 3)).all()


def test_archive_round_trip(spark):
    long = "<p>é</p>" * 300
    pages = spark.createDataFrame([(1, "http://a.example/x", long), (2, "http://b.a.example/", long), (3, None, None),
                                   (4, "not a url\r\n", "WARC/1.1\r\n\r\n"), (5, "http://a.example/x", "short"),
                                   (6, "http://a.example/y" * 50, "short")], "page_id long, url string, html string")
    path = archives.scratch_dir(spark, "warc")
    archives.write_archives(pages, path)
    index = archives.build_index(spark, path, archives.scratch_dir(spark, "index"), lines=2)
    got = {r.page_id: r for r in archives.read_captures(spark, path, archives.find_captures(index, pages)).collect()}
    for page in pages.collect():
        data = (page.html or "").encode()
        assert (got[page.page_id].payload_bytes, got[page.page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert (got[1].record_type, got[1].refers_to, got[2].record_type, got[2].payload) == ("revisit", 2, "response", long)


def test_languages_of_mixed_text(spark):
    """Two invented languages, told apart by their syllables."""
    rng = np.random.default_rng(1)
    word = lambda parts: "".join(rng.choice(parts, 3))
    one = lambda n: " ".join(word(["ba", "lo", "mi"]) for _ in range(n))
    two = lambda n: " ".join(word(["sk", "ur", "et"]) for _ in range(n))
    known = spark.createDataFrame([(i, (one, two)[i % 2](50), "ab"[i % 2]) for i in range(20)], "doc_id long, text string, lang string")
    model = languages.fit_languages(known)
    asked = spark.createDataFrame([(1, one(30)), (2, one(30) + " " + two(10)), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in languages.label_languages(asked, model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["a", "a", "und", "und", "und"]
    assert [tuple(s) for s in got[2].spans] == [("a", 30), ("b", 10)]


def test_toxicity_on_held_out_texts(spark):
    """Invented texts; those called toxic hold one of two made-up insults."""
    rng = np.random.default_rng(2)
    plain = lambda n: [f"{a}{b}" for a, b in zip(rng.choice(["ta", "re", "no", "ki"], n), rng.choice(["lo", "mu", "sa"], n))]
    rows = [(i, " ".join([*plain(20), *(["grobnik", "grobnaks"][i // 4 % 2:][:1] if i % 4 == 0 else []), *plain(20)]), "x", int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(table.where("doc_id >= 300"), model, ["toxic"]).collect()
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.95
    empty = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model, []).collect()
    assert all(0 <= r.score < 0.5 for r in empty)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination(none, items).count() == 0
    assert contamination.contamination(docs, items).count() == docs.count()
    assert overlaps.one_of_each(none).count() == mixing.mix_documents(none).count() == 0
    assert shards.assign_shards(none, [shards.F.col("doc_id")], 3).count() == 0
    assert licenses.find_licenses(none, ["doc_id"]).count() == 0 and languages.fit_languages(none) is None


def test_long_tables_are_not_sent_to_every_task(spark):
    hinted = lambda table: "ResolvedHint" in table._jdf.queryExecution().analyzed().toString()
    assert hinted(overlaps._sent(spark.range(1000))) and not hinted(overlaps._sent(spark.range(200_000)))
