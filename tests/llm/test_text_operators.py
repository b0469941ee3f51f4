"""Operators on texts against plain versions of their rules, on small made-up rows and the smallest tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from starhouse.llm import bpe, decontaminate, jaccard_join, lattice, licenses, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: empty, blank, repeated, mixed scripts, one very long word.
ODD_TEXTS = [None, "", "  \n ", "a", "don't  stop", "aaaa" * 40, "===\n\n ", "日本 été 🙂 x y", "z" * 50_000, "a b c d e", "A B c D e"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "a b c d e f", "clash"), (9, "a b c d e", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets, holders, parent = {i: shingles(t) for i, t in texts.items()}, defaultdict(set), {i: i for i in texts}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j, both in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
        for s in sets[i]:
            holders[s].add(i)
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_encoding_equals_tiktoken_and_decodes(spark, vocabulary):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choice("aab  \n=!-hte.,'sé日") for _ in range(150)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    got = bpe.decode(bpe.encode(docs, vocabulary, decoded="same_pass"), vocabulary).collect()
    assert len(got) == len(texts) and all(r.decoded == r.same_pass for r in got)
    for row in got:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert regex.findall(PATTERN, "a  b") == docs.limit(1).select(bpe.split_words(F.lit("a  b"))).first()[0]


def test_encoding_in_small_blocks_and_with_clashing_names(spark, vocabulary):
    words = pa.array([[w for w in regex.findall(PATTERN, t or "")] for t in ODD_TEXTS * 3])
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    encoder, found = bpe.WordEncoder(vocabulary), []
    for k in range(0, len(words), 4):  # slices of one array, as Spark may hand them on
        for ids, bounds in bpe.encode_texts(words[k:k + 4], encoder):
            found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]
    assert found == [reference.encode_ordinary(t or "") for t in ODD_TEXTS * 3]
    docs = spark.createDataFrame([(None, "a b", 1, 2, "x.y")], "doc_id long, text string, _both int, _words int, `a.b` string")
    row = bpe.encode(docs, vocabulary).first()
    assert row.asDict() == {"doc_id": None, "_both": 1, "_words": 2, "a.b": "x.y", "token_ids": row.token_ids}
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_packing_loses_nothing(spark):
    rng = np.random.default_rng(2)
    docs = {i: rng.integers(1, 60_000, n).astype("<u4") for i, n in enumerate([0, 1, 63, 64, 65, 200, 7, 7, 30, 30])}
    table = spark.createDataFrame([(i, x.tobytes()) for i, x in docs.items()], "doc_id long, token_ids binary")
    found = defaultdict(dict)
    rows = packing.pack_sequences(table.coalesce(1), length=64, pad_id=0).collect()
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u2")
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens and not ids[row.n_tokens:].any()
        assert row.position_resets == [c for c in row.cu_seqlens if c < 64]
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:], strict=False):
            found[doc][at] = ids[a:b]
    assert {d: np.concatenate([p[k] for k in sorted(p)]).tolist() for d, p in found.items()} == {d: x.tolist() for d, x in docs.items() if len(x)}
    assert len(rows) == 8


def test_best_fit_decreasing_equals_a_scan():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 400)
    rooms: list[int] = []
    for size in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in rooms if r >= size]
        rooms.append((rooms.pop(rooms.index(min(fits))) if fits else 100) - size)
    packed = packing.best_fit_decreasing(lengths, 100)
    assert sorted(100 - int(lengths[p].sum()) for p in packed) == sorted(rooms)
    assert sorted(i for p in packed for i in p) == list(range(400))


def test_jaccard_components_equal_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == components({r.doc_id: r.text for r in docs.collect()})


def test_jaccard_join_on_crowded_shingles(spark):
    # 150 made-up near copies of one text: more than are paired, so they are compared in blocks.
    rng, base = random.Random(1), [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(150):
        words = list(base)
        for _ in range(rng.choice([1, 2, 4])):
            words[rng.randrange(120)] = f"e{rng.random()}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == components(texts)


def test_jaccard_join_on_odd_rows(spark):
    got = jaccard_join.jaccard_components(odd_docs(spark)).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(ODD_TEXTS) + 2 and by_id[None].component_id is None
    assert [by_id[i].n_shingles for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    assert by_id[10].component_id == 9 and by_id[2].component_id == 2
    kept = jaccard_join.keep_one_per_group(odd_docs(spark))
    assert kept.columns == ["doc_id", "text", "component_id"] and kept.filter("doc_id = 10").count() == 0
    assert jaccard_join.jaccard_components(odd_docs(spark).limit(0)).count() == 0


def held_items(text, items):
    words, found = (text or "").lower().split(), {}
    for item, wanted in items:
        wanted = (wanted or "").lower().split()
        width = min(5, len(wanted))
        mine, theirs = ({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if width else set() for w in (words, wanted))
        if theirs and len(theirs & mine) >= 0.8 * len(theirs):
            found[item] = len(theirs & mine) / len(theirs)
    return found


def test_leaks_equal_exact_containment(spark):
    rng = random.Random(5)
    sizes = [5, 12, 30, 60, 3, 1, 2, 4, 6, 9, 13]
    items = [(i, " ".join(f"q{rng.randrange(10**6)}" for _ in range(n))) for i, n in enumerate(sizes)] + [(None, None), (90, ""), (91, "q q q")]
    filler = [f"t{rng.randrange(3000)}" for _ in range(30_000)]
    docs = [(i, " ".join(filler[:9000 + i] + text.upper().split() + filler[9000:])) for i, text in items if text and i < 50]
    docs += [(50, " ".join(filler)), (51, None), (52, ""), (53, " ".join(items[3][1].split()[:40])), (54, items[4][1]), (55, items[4][1][:-1]),
             (56, items[7][1].replace(" ", " x ")), (57, " ".join(items[1][1].split()[:11]) + " x")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i, share) for d, text in docs for i, share in held_items(text, items).items()}
    assert {(r.doc_id, r.item_id, r.containment) for r in decontaminate.find_leaks(table, benchmark).collect()} == want and len(want) >= 13
    assert {r.doc_id for r in decontaminate.drop_leaking(table, benchmark).collect()} == {d for d, _ in docs} - {d for d, _, _ in want}
    assert decontaminate.find_leaks(table, benchmark.limit(0)).count() == 0


def test_rows_without_an_id_of_their_own_are_filtered_too(spark):
    base = [f"w{i}" for i in range(60)]
    near, leak = " ".join([*base[:-1], "end"]), "an item of six made-up words"
    rows = [(1, " ".join(base), "a"), (None, near, "b"), (None, "other text", "c"), (None, "other text", "c"), (2, "first of two", "d"),
            (2, "first of two", "d"), (2, f"second {leak} of two", "e"), (None, leak, "f"), (3, None, "g"), (3, None, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    letters = sorted(r.row_key for r in kept.collect())
    assert letters in (["a", "c", "d", "e", "f", "g"], ["b", "c", "d", "e", "f", "g"])
    clean = decontaminate.drop_leaking(docs, spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert sorted(r.row_key for r in clean.collect()) == ["a", "b", "c", "d", "g"]


def test_lattice_sums_all_segmentations():
    p = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.15, b" a": 0.05, b"ba": 0.02}
    pieces = lattice.Pieces(list(p), np.log(list(p.values())))

    def total(text):
        return 1.0 if not text else sum(q * total(text[len(k):]) for k, q in p.items() if text.startswith(k))

    words = ["a", "ab", "abab", "b", "aabba", "ba"]
    assert np.allclose(np.exp(pieces.word_log_p(pa.array(words))), [total(b" " + w.encode()) for w in words])


def test_likelihood_counts_and_baseline(spark):
    docs = odd_docs(spark)
    model = lattice.train(docs.filter("doc_id != 5"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = Counter(w for r in docs.filter("doc_id != 5").collect() for w in [*(r.text or "").encode().lower().split(), b""])
    spread = sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = lattice.score(docs, model).collect()
    assert len(got) == docs.count()
    for row in (r for r in got if r.doc_id not in (None, 9)):
        words = [*(ODD_TEXTS[row.doc_id] or "").encode().lower().split(), b""]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / spread) for w in words))
        assert -np.inf < row.score < 0


def test_license_texts_and_notices(spark):
    mit = licenses.KNOWN_TEXTS[0][1]
    changed = "Copyright (c) 2020 Somebody Made Up\nAll rights reserved.\n\n" + mit.upper().replace("SUBLICENSE", "sub-license").replace(",", " ,")
    docs = spark.createDataFrame([(1, changed), (2, "Intro\nReleased under the MIT licence\nend"), (3, None), (4, "released under"), (5, "")],
                                 "doc_id long, text string")
    got = {tuple(r) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert got == {(1, "MIT", "text", 1), (2, "MIT", "line", 1)}


def test_complete_license_files(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"]
    texts = []
    for name in names:
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            texts.append(file.read())
    owner = "Copyright (c) 2020 Somebody Made Up\n\n"
    apache = texts[0].replace("[yyyy] [name of copyright owner]", "2020 Somebody Made Up")
    more = [("MIT", f"MIT License\n\n{owner}{licenses.KNOWN_TEXTS[0][1]}\n"), ("Apache-2.0", apache),
            ("Apache-2.0", apache[:apache.index("APPENDIX")]), ("MPL-2.0", texts[-1].split("\n\n", 1)[1]),
            ("BSD-3-Clause", texts[2].replace("\n\n", f"\n\n{owner}", 1).replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* "))]
    wanted = list(zip(names, texts, strict=True)) + more
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wanted)], "doc_id long, text string")
    got = {(r.doc_id, r.license_id) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).filter("scope = 'text'").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(wanted)}
