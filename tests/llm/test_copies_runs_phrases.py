"""Exact copies, periodic runs and phrases against plain versions of their rules, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starhouse.llm import exact_copies, periodic_runs, phrases
from starhouse.llm.counting_filter import CountingFilter, permute
from starhouse.llm.suffix_tree import Suffixes

# Made-up texts: empty, blank, repeated, other blanks, one very long word, one very long text.
ODD_TEXTS = [None, "", "  \n ", "a", "a  b", "a\tb", "A b", " a b", "z" * 50_000, "x y " * 20_000, "日本 été. 🙂 x", "a b"]


def odd_docs(spark):
    rows = [(i, t, None if i % 3 else "en", "clash") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "a b", "en", "clash"), (11, "a b", "en", "clash"), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string")


def blanks(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("counters", [2, 4096])
def test_copies_equal_grouping_by_text(spark, counters):
    rng = random.Random(3)
    texts = {i: rng.choice(["hot text", f"t{rng.randrange(80)}  end", f"t{rng.randrange(80)} end"]) for i in range(600)}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[blanks(text)].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    got = exact_copies.find_copies(docs, counters=counters).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == 600
    assert {r.doc_id for r in exact_copies.drop_copies(docs, counters=counters).collect()} == {min(g) for g in groups.values()}


def test_copies_of_odd_rows(spark):
    docs = odd_docs(spark)
    got = exact_copies.find_copies(docs).collect()
    assert len(got) == len(ODD_TEXTS) + 3 and sum(r.kept for r in got) == len({blanks(t) for t in ODD_TEXTS})
    assert {(r.keep_id, r.group_size) for r in got if r.doc_id in (None, 4, 5, 11)} == {(4, 5), (0, 3)}
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({blanks(t) for t in ODD_TEXTS})
    assert exact_copies.find_copies(docs.limit(0)).count() == exact_copies.drop_copies(docs.limit(0)).count() == 0


def test_frequent_keys_are_never_missed():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 10**6, 5000), np.repeat([7, 8], 700)])
    rng.shuffle(keys)
    held = np.empty(0, np.int64), np.empty(0, np.int64)
    for part in np.array_split(keys, 20):
        held = exact_copies.reduce_counters(np.append(held[0], part), np.append(held[1], np.ones(len(part), np.int64)), 9)
    assert {7, 8} <= set(held[0].tolist()) and len(held[0]) <= 9


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive_words(rng):
    words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randrange(70))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randrange(3, 9)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(8)
    for _ in range(1500):
        words = repetitive_words(rng)
        runs, collapsed = periodic_runs.collapse(" ".join(words))
        assert [tuple(r) for r in runs.tolist()] == plain_runs(words)
        repeated = {i for s, n, q in plain_runs(words) for i in range(s + q, s + n)}
        assert collapsed.decode().split() == [w for i, w in enumerate(words) if i not in repeated]


def test_common_prefixes_of_suffixes():
    rng = np.random.default_rng(4)
    text = rng.integers(0, 2, 120)
    suffixes = Suffixes(text)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(121), np.arange(121)))
    a, b = a[a != b], b[a != b]
    plain = [next((k for k in range(120) if max(i, j) + k >= 120 or text[i + k] != text[j + k]), 120) for i, j in zip(a, b, strict=True)]
    assert suffixes.common(a, b).tolist() == plain


def test_runs_of_odd_rows(spark):
    docs = odd_docs(spark).withColumnRenamed("row", "repeats")
    got = periodic_runs.collapse_runs(docs, into="found").select("doc_id", "repeats", "found.*").collect()
    assert len(got) == len(ODD_TEXTS) + 3
    by_id = {r.doc_id: r for r in got}
    assert [tuple(r) for r in by_id[9].runs] == [(0, 40_000, 2)] and by_id[9].collapsed == "x y"
    assert by_id[0].collapsed == by_id[2].collapsed == "" and by_id[4].collapsed == "a b" and by_id[3].runs == []
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width", [1, 2, 4])
def test_filters_keep_every_count(width):
    rng = np.random.default_rng(width)
    ids = rng.integers(0, 2**64, 40, dtype=np.uint64)
    grams = ids[rng.integers(0, 40, (6000, width)) * (rng.random((6000, 1)) < 0.5)]
    assert (permute(permute(grams)) == grams).all()
    halves = [CountingFilter.of(permute(part)).shards(3) for part in np.array_split(grams, 2)]
    shards = defaultdict(list)
    for shard, part in halves[0] + halves[1]:
        shards[shard].append(CountingFilter.from_bytes(part.to_bytes()))
    merged = [CountingFilter.merge(parts) for parts in shards.values()]
    got = {tuple(g): c for m in merged for g, c in zip(permute(m.entries).tolist(), m.counts.tolist(), strict=True)}
    assert got == dict(Counter(map(tuple, grams.tolist())))


def plain_phrases(rows, min_count):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, c in counts.items():
        often = {g: a for g, a in c.items() if a >= min_count and len(g) > 1}
        longer = Counter()
        for g, a in often.items():
            for k in range(2, len(g)):
                for i in range(len(g) - k + 1):
                    longer[g[i:i + k]] = max(longer[g[i:i + k]], a)
        scored = []
        for g, a in often.items():
            if not longer[g] or 100 * longer[g] < 80 * a:
                score, k = min((2_000_000 * a // (c[g[:k]] + c[g[k:]]), k) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), c[g[:k]], c[g[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:40], 1)}
    return out


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(6)
    vocabulary = ["New", "york", "été", "x" * 80, "the", "of", "one", "two"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\t", ". ", "\n"]) for _ in range(60)))
            for _ in range(80)] + [("en", None), ("de", ""), ("en", "one two one two " * 30)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = {tuple(r) for r in phrases.find_phrases(docs, min_count=12, top=40).collect()}
    assert got == plain_phrases(rows, 12) and len(got) > 60
    assert phrases.find_phrases(docs.limit(0)).count() == 0
    assert phrases.find_phrases(odd_docs(spark)).select("phrase").first()[0] in ("x y x y", "y x y x")
