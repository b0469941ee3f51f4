"""Archives, URL rules, the vector graph and the pipeline."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from starhouse.llm import nn_descent, url_rules, warc

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok/", "allow"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("shop.com", "", "block"), ("a..b", "/", "block")]


def test_revisits_refer_to_the_smallest_page(spark, scratch_dir):
    payloads = {5: b"same", 3: b"same", 9: b"", 4: b"", 7: b"\r\n\r\nWARC/1.1\r\n", 8: "é".encode() * 70_000, 2: None}
    pages = spark.createDataFrame([(i, "http://x/\ny", None if p is None else bytearray(p)) for i, p in payloads.items()],
                                  "page_id long, target_uri string, payload binary")
    warc.write_archives(pages, f"{scratch_dir}/a")
    warc.deduplicate_archives(spark, f"{scratch_dir}/a", f"{scratch_dir}/b")
    warc.deduplicate_archives(spark, f"{scratch_dir}/b", f"{scratch_dir}/c")  # revisits in the source
    for folder in "bc":
        records = warc.read_archives(spark, f"{scratch_dir}/{folder}")
        assert {r.page_id: bytes(r.payload) for r in records.collect() if r.payload is not None} == {
            i: payloads[i] or b"" for i in (2, 3, 7, 8)}
        got = {r.page_id: (r.record_type, r.refers_to_page, r.payload_bytes) for r in warc.resolve_revisits(records).collect()}
        assert got == {2: ("response", None, 0), 3: ("response", None, 4), 4: ("revisit", 2, 0), 5: ("revisit", 3, 4),
                       7: ("response", None, 14), 8: ("response", None, 140_000), 9: ("revisit", 2, 0)}


def test_longest_rule_wins(spark):
    urls = ["http://Example.ORG/es/x", "https://a.example.org/es/ok/1?q", "http://org/", "http://org", "http://borg/", "ftp://a.shop.com?x=/fr/",
            "http://a.com/fr/://b.org/", "http://a.com/de/#x", "no url", "", None, "http://", "http://x.a..b/", "http://" + "a." * 500 + "org/z"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(99, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    for row in got:
        rest = (row.url or "").partition("://")[2]
        cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict), row.url
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_graph_search_recall_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32)
    vectors[100:120] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [None] + [1.0] * 15), (9003, [float("nan")] * 16), (None, [1.0] * 16), (9004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nn_descent.search(nn_descent.build_graph(table), table.filter("vec_id % 50 = 0 or vec_id > 8999")).collect()
    found = {(r.query_id, r.rank): r.vec_id for r in got}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = []
    for q in range(0, 1500, 50):
        sims = (unit @ unit[q]).round(12)
        sims[q] = -2
        nearest = np.lexsort((np.arange(1500), -sims))[:5].tolist()
        hits.append(len(set(nearest) & {found[q, k] for k in range(1, 6)}) / 5)
    assert len(got) == 150 and np.mean(hits) >= 0.95
    assert [found[100, k] for k in range(1, 6)] == [101, 102, 103, 104, 105]
    few = table.filter("vec_id in (1, 2)")
    assert [(r.query_id, r.vec_id) for r in nn_descent.search(nn_descent.build_graph(few), few).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert nn_descent.search(nn_descent.build_graph(table.limit(0)), table).count() == 0


def test_descent_turns_a_rough_graph_into_a_good_one(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "CELL_ROUNDS", 2)
    steps = []
    measure = nn_descent._recall
    monkeypatch.setattr(nn_descent, "_recall", lambda *args: steps.append(measure(*args)) or steps[-1])
    vectors = np.random.default_rng(5).standard_normal((3000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    near = {r.id: np.frombuffer(r.near, nn_descent._ROW)["id"][:5] for r in nn_descent.build_graph(table).near.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-(unit[::10] @ unit.T), axis=1)[:, 1:6]
    assert steps[0] < 0.7
    assert np.mean([np.isin(near[10 * i], nearest[i]).mean() for i in range(300)]) >= 0.9


def test_searches_for_more_neighbours_than_a_node_usually_keeps(spark):
    vectors = np.random.default_rng(6).standard_normal((400, 8))
    vectors[300:] = vectors[0]  # a group of equal vectors, each of which may ask
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nn_descent.search(nn_descent.build_graph(table, k=40), table.filter("vec_id = 1 or vec_id >= 398"), k=40).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (1, 398, 399)}
    assert found[398] == found[399] == [0, *range(300, 339)]
    sims = (vectors @ vectors[1]) / np.linalg.norm(vectors, axis=1)
    sims[1] = -99
    assert len(found[1]) == 40 and np.isin(found[1], np.lexsort((np.arange(400), -sims.round(9)))[:40]).mean() >= 0.9


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_keep_the_columns(spark, data_dir, scratch_dir, empty):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    docs = docs.limit(0) if empty else docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, base).write.parquet(f"{scratch_dir}/{number}")
        result = spark.read.parquet(f"{scratch_dir}/{number}")
        assert result.count() <= before and (empty or result.count() > before / 2)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        docs = result
    assert "token_ids" in docs.columns
