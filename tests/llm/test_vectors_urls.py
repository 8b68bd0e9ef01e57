"""Vector search and url filters against exact results on small made-up rows."""

from __future__ import annotations

import numpy as np

from meridian.llm import topk, url_filter, vector_graph

VECTORS = "vec_id long, embedding array<float>, label int, n_links string"


def _vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 16))
    points[300:400] = points[0] + rng.normal(size=(100, 16)) * 0.1
    rows = [(i, [float(x) for x in np.float32(p)], i % 2 if i < 300 else 0, "") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(600 + i, v, 0, "") for i, v in enumerate(odd)] + [(700, rows[0][1], None, ""), (701, rows[0][1], 0, "")]
    return rows, spark.createDataFrame(rows, VECTORS)


def test_links_match_exact_search(spark):
    rows, vectors = _vectors(spark)
    got = {r["vec_id"]: r for r in vector_graph.link_vectors(vectors).collect()}
    good = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([r[1] for r in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in good])[:, None] == [r[2] for r in good])
    assert len(got) == len(rows)
    exact = {r[0]: int(n) - 1 for r, n in zip(good, near.sum(axis=1), strict=True)}
    found = {k: r["n_links"] for k, r in got.items()}
    assert all(found[k] <= exact.get(k, 0) for k in found) and sum(found.values()) >= 0.95 * sum(exact.values())
    assert got[701]["component_id"] == 0 and not got[701]["kept"] and got[700]["kept"]
    assert vector_graph.link_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(0, 120, 2):  # pairs of near copies; label 2 holds both lengths
        point = rng.normal(size=8 if i % 4 else 16)
        rows += [(i + j, [float(x) for x in point * (j + 1) + 0.001 * j], [i % 4, 2][i % 3 == 0], "") for j in (0, 1)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_graph.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {i: (1, i // 2 * 2) for i in range(120)}


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    def fail(_):
        raise AssertionError("a crowded cell reached one task")

    rows, vectors = _vectors(spark)
    want = {r["vec_id"]: tuple(r) for r in vector_graph.link_vectors(vectors).collect()}
    monkeypatch.setattr(vector_graph, "CELL", 200)
    monkeypatch.setattr(vector_graph, "CROWDED", 30, raising=False)
    monkeypatch.setattr(vector_graph, "_build", lambda *_: fail)
    assert {r["vec_id"]: tuple(r) for r in vector_graph.link_vectors(vectors).collect()} == want


def test_audit_sees_missed_pairs_and_ignores_copies(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1000, 32))
    points[1:100:2] = points[:100:2] + rng.normal(size=(50, 32)) * 0.01
    reps = spark.createDataFrame(
        [(0, [float(x) for x in p], i, 5000 if i == 999 else 1) for i, p in enumerate(points)],
        "label int, embedding array<double>, vec_id long, copies long",
    )
    found = [(i, int(i < 80), 4999 if i == 999 else int(i < 80)) for i in range(1000)]  # ten of fifty pairs missed
    links = spark.createDataFrame(found, "vec_id long, n_near long, n_links long")
    assert abs(vector_graph.audit(reps, links, 0.93) - 0.8) < 0.08


def test_top_k_matches_exact_search(spark, monkeypatch):
    rows, vectors = _vectors(spark)
    monkeypatch.setattr(topk, "CANDIDATES", 100)
    monkeypatch.setattr(topk, "QUERIES", 5)
    whole = topk.quantised(vectors)
    got = [tuple(r) for r in topk.search(whole.filter("vec_id % 50 = 0"), whole).collect()]
    table = {r["vec_id"]: np.array(r["vector"]) for r in whole.collect()}
    want = []
    for q in (k for k in table if k % 50 == 0):
        best = sorted((-int(table[q] @ v), k) for k, v in table.items() if k != q)[:5]
        want += [(q, i + 1, k, -s) for i, (s, k) in enumerate(best)]
    assert sorted(got) == sorted(want)
    assert topk.search(whole.limit(0), whole).count() == 0 and topk.search(whole, whole.limit(0)).count() == 0


def test_urls(spark):
    urls = [
        "http://A.Example.NET/en/1", "http://example.net/fr", "https://x.net", "http://planet/", "https://m.example.com/de/",
        "https://m.example.com/fr/", "x.org/fr/", None, "http://a.org/fr/?q=1", "://b.org#/fr/", "http://ads.example.com/spam/7",
    ]
    rows = [(i, u, "clash") for i, u in enumerate(urls)] + [(100 + i, f"http://h{i % 9}.info/{'spam' if i % 2 else 'news'}/{i}", "") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    labels = spark.createDataFrame([(100 + i, i % 2 == 1) for i in range(100)], "page_id long, unwanted boolean")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, labels).collect()}
    rules = ["example.net/en/", "net/", None, None, "example.com/de/", None, None, None, "org/fr/", None, None]
    assert [got[i]["rule"] for i in range(11)] == rules
    assert (got[0]["host"], got[0]["path"], got[7]["host"], got[6]["path"]) == ("a.example.net", "/en/1", "", "")
    assert got[10]["verdict"] == "block"  # by what the labelled pages have in common
    assert all(got[100 + i]["verdict"] == ("block" if i % 2 else "allow") for i in range(200))
    plain = url_filter.filter_urls(pages, labels.limit(0)).filter("verdict = 'block'").count()
    assert plain == 2 and url_filter.filter_urls(pages.limit(0), labels).count() == 0
