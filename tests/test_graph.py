import numpy as np

from fundlake.operators import graph
from tests.helpers import news_rows, ts


def _pairs(spark, edges):
    return spark.createDataFrame(edges, "ticker_a string, ticker_b string, n_articles bigint")


def test_pairs_from_requested_and_mentioned_tickers(spark):
    def m(t):
        return {"ticker": t, "relevance_score": "1", "ticker_sentiment_score": "0", "ticker_sentiment_label": "x"}

    rows = [
        {"fetch_id": 1, "ticker": "B", "feed_pos": 0, "fetched_at": ts(2024, 1, 1), "ticker_sentiment": [m("B"), m("A"), m("FOREX:USD"), m("C"), m("A")]},
        {"fetch_id": 1, "ticker": "B", "feed_pos": 1, "fetched_at": ts(2024, 1, 1), "ticker_sentiment": [m("A")]},
        {"fetch_id": 2, "ticker": "D", "feed_pos": 0, "fetched_at": ts(2024, 1, 1), "ticker_sentiment": []},
    ]
    got = {(r.ticker_a, r.ticker_b): r.n_articles for r in graph.co_mention_pairs(news_rows(spark, rows)).collect()}
    assert got == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}


def test_components_match_union_find(spark):
    edges = [("A", "B", 1), ("B", "C", 2), ("D", "E", 1), ("F", "G", 1), ("G", "H", 1), ("H", "I", 1), ("I", "J", 1), ("J", "K", 1), ("K", "L", 1), ("L", "M", 1), ("M", "N", 1), ("N", "O", 1), ("O", "P", 1)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b, _ in edges for n in (a, b)}
    sizes = {}
    for n in nodes:
        sizes[find(n)] = sizes.get(find(n), 0) + 1
    expected = {n: (find(n), sizes[find(n)]) for n in nodes}
    got = {r.ticker: (r.component, r.component_size) for r in graph.co_mention_components(_pairs(spark, edges)).collect()}
    assert got == expected


def test_pagerank_matches_dense_solution(spark):
    edges = [("A", "B", 3), ("A", "C", 1), ("B", "C", 1), ("C", "D", 2), ("E", "F", 1)]
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, k in edges:
        w[idx[a], idx[b]] += k
        w[idx[b], idx[a]] += k
    p = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = {r.ticker: r.pagerank for r in graph.co_mention_pagerank(_pairs(spark, edges)).collect()}
    for node, i in idx.items():
        assert abs(got[node] - exact[i]) <= 1e-3 * exact[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6
