"""The co-mention graph: companies mentioned together in landed articles.

Iterative algorithms (connected components, PageRank) run as repeated
DataFrame joins and aggregations; every few rounds the state is written to the
session's shared checkpoint folder and read back, which cuts the lineage so a
lost executor only recomputes the rounds since the last write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.sources.storage import materialize

DAMPING = 0.85
# Rounds between checkpoints (and convergence checks) of an iteration.
ROUNDS_PER_CHECKPOINT = 4


def article_tickers(landing: DataFrame) -> DataFrame:
    """Per landed row, the distinct tickers it concerns: the requested one plus every
    mentioned ticker except codes with a colon (such as CRYPTO: and FOREX:)."""
    mentioned = F.filter(
        F.transform(F.col("ticker_sentiment"), lambda m: m.getField("ticker")),
        lambda t: t.isNotNull() & ~t.contains(":"),
    )
    tickers = F.array_distinct(F.concat(F.array(F.col("ticker")), F.coalesce(mentioned, F.array())))
    return landing.select(F.filter(tickers, lambda t: t.isNotNull()).alias("tickers"))


def co_mention_pairs(landing: DataFrame) -> DataFrame:
    """Unordered ticker pairs (ticker_a < ticker_b) and the number of rows mentioning both.

    Pairs come from each row's own (small) ticker list, then a partial
    aggregate counts them.
    """
    pairs = article_tickers(landing).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("tickers"),
                    lambda a: F.transform(
                        F.filter(F.col("tickers"), lambda b: a < b),
                        lambda b: F.struct(a.alias("ticker_a"), b.alias("ticker_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.ticker_a").alias("ticker_a"), F.col("p.ticker_b").alias("ticker_b")).agg(
        F.count(F.lit(1)).alias("n_articles")
    )


def _directed_edges(pairs: DataFrame) -> DataFrame:
    forward = pairs.select(F.col("ticker_a").alias("src"), F.col("ticker_b").alias("dst"), F.col("n_articles").alias("w"))
    backward = pairs.select(F.col("ticker_b").alias("src"), F.col("ticker_a").alias("dst"), F.col("n_articles").alias("w"))
    return forward.unionByName(backward)


def co_mention_components(pairs: DataFrame) -> DataFrame:
    """Connected components of the pair graph, labelled by their smallest ticker.

    Min-label propagation: every round each node takes the smallest label
    among itself and its neighbours (edges carry a self-loop, so a round reads
    the previous labels once and the lazy plan grows linearly). After a few
    rounds the labels are written out and each node also takes the label of
    its label -- every label is a node of the same component and never larger
    than the node -- which shortcuts long paths the way path compression does.
    Rounds repeat until no label changes.
    """
    edges = materialize(_directed_edges(pairs).select("src", "dst"), "graph-edges")
    nodes = edges.select(F.col("src").alias("ticker")).distinct()
    with_self = edges.unionByName(nodes.select(F.col("ticker").alias("src"), F.col("ticker").alias("dst")))
    labels = materialize(nodes.withColumn("component", F.col("ticker")), "graph-labels")
    while True:
        current = labels
        for _ in range(ROUNDS_PER_CHECKPOINT):
            current = (
                with_self.join(current.withColumnRenamed("ticker", "src"), "src")
                .groupBy(F.col("dst").alias("ticker"))
                .agg(F.min("component").alias("component"))
            )
        current = materialize(current, "graph-labels")
        hop = current.select(F.col("ticker").alias("component"), F.col("component").alias("_next"))
        current = materialize(
            current.join(hop, "component").select("ticker", F.least("component", "_next").alias("component")),
            "graph-labels",
        )
        changed = current.join(labels.withColumnRenamed("component", "_old"), "ticker").where(
            F.col("component") != F.col("_old")
        )
        done = changed.isEmpty()
        labels = current
        if done:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("ticker", "component", "component_size")


def co_mention_pagerank(pairs: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Weighted PageRank of the pair graph (damping 0.85), by power iteration.

    Each edge counts in both directions with weight n_articles. Iterates until
    the guaranteed distance to the fixed point is below ``tolerance`` relative
    to the smallest possible score; every node has an edge, so no rank leaks.
    """
    edges = _directed_edges(pairs)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = materialize(
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")),
        "graph-transitions",
    )
    nodes = materialize(out_weight.select(F.col("src").alias("ticker")), "graph-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("ticker", F.lit(None).cast("double").alias("pagerank"))
    base = (1.0 - DAMPING) / n
    # After a round that moved the scores by delta in L1, the remaining L1 error is at
    # most delta * d / (1 - d); every score is at least (1 - d) / n.
    target_delta = tolerance * base * (1.0 - DAMPING) / DAMPING
    ranks = nodes.withColumn("pagerank", F.lit(1.0 / n))

    def step(r: DataFrame) -> DataFrame:
        flow = transitions.join(r.withColumnRenamed("ticker", "src"), "src").groupBy(
            F.col("dst").alias("ticker")
        ).agg(F.sum(F.col("p") * F.col("pagerank")).alias("_in"))
        return nodes.join(flow, "ticker", "left").select(
            "ticker", (F.lit(base) + F.lit(DAMPING) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("pagerank")
        )

    while True:
        current = ranks
        for _ in range(ROUNDS_PER_CHECKPOINT - 1):
            current = step(current)
        previous = materialize(current, "graph-ranks")
        current = materialize(step(previous), "graph-ranks")
        delta = (
            current.join(previous.withColumnRenamed("pagerank", "_prev"), "ticker")
            .agg(F.sum(F.abs(F.col("pagerank") - F.col("_prev"))))
            .first()[0]
        )
        ranks = current
        if delta is None or delta <= target_delta:
            break
    return ranks
