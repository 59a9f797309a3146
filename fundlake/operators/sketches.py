"""Approximate aggregates for news at scale: distinct counts, quantiles, heavy hitters.

The sector views never join raw news rows to profiles. Each ticker's rows are
first folded into mergeable sketches (HyperLogLog for distinct counts, KLL for
quantiles) by a partial aggregate, so a ticker holding a large share of the
feed is combined map-side; only one small row per ticker is joined to its
profile, and the sector result merges those sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.scalars import decimal_text_to_double

# HyperLogLog sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# KLL sketch accuracy parameter: normalized rank error well under 0.1%.
KLL_K = 4000
HEAVY_HITTER_SHARE = 0.01


def _sector_of(per_ticker: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per-ticker rows with the ticker's profile sector (NULL when unknown)."""
    return per_ticker.join(profiles.select("ticker", "sector"), "ticker", "left")


def approx_distinct_stories_by_sector(news: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per sector of the requested ticker: rows, approximate distinct urls and publishers."""
    per_ticker = news.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("url", HLL_LG_K).alias("urls"),
        F.hll_sketch_agg("source_domain", HLL_LG_K).alias("sources"),
    )
    return _sector_of(per_ticker, profiles).groupBy("sector").agg(
        F.sum("n").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("urls", True)).alias("approx_stories"),
        F.hll_sketch_estimate(F.hll_union_agg("sources", True)).alias("approx_sources"),
    )


def sentiment_quantiles_by_sector(news: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per sector: usable score count and approximate 10th, 50th and 90th percentiles."""
    scores = news.select("ticker", decimal_text_to_double(F.col("overall_sentiment_score")).alias("score")).where(
        F.col("score").isNotNull()
    )
    per_ticker = scores.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("score", F.lit(KLL_K)).alias("k")
    )
    merged = _sector_of(per_ticker, profiles).groupBy("sector").agg(
        F.sum("n").alias("n_scored"), F.kll_merge_agg_double("k").alias("k")
    )
    return merged.select(
        "sector",
        "n_scored",
        *[
            F.kll_sketch_get_quantile_double("k", F.lit(p)).alias(name)
            for name, p in (("q10", 0.1), ("q50", 0.5), ("q90", 0.9))
        ],
    )


def heavy_hitter_mentions(news: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tickers holding at least ``min_share`` of all ticker mentions, with their share.

    Mention counts are exact partial aggregates (cheaper than any sketch at
    this cardinality); the total is a scalar subquery over the same scan.
    """
    mentions = news.select(F.explode("ticker_sentiment").alias("m")).select(F.col("m.ticker").alias("ticker"))
    counts = mentions.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("approx_mentions")
    )
    total = mentions.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_mentions") >= F.lit(min_share) * total).select(
        "ticker", "approx_mentions", (F.col("approx_mentions") / total).alias("share")
    )
