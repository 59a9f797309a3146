import math
import os

import pytest

from pyspark.sql import functions as F

from fundlake.functions.scalars import decimal_text_to_double
from fundlake.operators import sketches
from fundlake.sources import tables


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, dataset):
    small = os.path.join(data_root, dataset)
    news, profiles = tables.news_feed(spark, small), tables.company_profiles(spark, small)
    got = {r.sector: r for r in sketches.approx_distinct_stories_by_sector(news, profiles).collect()}
    exact = news.join(profiles.select("ticker", "sector"), "ticker", "left").groupBy("sector").agg(
        F.count("*").alias("n"), F.count_distinct("url").alias("u"), F.count_distinct("source_domain").alias("s")
    )
    for r in exact.collect():
        g = got[r.sector]
        assert g.n_rows == r.n
        assert abs(g.approx_stories - r.u) <= 0.05 * r.u
        assert abs(g.approx_sources - r.s) <= 0.05 * r.s


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, dataset):
    small = os.path.join(data_root, dataset)
    news, profiles = tables.news_feed(spark, small), tables.company_profiles(spark, small)
    got = {r.sector: r for r in sketches.sentiment_quantiles_by_sector(news, profiles).collect()}
    scored = news.join(profiles.select("ticker", "sector"), "ticker", "left").select(
        "sector", decimal_text_to_double(F.col("overall_sentiment_score")).alias("v")
    ).where("v is not null")
    groups = {}
    for r in scored.collect():
        groups.setdefault(r.sector, []).append(r.v)
    for sector, values in groups.items():
        values.sort()
        n = len(values)
        assert got[sector].n_scored == n
        for p, q in ((0.1, got[sector].q10), (0.5, got[sector].q50), (0.9, got[sector].q90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_heavy_hitters_cover_every_ticker_above_one_percent(spark, data_root, dataset):
    small = os.path.join(data_root, dataset)
    news = tables.news_feed(spark, small)
    mentions = news.select(F.explode("ticker_sentiment.ticker").alias("t"))
    total = mentions.count()
    exact = {r.t: r["count"] for r in mentions.groupBy("t").count().collect()}
    got = {r.ticker: r for r in sketches.heavy_hitter_mentions(news).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * total} <= set(got)
    for t, r in got.items():
        assert exact[t] >= 0.009 * total
        assert abs(r.approx_mentions - exact[t]) <= 0.001 * total
        assert math.isclose(r.share, r.approx_mentions / total)
