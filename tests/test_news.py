import datetime as dt

from fundlake.operators import news as nw
from tests.helpers import news_rows, ts

T1, T2 = ts(2024, 5, 1), ts(2024, 6, 1)


def test_landing_takes_latest_fetch_first_ten_and_repeats_once(spark):
    rows = []
    for pos in range(12):
        rows.append({"fetch_id": 2, "ticker": "A", "feed_pos": pos, "fetched_at": T2, "overall_sentiment_score": "0.1"})
    rows.append({"fetch_id": 2, "ticker": "A", "feed_pos": 3, "fetched_at": T2, "overall_sentiment_score": "0.1"})
    rows.append({"fetch_id": 1, "ticker": "A", "feed_pos": 0, "fetched_at": T1, "overall_sentiment_score": "0.9"})
    # Same fetch time: the greater fetch_id wins.
    rows.append({"fetch_id": 7, "ticker": "B", "feed_pos": 0, "fetched_at": T1, "overall_sentiment_score": "0.5"})
    rows.append({"fetch_id": 8, "ticker": "B", "feed_pos": 0, "fetched_at": T1, "overall_sentiment_score": "0.25"})
    landing = nw.news_landing_rows(news_rows(spark, rows))
    got = sorted((r.ticker, r.feed_pos, r.fetch_id) for r in landing.collect())
    assert got == [("A", p, 2) for p in range(10)] + [("B", 0, 8)]


def test_sentiment_figure_divides_by_ten(spark):
    rows = [
        {"fetch_id": 1, "ticker": "A", "feed_pos": 0, "fetched_at": T1, "overall_sentiment_score": "0.5"},
        {"fetch_id": 1, "ticker": "A", "feed_pos": 1, "fetched_at": T1, "overall_sentiment_score": "0.25"},
        {"fetch_id": 1, "ticker": "A", "feed_pos": 2, "fetched_at": T1, "overall_sentiment_score": "n/a"},
        {"fetch_id": 1, "ticker": "A", "feed_pos": 3, "fetched_at": T1, "overall_sentiment_score": None},
        {"fetch_id": 2, "ticker": "N", "feed_pos": 0, "fetched_at": T1, "overall_sentiment_score": "NaN"},
    ] + [{"fetch_id": 3, "ticker": "T", "feed_pos": p, "fetched_at": T1, "overall_sentiment_score": "0.1"} for p in range(10)]
    # The eleventh article never replaces a dropped one.
    rows.append({"fetch_id": 1, "ticker": "A", "feed_pos": 10, "fetched_at": T1, "overall_sentiment_score": "0.75"})
    sums = nw.sentiment_sum_by_ticker(nw.sentiment_scores(nw.news_landing_rows(news_rows(spark, rows))))
    avg = {r.ticker: r.average_sentiment for r in nw.average_sentiment(sums).collect()}
    assert avg == {"A": 0.075, "T": 0.10000000149011612}
    mean = {r.ticker: (r.n_scores, r.mean_sentiment) for r in nw.mean_sentiment(sums).collect()}
    assert mean["A"] == (2, 0.375)


def test_daily_sentiment_counts_each_article_once(spark):
    rows = [
        # Same story fetched twice: the newer fetch's score is used.
        {"fetch_id": 1, "ticker": "A", "feed_pos": 0, "fetched_at": T1, "url": "u1", "time_published": "20240430T230000", "overall_sentiment_score": "0.9"},
        {"fetch_id": 2, "ticker": "A", "feed_pos": 4, "fetched_at": T2, "url": "u1", "time_published": "20240430T230000", "overall_sentiment_score": "0.5"},
        {"fetch_id": 2, "ticker": "A", "feed_pos": 5, "fetched_at": T2, "url": "u2", "time_published": "20240430T010000", "overall_sentiment_score": "n/a"},
        {"fetch_id": 2, "ticker": "A", "feed_pos": 6, "fetched_at": T2, "url": "u3", "time_published": "20240501T000000", "overall_sentiment_score": "-0.5"},
    ]
    got = {(r.ticker, r.pub_date): (r.n_articles, r.n_scored, r.mean_score) for r in nw.daily_ticker_sentiment(news_rows(spark, rows)).collect()}
    assert got == {("A", dt.date(2024, 4, 30)): (2, 1, 0.5), ("A", dt.date(2024, 5, 1)): (1, 1, -0.5)}


def test_freshness_flags_stale_and_missing(spark):
    universe = spark.createDataFrame([("A", 0), ("B", 1), ("C", 2)], "ticker string, universe_pos bigint")
    rows = [
        {"fetch_id": 1, "ticker": "A", "feed_pos": 0, "fetched_at": T2, "time_published": "20240530T000000"},
        {"fetch_id": 0, "ticker": "A", "feed_pos": 0, "fetched_at": T1, "time_published": "20240601T000000"},
        {"fetch_id": 5, "ticker": "B", "feed_pos": 0, "fetched_at": T2, "time_published": "20240401T000000"},
    ]
    got = {r.ticker: (r.last_published, r.stale) for r in nw.news_freshness(universe, news_rows(spark, rows)).collect()}
    assert got == {"A": (dt.datetime(2024, 5, 30), False), "B": (dt.datetime(2024, 4, 1), True), "C": (None, True)}


def test_mention_sentiment_weights_by_relevance(spark):
    ts_ = [
        {"ticker": "A", "relevance_score": "0.5", "ticker_sentiment_score": "0.4", "ticker_sentiment_label": "x"},
        {"ticker": "CRYPTO:BTC", "relevance_score": "1", "ticker_sentiment_score": "-0.2", "ticker_sentiment_label": "x"},
        {"ticker": "B", "relevance_score": "n/a", "ticker_sentiment_score": "0.3", "ticker_sentiment_label": "x"},
    ]
    ts2 = [{"ticker": "A", "relevance_score": "1.5", "ticker_sentiment_score": "0.0", "ticker_sentiment_label": "x"},
           {"ticker": "Z", "relevance_score": "0", "ticker_sentiment_score": "0.3", "ticker_sentiment_label": "x"}]
    rows = [
        {"fetch_id": 1, "ticker": "A", "feed_pos": 0, "fetched_at": T1, "ticker_sentiment": ts_},
        {"fetch_id": 1, "ticker": "A", "feed_pos": 1, "fetched_at": T1, "ticker_sentiment": ts2},
    ]
    got = {r.mentioned_ticker: (r.n_mentions, r.weighted_score) for r in nw.ticker_mention_sentiment(news_rows(spark, rows)).collect()}
    assert got == {"A": (2, 0.1), "CRYPTO:BTC": (1, -0.2), "Z": (1, None)}
