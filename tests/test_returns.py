"""Returns, risk and monthly panels, on small hand-made tables."""

import datetime as dt

import pytest

from fundlake.operators import returns
from tests.helpers import news_rows, statement_rows, ts
from tests.test_market import closes


def day(month, number):
    return dt.date(2024, month, number)


def test_worst_fall_is_dated_by_its_first_lowest_day_in_any_currency(spark):
    path = [100.0, 90.0, 120.0, 108.0, 130.0, 117.0]  # three falls of a tenth
    for unit in (1.0, 0.7, 3.3):
        rows = [("A", day(3, 1 + i), close * unit) for i, close in enumerate(path)]
        found = returns.company_risk_report(closes(spark, rows)).first()
        assert found.n_returns == 5 and found.max_drawdown == pytest.approx(0.1) and found.trough_date == day(3, 2)
        assert found.beta == pytest.approx(1.0)  # alone, the company is the market


def test_risk_of_companies_with_few_or_only_rising_days(spark):
    rows = [("one", day(3, 1), 5.0), ("two", day(3, 1), 5.0), ("two", day(3, 4), 6.0)]
    found = {r.ticker: tuple(r)[1:] for r in returns.company_risk_report(closes(spark, rows)).collect()}
    assert found == {"one": (0, None, None, 0.0, None), "two": (1, None, None, 0.0, None)}


def test_moves_are_told_with_news_of_the_days_since_the_last_close(spark):
    prices = closes(spark, [("A", day(3, 1), 100.0), ("A", day(3, 4), 105.0), ("A", day(3, 5), 104.0), ("B", day(3, 1), 1.0), ("B", day(3, 4), 0.5)])
    mention = [{"ticker": "A", "relevance_score": "1", "ticker_sentiment_score": "0", "ticker_sentiment_label": None}]
    base = {"ticker": "C", "feed_pos": 0, "overall_sentiment_score": "0.5", "ticker_sentiment": mention}
    news = news_rows(spark, [
        base | {"fetch_id": 1, "fetched_at": ts(2024, 3, 4), "url": "weekend", "title": "old", "time_published": "20240303T120000"},
        base | {"fetch_id": 2, "fetched_at": ts(2024, 3, 5), "url": "weekend", "title": "new", "time_published": "20240303T120000"},
        base | {"fetch_id": 3, "fetched_at": ts(2024, 3, 5), "url": "after", "title": "late", "time_published": "20240305T000000"},
        base | {"fetch_id": 4, "fetched_at": ts(2024, 3, 5), "url": "undated", "title": "?", "time_published": "soon"},
    ])
    found = sorted((r.ticker, r.trade_date, r.url, r.title) for r in returns.price_move_news(prices, news).collect())
    assert found == [("A", day(3, 4), "weekend", "new"), ("B", day(3, 4), None, None)]


def test_panel_knows_only_what_was_fetched_by_month_end(spark):
    prices = closes(spark, [("A", day(1, 31), 10.0), ("A", day(2, 28), 11.0), ("A", day(4, 30), 12.0)])
    base = {"ticker": "A", "feed_pos": 0, "url": "x", "time_published": "20240125T000000"}
    news = news_rows(spark, [
        base | {"fetch_id": 1, "fetched_at": ts(2024, 1, 31, 23), "overall_sentiment_score": "0.5"},
        base | {"fetch_id": 2, "fetched_at": ts(2024, 2, 1), "overall_sentiment_score": "-0.5"},
        base | {"fetch_id": 3, "fetched_at": ts(2024, 2, 2), "overall_sentiment_score": "1", "url": "y", "time_published": "20240130T000000"},
    ])
    lines = statement_rows(spark, [
        ("A", metric, ts(2023, 12, 31), value, ts(2024, 2, 28, 20)) for metric, value in (("Net Income", 2.0), ("Total Revenue", 8.0))
    ])
    found = [tuple(r) for r in returns.monthly_company_panel(prices, lines, news).orderBy("month").collect()]
    quarter = dt.date(2023, 12, 31)
    # In February only the article of 30 January is at most 30 days old.
    assert found == [
        ("A", day(1, 1), day(1, 31), 10.0, None, 1, 0.5, None, None, None, pytest.approx(0.1)),
        ("A", day(2, 1), day(2, 28), 11.0, pytest.approx(0.1), 1, 1.0, quarter, 0.25, None, None),
        ("A", day(4, 1), day(4, 30), 12.0, None, 0, None, quarter, 0.25, None, None),
    ]


def test_companies_with_equal_news_share_a_portfolio(spark):
    rows = [(day(1, 1), 0.1 + 0.2, 0.1), (day(1, 1), 0.3, 0.3), (day(1, 1), 0.9, -0.4), (day(2, 1), 0.5, 0.5), (day(2, 1), None, 9.0)]
    panel = spark.createDataFrame(rows, "month date, mean_score double, next_return double")
    found = [tuple(r) for r in returns.sentiment_portfolio_backtest(panel).orderBy("month", "portfolio").collect()]
    about = pytest.approx
    assert found == [
        (day(1, 1), 1, 2, about(0.2), about(0.2), about(1.2)),
        (day(1, 1), 4, 1, about(-0.4), about(-0.4), about(0.6)),
        (day(2, 1), 1, 1, about(0.5), about(0.0), about(1.8)),
    ]
