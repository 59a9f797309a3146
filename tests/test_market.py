"""Prices beside news and statements, on small hand-made tables."""

import datetime as dt

import pytest

from fundlake.operators import market
from tests.helpers import statement_rows, ts

FRIDAY, SATURDAY, MONDAY = (dt.date(2024, 3, day) for day in (1, 2, 4))


def closes(spark, rows):
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


def test_weekend_news_stands_next_to_the_return_over_the_weekend(spark):
    prices = closes(spark, [("A", FRIDAY, 100.0), ("A", MONDAY, 103.0)])
    daily = spark.createDataFrame(
        [("A", SATURDAY, 2, 1, 0.5), ("A", None, 1, 1, 0.1), ("B", FRIDAY, 1, 0, None)],
        "ticker string, pub_date date, n_articles long, n_scored long, mean_score double",
    )
    rows = {(r.ticker, r.day): r for r in market.ticker_sentiment_vs_price(daily, prices).collect()}
    assert set(rows) == {("A", FRIDAY), ("A", SATURDAY), ("A", MONDAY), ("B", FRIDAY)}
    assert rows["A", SATURDAY].next_return == pytest.approx(0.03)
    assert rows["A", SATURDAY].day_return is None and rows["A", SATURDAY].close is None
    assert rows["A", MONDAY].day_return == pytest.approx(0.03) and rows["A", MONDAY].next_return is None
    assert rows["A", MONDAY].n_articles == 0
    assert rows["B", FRIDAY].next_return is None


def test_price_earnings_use_only_earnings_fetched_by_the_day(spark):
    quarters = [dt.date(2023, month, day) for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))]
    early, late = ts(2024, 3, 1, 23), ts(2024, 3, 4, 1)
    lines = [("A", "Basic EPS", ts(q.year, q.month, q.day), 1.0, early) for q in quarters]
    lines += [("A", "Basic EPS", ts(q.year, q.month, q.day), 2.0, late) for q in quarters[1:]]
    prices = closes(spark, [("A", dt.date(2024, 2, 29), 8.0), ("A", FRIDAY, 8.0), ("A", MONDAY, 8.0)])
    found = market.price_earnings_history(prices, statement_rows(spark, lines)).orderBy("trade_date").collect()
    assert [r.ttm_eps for r in found] == [None, 4.0, None]
    assert [r.price_earnings for r in found] == [None, 2.0, None]
    assert [r.report_date for r in found] == [None, quarters[-1], quarters[-1]]


def test_sentiment_meets_returns_by_priced_days_in_one_sort(spark, capsys):
    days = [dt.date(2024, 3, day) for day in (4, 5, 6, 7)]
    prices = closes(spark, [("A", day, close) for day, close in zip(days, (100.0, 110.0, 99.0, 198.0)) if day != days[2]])
    daily = spark.createDataFrame(
        [("A", days[1], 1, 1, 0.5), ("A", days[2], 1, 1, 0.1), (None, days[1], 1, 1, 0.9)],
        "ticker string, pub_date date, n_articles long, n_scored long, mean_score double",
    )
    joined = market.ticker_sentiment_vs_price(daily, prices.union(closes(spark, [(None, days[1], 5.0)])))
    assert sorted((r.close or 0, r.n_articles) for r in joined.where("ticker is null").collect()) == [(0, 1), (5.0, 0)]
    found = market.sentiment_lead_lag(joined.where("ticker = 'A'"), spark.createDataFrame([("A", "Energy")], "ticker string, sector string"))
    # Both days are anchored to the second price: its own return, and the one after.
    assert {(r.lag, r.n_pairs) for r in found.where("sector_scope = 'all'").collect()} == {(0, 2), (1, 2)}
    capsys.readouterr()
    found.explain()
    assert sum("Sort [ticker" in line and "day#" in line for line in capsys.readouterr().out.splitlines()) == 1
