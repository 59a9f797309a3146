"""Every fetched row has one outcome, and changes lead from one star to the next."""

import datetime as dt

from fundlake.operators.reconciliation import load_reconciliation
from fundlake.operators.star import star_changes
from fundlake.schemas import DIM_REPORT, DIM_TICKER
from tests.helpers import news_rows, statement_rows, ts


def test_each_row_has_the_first_outcome_that_applies(spark):
    old, new = ts(2024, 1, 1), ts(2024, 1, 2)
    lines = [("A", "Net Income", old, 1.0, old), ("A", "Net Income", old, float("nan"), new), ("A", "Net Income", old, float("nan"), new),
             ("A", "Goodwill", old, None, new), ("X", "Net Income", old, 1.0, new), ("Z", "Goodwill", old, 1.0, new)]

    def article(ticker, fetch_id, feed_pos, score="0.5"):
        return {"ticker": ticker, "fetch_id": fetch_id, "fetched_at": new, "feed_pos": feed_pos, "overall_sentiment_score": score}

    news = [article("A", 1, 0), article("A", 1, 0), article("A", 2, 0), article("A", 2, 1, "n/a"), article("A", 2, 10), article("X", 3, 12)]
    profiles = spark.createDataFrame([("A", new), ("X", new), ("Z", new)], "ticker string, fetched_at timestamp")
    universe = spark.createDataFrame([("A",), ("X",)], "ticker string")
    found = load_reconciliation(
        universe, universe.where("ticker = 'X'"), statement_rows(spark, lines), news_rows(spark, news), profiles
    )
    assert {tuple(r) for r in found.collect()} == {
        ("statement_lines", "superseded", 1, 1), ("statement_lines", "repeated", 1, 1), ("statement_lines", "loaded", 1, 1),
        ("statement_lines", "unused", 1, 1), ("statement_lines", "excluded", 1, 1), ("statement_lines", "outside_universe", 1, 1),
        ("news_feed", "repeated", 1, 1), ("news_feed", "superseded", 1, 1), ("news_feed", "loaded", 1, 1),
        ("news_feed", "unused", 1, 1), ("news_feed", "beyond_cap", 2, 2),
        ("company_profiles", "loaded", 1, 1), ("company_profiles", "excluded", 1, 1), ("company_profiles", "outside_universe", 1, 1),
    }


def test_changes_are_inserts_updates_and_deletes_by_key(spark):
    def star(companies, reports):
        return {"dim_ticker": spark.createDataFrame(companies, DIM_TICKER), "dim_report": spark.createDataFrame(reports, DIM_REPORT)}

    day = dt.date(2024, 3, 31)
    same = ("same", None, "Energy", 0.5)
    before = star([same, ("gone", "G", None, 0.1), ("moved", None, None, 0.1)], [("same", day, 1.0, None, 1.0, 0.0, None)])
    after = star([same, ("moved", None, "Energy", 0.1), ("new", "N", None, 0.2)], [("same", day, 1.0, 2.0, 1.0, 0.0, None)])
    assert star_changes(after, after).count() == 0
    assert {tuple(r) for r in star_changes(before, after).collect()} == {
        ("dim_ticker", "gone", None, "delete", "G", None, 0.1, *[None] * 5),
        ("dim_ticker", "moved", None, "update", None, "Energy", 0.1, *[None] * 5),
        ("dim_ticker", "new", None, "insert", "N", None, 0.2, *[None] * 5),
        ("dim_report", "same", day, "update", None, None, None, 1.0, 2.0, 1.0, 0.0, None),
    }
