"""Landed share prices: corrections win, unusable rows are set aside with a reason."""

import datetime as dt

from fundlake.operators.prices import price_quarantine, share_price_landing
from tests.helpers import ts

SCHEMA = "ticker string, trade_date date, close double, volume long, fetched_at timestamp"


def test_corrections_replace_a_close_and_unusable_rows_do_not(spark):
    day = dt.date(2024, 3, 1)
    rows = [("A", day, 10.0, 5, ts(2024, 3, 2)), ("A", day, 11.0, None, ts(2024, 3, 3))]
    bad = [("A", day, close, 7, ts(2024, 3, 4)) for close in (None, float("nan"), float("inf"), 0.0, -float("inf"))]
    prices = spark.createDataFrame(rows + rows + bad + [("B", day, -1.0, 1, ts(2024, 3, 2))], SCHEMA)
    assert [tuple(r)[:4] for r in share_price_landing(prices).collect()] == [("A", day, 11.0, None)]
    reasons = sorted(r.reason for r in price_quarantine(prices).collect())
    assert reasons == ["missing"] + ["not_finite"] * 3 + ["not_positive"] * 2


def test_price_rows_are_dealt_out_before_they_are_sorted(spark, capsys):
    share_price_landing(spark.createDataFrame([], SCHEMA)).explain()
    above, below = capsys.readouterr().out.split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below
