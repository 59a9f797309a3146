import datetime as dt
import math

from fundlake.operators import quality
from fundlake.operators import statements as st
from tests.helpers import statement_rows, ts

NAN = float("nan")
INF = float("inf")
Q1, Q2, Q3, Q4 = ts(2023, 3, 31), ts(2023, 6, 30), ts(2023, 9, 30), ts(2023, 12, 31)
F1, F2 = ts(2024, 1, 10, 8), ts(2024, 2, 10, 8)


def landing_dict(df):
    return {(r.ticker, r.report_date): (dict(r.metrics), r.duplicated) for r in df.collect()}


def test_landing_keeps_only_latest_fetch_and_flags_conflicts(spark):
    lines = statement_rows(
        spark,
        [
            ("A", "Total Revenue", Q1, 100.0, F1),
            ("A", "Total Revenue", Q2, 90.0, F1),  # earlier fetch only: dropped
            ("A", "Total Revenue", Q1, 110.0, F2),
            ("A", "Total Revenue", Q1, 110.0, F2),  # exact repeat counts once
            ("A", "Net Income", Q1, 5.0, F2),
            ("A", "Net Income", Q1, 6.0, F2),  # conflict
            ("A", "Basic EPS", Q1, NAN, F2),  # NaN is NULL
            ("A", "Total Expenses", Q1, None, F2),
            ("A", "Total Expenses", Q1, 70.0, F2),  # NULL versus number conflicts
            ("A", "Gross Profit", Q3, INF, F2),
            ("B", "Total Revenue", Q4, 1.0, F1),
        ],
    )
    got = landing_dict(st.statement_landing_rows(lines))
    assert set(got) == {("A", dt.date(2023, 3, 31)), ("A", dt.date(2023, 9, 30)), ("B", dt.date(2023, 12, 31))}
    metrics, dup = got[("A", dt.date(2023, 3, 31))]
    assert dup is True
    assert metrics == {"Total Revenue": 110.0, "Net Income": None, "Basic EPS": None, "Total Expenses": None}
    assert got[("A", dt.date(2023, 9, 30))] == ({"Gross Profit": None}, False)
    assert got[("B", dt.date(2023, 12, 31))] == ({"Total Revenue": 1.0}, False)


def test_report_metrics_ignore_supplied_gross_profit(spark):
    lines = statement_rows(
        spark,
        [
            ("A", "Total Revenue", Q1, 100.0, F1),
            ("A", "Total Expenses", Q1, 70.0, F1),
            ("A", "Gross Profit", Q1, 55.0, F1),
        ],
    )
    row = st.report_metrics(st.statement_landing_rows(lines)).first()
    assert (row.total_revenue, row.total_expenses, row.gross_profit, row.net_income, row.eps) == (100.0, 70.0, 30.0, None, None)


def _complete(ticker, period, fetched, **over):
    values = {"Total Revenue": 100.0, "Total Expenses": 60.0, "Net Income": 30.0, "Basic EPS": 1.0}
    values.update(over)
    return [(ticker, m, period, v, fetched) for m, v in values.items() if v != "absent"]


def test_incomplete_rules(spark):
    rows = (
        _complete("OK", Q1, F1)
        + _complete("NULLEPS", Q1, F1, **{"Basic EPS": None, "Net Income": None})
        + _complete("NOEPS", Q1, F1, **{"Basic EPS": "absent"})
        + _complete("NULLREV", Q1, F1) + _complete("NULLREV", Q2, F1, **{"Total Revenue": NAN})
        + _complete("DUP", Q1, F1) + [("DUP", "EBIT", Q1, 1.0, F1), ("DUP", "EBIT", Q1, 2.0, F1)]
        + _complete("NOEXPQ2", Q1, F1) + _complete("NOEXPQ2", Q2, F1, **{"Total Expenses": "absent"})
    )
    landing = st.statement_landing_rows(statement_rows(spark, rows))
    flags = {r.ticker: r.incomplete for r in quality.incomplete_flags(landing).collect()}
    assert flags == {"OK": False, "NULLEPS": False, "NOEPS": True, "NULLREV": True, "DUP": True, "NOEXPQ2": True}


def _reports(spark, rows):
    return spark.createDataFrame(
        rows, "ticker string, report_date date, total_revenue double, net_income double"
    ).selectExpr("*", "cast(null as double) total_expenses", "cast(null as double) gross_profit", "cast(null as double) eps")


def test_latest_quarter_over_quarter_and_trailing_totals(spark):
    d = dt.date
    reports = _reports(
        spark,
        [
            ("A", d(2023, 12, 31), 130.0, 13.0),
            ("A", d(2023, 3, 31), 100.0, 10.0),
            ("A", d(2023, 6, 30), 110.0, None),
            ("A", d(2023, 9, 30), 120.0, 12.0),
            ("A", d(2024, 3, 31), 0.0, 14.0),
            ("A", d(2024, 6, 30), 150.0, 15.0),
            ("B", d(2024, 1, 31), 5.0, 1.0),
        ],
    )
    latest = {r.ticker: r.report_date for r in st.latest_report(reports).collect()}
    assert latest == {"A": d(2024, 6, 30), "B": d(2024, 1, 31)}
    qoq = {(r.ticker, r.report_date): r for r in st.quarter_over_quarter_growth(reports).collect()}
    assert set(qoq) == {("A", d(2023, 6, 30)), ("A", d(2023, 9, 30)), ("A", d(2023, 12, 31)), ("A", d(2024, 3, 31)), ("A", d(2024, 6, 30))}
    assert math.isclose(qoq[("A", d(2023, 6, 30))].revenue_growth, 0.1)
    assert qoq[("A", d(2023, 6, 30))].net_income_change is None
    assert qoq[("A", d(2024, 6, 30))].revenue_growth is None  # previous revenue is 0
    ttm = {(r.ticker, r.report_date): (r.ttm_revenue, r.ttm_net_income) for r in st.trailing_twelve_month_totals(reports).collect()}
    assert ttm == {
        ("A", d(2023, 12, 31)): (460.0, None),
        ("A", d(2024, 3, 31)): (360.0, None),
        ("A", d(2024, 6, 30)): (400.0, 54.0),
    }


def test_year_over_year_uses_same_calendar_month(spark):
    d = dt.date
    reports = _reports(
        spark,
        [("A", d(2023, 3, 31), 100.0, -10.0), ("A", d(2024, 3, 31), 150.0, 5.0), ("A", d(2024, 6, 30), 1.0, 1.0), ("B", d(2023, 1, 31), 0.0, 2.0), ("B", d(2024, 1, 31), 3.0, 3.0)],
    )
    got = {(r.ticker, r.report_date): (r.prior_report_date, r.revenue_growth, r.net_income_growth) for r in st.year_over_year_growth(reports).collect()}
    assert got == {("A", d(2024, 3, 31)): (d(2023, 3, 31), 0.5, None), ("B", d(2024, 1, 31)): (d(2023, 1, 31), None, 0.5)}


def test_restatements_compare_latest_with_previous_fetch(spark):
    F0 = ts(2023, 12, 1)
    lines = statement_rows(
        spark,
        [
            ("A", "Total Revenue", Q1, 1.0, F0),
            ("A", "Total Revenue", Q1, 100.0, F1),
            ("A", "Total Revenue", Q1, 101.0, F2),  # changed
            ("A", "Net Income", Q1, None, F1),
            ("A", "Net Income", Q1, NAN, F2),  # NULL and NaN: no change
            ("A", "Basic EPS", Q1, 1.0, F1),
            ("A", "Basic EPS", Q1, None, F2),  # number to NULL: changed
            ("A", "EBIT", Q1, 1.0, F1),
            ("A", "EBIT", Q1, 2.0, F2),
            ("A", "EBIT", Q1, 3.0, F2),  # conflicting in the new fetch: skipped
            ("A", "EBITDA", Q2, 1.0, F2),  # only in the new fetch
            ("B", "Total Revenue", Q1, 1.0, F1),
        ],
    )
    got = {(r.metric, r.old_value, r.new_value, r.old_fetched_at, r.new_fetched_at) for r in st.restatement_changes(lines).collect()}
    f1, f2 = F1.replace(tzinfo=None), F2.replace(tzinfo=None)  # collected timestamps are naive UTC
    assert got == {("Total Revenue", 100.0, 101.0, f1, f2), ("Basic EPS", 1.0, None, f1, f2)}


def test_cell_quarantine_reasons(spark):
    lines = statement_rows(
        spark,
        [
            ("A", "m1", Q1, 1.0, F1),
            ("A", "m1", Q1, 1.0, F1),  # repeat: clean
            ("A", "m2", Q1, NAN, F1),
            ("A", "m2", Q1, NAN, F1),  # NaN equals NaN: not_finite
            ("A", "m3", Q1, INF, F1),
            ("A", "m4", Q1, 1.0, F1),
            ("A", "m4", Q1, 2.0, F1),  # conflict
            ("A", "m5", Q1, None, F1),  # null only
            ("A", "m6", Q1, None, F1),
            ("A", "m6", Q1, 3.0, F1),  # null versus number: conflict
        ],
    )
    got = {(r.metric, r.reason, r.n_rows) for r in st.statement_cell_quarantine(lines).collect()}
    assert got == {("m2", "not_finite", 2), ("m3", "not_finite", 1), ("m4", "conflict", 2), ("m5", None, 1), ("m6", "conflict", 2)}


def test_wide_financials_keep_named_metrics(spark):
    lines = statement_rows(spark, [("A", "Total Revenue", Q1, 100.0, F1), ("A", "EBIT", Q1, 7.0, F1)])
    row = st.wide_financials(st.statement_landing_rows(lines), ["EBIT", "Total Revenue", "Net Income"]).first()
    assert (row["EBIT"], row["Total Revenue"], row["Net Income"], row["duplicated"]) == (7.0, 100.0, None, False)
