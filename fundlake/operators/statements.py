"""Quarterly statements: landing, the report projection and statement analytics.

Raw statement cells arrive as (ticker, metric, period_end, value, fetched_at).
The landing keeps each ticker's latest fetch as one row per report date with all
metrics in a map, which keeps one stable schema however many metrics a company
reports and tells an absent metric apart from a NULL one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.scalars import finite_or_null, utc_date
from fundlake.schemas import BASIC_EPS, NET_INCOME, TOTAL_EXPENSES, TOTAL_REVENUE


def clean_cells(lines: DataFrame) -> DataFrame:
    """Statement cells with report_date (UTC date of period_end) and NaN/infinity as NULL."""
    return lines.select(
        "ticker",
        "metric",
        utc_date(F.col("period_end")).alias("report_date"),
        finite_or_null(F.col("value")).alias("value"),
        "fetched_at",
    )


def _cell_values(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse repeated rows of a cell: value, or NULL with conflict=true when they disagree.

    NULL differs from a number; exact repeats count once. Uses only partial
    aggregates (count/min/max), so a hot ticker is combined map-side.
    """
    agg = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("value").alias("_nn"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    conflict = ((F.col("_nn") > 0) & (F.col("_nn") < F.col("_n"))) | F.coalesce(
        F.col("_lo") != F.col("_hi"), F.lit(False)
    )
    return agg.select(
        *keys,
        F.when(~conflict, F.col("_lo")).alias("value"),
        conflict.alias("conflict"),
    )


def latest_fetch_cells(lines: DataFrame) -> DataFrame:
    """Cells of each ticker's latest fetch (greatest fetched_at), cleaned."""
    latest = lines.groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at"))
    kept = lines.join(latest, ["ticker", "fetched_at"], "left_semi")
    return clean_cells(kept)


def landing_rows_from_cells(cells: DataFrame) -> DataFrame:
    """One landing row per (ticker, report_date) from cleaned cells of one fetch per ticker.

    ``metrics`` maps every metric present for that date to its value (NULL for
    a NULL or conflicting cell); ``duplicated`` is true when any metric of the
    date had conflicting values.
    """
    per_cell = _cell_values(cells, ["ticker", "fetched_at", "report_date", "metric"])
    return per_cell.groupBy("ticker", "report_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value")))).alias("metrics"),
        F.bool_or("conflict").alias("duplicated"),
        F.max("fetched_at").alias("fetched_at"),
    )


def statement_landing_rows(lines: DataFrame) -> DataFrame:
    """The statement landing: each ticker's latest fetch, one row per report date.

    Columns: ticker, report_date, metrics map<string,double>, duplicated, fetched_at.
    """
    return landing_rows_from_cells(latest_fetch_cells(lines))


def wide_financials(landing: DataFrame, metrics: list[str]) -> DataFrame:
    """One column per named metric, read from the landing's metric map.

    The metric list is given, so the wide frame has a fixed schema and needs no
    pivot (and no extra pass to discover metric names).
    """
    return landing.select(
        "ticker", "report_date", *[F.col("metrics").getItem(m).alias(m) for m in metrics], "duplicated"
    )


def report_metrics(landing: DataFrame) -> DataFrame:
    """Project landed rows onto the five money columns of the report dimension.

    gross_profit is revenue minus total expenses; a supplied "Gross Profit"
    metric is deliberately ignored.
    """
    m = F.col("metrics")
    revenue = m.getItem(TOTAL_REVENUE)
    expenses = m.getItem(TOTAL_EXPENSES)
    return landing.select(
        "ticker",
        "report_date",
        revenue.alias("total_revenue"),
        m.getItem(NET_INCOME).alias("net_income"),
        expenses.alias("total_expenses"),
        (revenue - expenses).alias("gross_profit"),
        m.getItem(BASIC_EPS).alias("eps"),
    )


def latest_report(reports: DataFrame) -> DataFrame:
    """Each ticker's newest report row (greatest report_date) with revenue and net income."""
    newest = reports.groupBy("ticker").agg(
        F.max(F.struct("report_date", "total_revenue", "net_income")).alias("r")
    )
    return newest.select(
        "ticker",
        F.col("r.report_date").alias("report_date"),
        F.col("r.total_revenue").alias("total_revenue"),
        F.col("r.net_income").alias("net_income"),
    )


def financials_describe(landing: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every landed metric per ticker.

    ``tickers`` restricts the summary to those tickers.
    """
    if tickers is not None:
        landing = landing.where(F.col("ticker").isin(list(tickers)))
    values = landing.select("ticker", F.explode("metrics").alias("metric", "value"))
    return values.groupBy("ticker", "metric").agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _growth(current, previous):
    return F.when(
        current.isNotNull() & previous.isNotNull() & (previous != 0), current / previous - 1
    )


def quarter_over_quarter_growth(reports: DataFrame) -> DataFrame:
    """Revenue growth and net income change of each report against the ticker's previous one."""
    w = Window.partitionBy("ticker").orderBy("report_date")
    prev = reports.select(
        "ticker",
        "report_date",
        "total_revenue",
        "net_income",
        F.lag("report_date").over(w).alias("prev_report_date"),
        F.lag("total_revenue").over(w).alias("prev_revenue"),
        F.lag("net_income").over(w).alias("prev_net_income"),
    ).where(F.col("prev_report_date").isNotNull())
    return prev.select(
        "ticker",
        "report_date",
        "prev_report_date",
        _growth(F.col("total_revenue"), F.col("prev_revenue")).alias("revenue_growth"),
        (F.col("net_income") - F.col("prev_net_income")).alias("net_income_change"),
    )


def year_over_year_growth(reports: DataFrame) -> DataFrame:
    """Growth against the report in the same calendar month one year earlier."""
    keyed = reports.select(
        "ticker",
        "report_date",
        "total_revenue",
        "net_income",
        F.year("report_date").alias("_y"),
        F.month("report_date").alias("_m"),
    )
    prior = keyed.select(
        "ticker",
        (F.col("_y") + 1).alias("_y"),
        "_m",
        F.col("report_date").alias("prior_report_date"),
        F.col("total_revenue").alias("prior_revenue"),
        F.col("net_income").alias("prior_net_income"),
    )
    joined = keyed.join(prior, ["ticker", "_y", "_m"])
    ni_growth = F.when(F.col("prior_net_income") >= 0, _growth(F.col("net_income"), F.col("prior_net_income")))
    rows = joined.select(
        "ticker",
        "report_date",
        "prior_report_date",
        _growth(F.col("total_revenue"), F.col("prior_revenue")).alias("revenue_growth"),
        ni_growth.alias("net_income_growth"),
    )
    # Should a month hold two reports, pair each report with the latest of them.
    return rows.groupBy("ticker", "report_date").agg(
        F.max(F.struct("prior_report_date", "revenue_growth", "net_income_growth")).alias("r")
    ).select("ticker", "report_date", "r.prior_report_date", "r.revenue_growth", "r.net_income_growth")


def trailing_twelve_month_totals(reports: DataFrame) -> DataFrame:
    """Sums over each report and its three predecessors when exactly four fall within twelve months.

    The window of a report dated d holds the ticker's rows dated after d minus
    12 months and up to d; only dates whose window holds exactly four rows qualify.
    """
    w = Window.partitionBy("ticker").orderBy("report_date")
    last4 = w.rowsBetween(-3, 0)
    start = F.add_months(F.col("report_date"), -12)
    rows = reports.select(
        "ticker",
        "report_date",
        F.lag("report_date", 3).over(w).alias("_d3"),
        F.lag("report_date", 4).over(w).alias("_d4"),
        F.sum("total_revenue").over(last4).alias("_rev"),
        F.count("total_revenue").over(last4).alias("_nrev"),
        F.sum("net_income").over(last4).alias("_ni"),
        F.count("net_income").over(last4).alias("_nni"),
        start.alias("_start"),
    )
    four = (F.col("_d3") > F.col("_start")) & (F.col("_d4").isNull() | (F.col("_d4") <= F.col("_start")))
    return rows.where(four).select(
        "ticker",
        "report_date",
        F.when(F.col("_nrev") == 4, F.col("_rev")).alias("ttm_revenue"),
        F.when(F.col("_nni") == 4, F.col("_ni")).alias("ttm_net_income"),
    )


def restatement_changes(lines: DataFrame) -> DataFrame:
    """Cells whose value changed between each ticker's previous and latest fetch.

    Within a fetch, NaN/infinity count as NULL, repeats count once and a cell
    with conflicting values is skipped. Only cells present in both fetches are
    compared; NULL versus a number is a change, two NULLs are not.
    """
    fetches = lines.select("ticker", "fetched_at").distinct()
    ranked = fetches.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("fetched_at")))
    ).where(F.col("_rank") <= 2)
    kept = lines.join(ranked, ["ticker", "fetched_at"])
    cells = kept.select(
        "ticker",
        "_rank",
        "fetched_at",
        "metric",
        utc_date(F.col("period_end")).alias("report_date"),
        finite_or_null(F.col("value")).alias("value"),
    )
    values = _cell_values(cells, ["ticker", "_rank", "fetched_at", "metric", "report_date"]).where(
        ~F.col("conflict")
    )
    new = values.where(F.col("_rank") == 1).select(
        "ticker", "metric", "report_date",
        F.col("value").alias("new_value"), F.col("fetched_at").alias("new_fetched_at"),
    )
    old = values.where(F.col("_rank") == 2).select(
        "ticker", "metric", "report_date",
        F.col("value").alias("old_value"), F.col("fetched_at").alias("old_fetched_at"),
    )
    both = new.join(old, ["ticker", "metric", "report_date"])
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "ticker", "metric", "report_date", "old_value", "new_value", "old_fetched_at", "new_fetched_at"
    )


def statement_cell_quarantine(lines: DataFrame) -> DataFrame:
    """Raw cells (ticker, metric, period_end, fetched_at) unusable as delivered.

    A cell is listed when a row is NULL or not finite, or when its rows disagree
    (NaN equals NaN, NULL differs from numbers). reason: conflict, else
    not_finite, else NULL (a NULL value only).
    """
    v = F.col("value")
    bad_float = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    agg = lines.groupBy("ticker", "metric", "period_end", "fetched_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("_nn"),
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
        F.bool_or(bad_float).alias("_not_finite"),
    )
    conflict = ((F.col("_nn") > 0) & (F.col("_nn") < F.col("n_rows"))) | F.coalesce(
        F.col("_lo") != F.col("_hi"), F.lit(False)
    )
    has_null = F.col("_nn") < F.col("n_rows")
    listed = agg.where(conflict | has_null | F.coalesce(F.col("_not_finite"), F.lit(False)))
    reason = F.when(conflict, F.lit("conflict")).when(F.col("_not_finite"), F.lit("not_finite"))
    return listed.select("ticker", "metric", "period_end", "fetched_at", reason.alias("reason"), "n_rows")
