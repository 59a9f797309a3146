"""Plan-level properties of the batch queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlake.operators import news as nw
from fundlake.operators import statements as st
from fundlake.plans import queries
from fundlake.sources import tables

BATCH_QUERIES = [
    "report_metrics",
    "latest_report",
    "financials_describe",
    "restatement_changes",
    "statement_cell_quarantine",
    "sentiment_sum_by_ticker",
    "daily_ticker_sentiment",
    "sector_daily_sentiment",
    "source_coverage",
    "co_mention_pairs",
    "approx_distinct_stories_by_sector",
    "sentiment_quantiles_by_sector",
    "payload_articles",
    "news_freshness",
    "universe_orphans",
]


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_plans_stay_in_the_jvm(spark, tiny, name):
    plan = _plan_text(getattr(queries, name)(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_landings_do_not_depend_on_input_order_or_partitioning(spark, small):
    lines = tables.statement_lines(spark, small)
    news = tables.news_feed(spark, small)
    shuffled_lines = lines.orderBy(F.rand(11)).repartition(13)
    shuffled_news = news.orderBy(F.rand(5)).repartition(3)

    def landing(df):
        return sorted((r.ticker, r.report_date, tuple(sorted(r.metrics.items())), r.duplicated) for r in df.collect())

    assert landing(st.statement_landing_rows(lines)) == landing(st.statement_landing_rows(shuffled_lines))

    def sums(df):
        out = nw.sentiment_sum_by_ticker(nw.sentiment_scores(nw.news_landing_rows(df)))
        return sorted(tuple(r) for r in out.collect())

    assert sums(news) == sums(shuffled_news)


def test_scans_read_only_the_columns_they_need(spark, tiny):
    plan = _plan_text(queries.sentiment_sum_by_ticker(spark, tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("summary" not in line and "authors" not in line for line in scan)
