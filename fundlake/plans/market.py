"""Named queries that set share prices next to news, statements and profiles.

Like the queries of the lake, each is a function of (spark, data_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import market, returns
from fundlake.operators.news import daily_ticker_sentiment, distinct_articles, news_landing_rows
from fundlake.operators.prices import share_price_landing
from fundlake.plans.queries import star_tables
from fundlake.sources import tables
from fundlake.sources.storage import materialize


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_price_landing(tables.read_table(spark, data_dir, tables.SHARE_PRICES))


def ticker_sentiment_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's daily sentiment next to its share price and the returns around the day."""
    daily = daily_ticker_sentiment(tables.news_feed(spark, data_dir))
    return market.ticker_sentiment_vs_price(daily, _prices(spark, data_dir))


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector, whether sentiment leads or follows prices: correlations at several lags."""
    days = ticker_sentiment_vs_price(spark, data_dir)
    return market.sentiment_lead_lag(days, tables.company_profiles(spark, data_dir))


def price_earnings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price-earnings ratios from the earnings already fetched by each day."""
    return market.price_earnings_history(_prices(spark, data_dir), tables.statement_lines(spark, data_dir))


def company_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page per star company: profile, sentiment and its articles, newest report, latest price."""
    star = star_tables(spark, data_dir)
    news = news_landing_rows(tables.news_feed(spark, data_dir))
    return market.company_brief(star["dim_ticker"], star["dim_report"], news, _prices(spark, data_dir))


def sector_news_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's monthly share of all fetched articles next to its share of companies."""
    profiles = tables.company_profiles(spark, data_dir)
    articles = distinct_articles(tables.news_feed(spark, data_dir))
    monthly = materialize(market.sector_month_articles(articles, profiles), "sector-months")
    return market.sector_coverage(monthly, profiles)


def company_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, market beta and worst fall of every company with share prices."""
    return returns.company_risk_report(_prices(spark, data_dir))


def price_move_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large share price moves with the articles published around them."""
    return returns.price_move_news(_prices(spark, data_dir), tables.news_feed(spark, data_dir))


def monthly_company_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's news, earnings and valuation as known at month end, next to the following month's return."""
    return returns.monthly_company_panel(
        _prices(spark, data_dir), tables.statement_lines(spark, data_dir), tables.news_feed(spark, data_dir)
    )


def sentiment_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of five portfolios by each month's sentiment, earned in the month after."""
    return returns.sentiment_portfolio_backtest(monthly_company_panel(spark, data_dir))
