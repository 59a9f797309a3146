"""Risk and news behind share price returns, and monthly panels to test signals on.

Windows here run over one company's days or months, or over one month's companies:
one row each, however many articles or price rows there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.scalars import decimal_text_to_double, published_date, published_timestamp, utc_date
from fundlake.operators.market import agreed_value, price_earnings_history
from fundlake.operators.statements import clean_cells
from fundlake.schemas import NET_INCOME, TOTAL_REVENUE

#: Smallest rise or fall of a day, as a share of the price, that counts as large.
MIN_MOVE = 0.05
#: Days of news that a month's sentiment covers.
NEWS_DAYS = 30
PORTFOLIOS = 5


def day_returns(prices: DataFrame) -> DataFrame:
    """Closes with the ticker's ``previous_date`` and the ``day_return`` since then (NULL on its first day)."""
    days = Window.partitionBy("ticker").orderBy("trade_date")
    return prices.select(
        "ticker",
        "trade_date",
        "close",
        F.lag("trade_date").over(days).alias("previous_date"),
        (F.col("close") / F.lag("close").over(days) - 1).alias("day_return"),
    )


def company_risk_report(prices: DataFrame) -> DataFrame:
    """Per company: volatility of its daily returns, how far it follows the market, and its worst fall.

    The market's return of a day is the plain mean over all companies. Falls are compared to
    12 decimals, so the unit of the prices does not decide between equal ones.
    """
    returns = day_returns(prices)
    market = returns.groupBy("trade_date").agg(F.avg("day_return").alias("market_return"))
    so_far = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    days = returns.withColumn("fall", 1 - F.col("close") / F.max("close").over(so_far)).join(market, "trade_date")
    # On days without a return of its own, the market's does not count for a company.
    own_market = F.when(F.col("day_return").isNotNull(), F.col("market_return"))
    fall = F.round("fall", 12)
    found = days.groupBy("ticker").agg(
        F.count("day_return").alias("n_returns"),
        F.stddev_samp("day_return").alias("volatility"),
        F.covar_pop("day_return", own_market).alias("together"),
        F.var_pop(own_market).alias("market_variance"),
        (F.round(F.min(own_market), 12) < F.round(F.max(own_market), 12)).alias("market_varies"),
        F.max("fall").alias("max_drawdown"),
        F.max_by("trade_date", F.struct(fall, -F.unix_date("trade_date"))).alias("trough_date"),
    )
    return found.select(
        "ticker",
        "n_returns",
        F.when(F.col("n_returns") > 1, F.col("volatility")).alias("volatility"),
        F.when(F.col("market_varies"), F.col("together") / F.col("market_variance")).alias("beta"),
        "max_drawdown",
        F.when(F.col("max_drawdown") > 0, F.col("trough_date")).alias("trough_date"),
    )


def _newest_occurrence(*columns: str) -> Column:
    """Values of the row fetched last, by time, fetch and then the first place in the feed."""
    return F.max_by(F.struct(*columns), F.struct("fetched_at", "fetch_id", -F.col("feed_pos")))


def articles_by_company(news: DataFrame) -> DataFrame:
    """One row per article and company that it is about, in whose feed it was or which it mentions."""
    stories = news.where("url is not null")
    newest = stories.groupBy("url").agg(_newest_occurrence("title", "time_published", "overall_sentiment_score").alias("a"))
    mentioned = F.coalesce(F.col("ticker_sentiment.ticker"), F.array().cast("array<string>"))
    about = stories.select("url", F.explode(F.array_union(F.array("ticker"), mentioned)).alias("ticker")).distinct()
    return about.join(newest, "url").select(
        "ticker",
        "url",
        "a.title",
        published_timestamp(F.col("a.time_published")).alias("published_at"),
        published_date(F.col("a.time_published")).alias("pub_date"),
        decimal_text_to_double(F.col("a.overall_sentiment_score")).alias("score"),
    )


def price_move_news(prices: DataFrame, news: DataFrame, min_move: float = MIN_MOVE) -> DataFrame:
    """Large price moves with the articles published from the trading day before to the move's own.

    A move without any article keeps one row.
    """
    moves = day_returns(prices).where(F.round(F.abs("day_return"), 9) >= min_move).drop("close")
    # One row per day of a move, so companies with much news join by day and not by range.
    days = moves.select("ticker", "trade_date", F.explode(F.sequence("previous_date", "trade_date")).alias("pub_date"))
    articles = articles_by_company(news).where("published_at is not null")
    found = days.join(articles, ["ticker", "pub_date"]).drop("pub_date")
    return moves.join(found, ["ticker", "trade_date"], "left").select(
        "ticker", "trade_date", "day_return", "url", "title", "published_at", "score"
    )


def month_ends(prices: DataFrame) -> DataFrame:
    """Each company's last close of a month, with the returns from the month before and to the next one."""
    last = F.max(F.struct(F.col("trade_date").alias("as_of"), "close")).alias("last")
    ends = prices.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(last).select("ticker", "month", "last.*")
    months = Window.partitionBy("ticker").orderBy("month")

    def close_of(shift: int) -> Column:
        adjacent = F.lead("month", shift).over(months) == F.add_months("month", shift)
        return F.when(adjacent, F.lead("close", shift).over(months))

    return ends.select(
        "*",
        (F.col("close") / close_of(-1) - 1).alias("last_return"),
        (close_of(1) / F.col("close") - 1).alias("next_return"),
    )


def month_news(news: DataFrame, ends: DataFrame) -> DataFrame:
    """Articles and mean score of the 30 days up to each ``as_of``, from what was fetched by then.

    An article fetched again counts as it was last seen by that day.
    """
    seen = news.groupBy("ticker", "url", utc_date(F.col("fetched_at")).alias("known_from")).agg(
        _newest_occurrence("time_published", "overall_sentiment_score").alias("a")
    )
    fetches = Window.partitionBy("ticker", "url").orderBy("known_from")
    articles = seen.select(
        "ticker",
        "known_from",
        F.lead("known_from").over(fetches).alias("known_until"),
        published_date(F.col("a.time_published")).alias("pub_date"),
        decimal_text_to_double(F.col("a.overall_sentiment_score")).alias("score"),
    ).where("pub_date is not null")
    last_day = F.date_add("pub_date", NEWS_DAYS - 1)
    # An article can count at the end of its own month and of the next.
    months = F.sequence(F.trunc("pub_date", "month"), F.trunc(last_day, "month"), F.expr("interval 1 month"))
    counted = (
        articles.select("*", last_day.alias("last_day"), F.explode(months).alias("month"))
        .join(ends.select("ticker", "month", "as_of"), ["ticker", "month"])
        .where("as_of between greatest(pub_date, known_from) and last_day and (known_until is null or as_of < known_until)")
    )
    return counted.groupBy("ticker", "month").agg(F.count("*").alias("n_articles"), F.avg("score").alias("mean_score"))


def monthly_company_panel(prices: DataFrame, lines: DataFrame, news: DataFrame) -> DataFrame:
    """One row per company and month: news, earnings and valuation known at its end, and the return after.

    News and statements fetched later change nothing.
    """
    ends = month_ends(prices)
    closes = ends.select("ticker", F.col("as_of").alias("trade_date"), "close")
    valued = price_earnings_history(closes, lines).withColumnsRenamed(
        {"trade_date": "as_of", "statement_fetched_at": "fetched_at"}
    )
    margins = clean_cells(lines).groupBy("ticker", "fetched_at", "report_date").agg(
        agreed_value(NET_INCOME).alias("income"), agreed_value(TOTAL_REVENUE).alias("revenue")
    )
    earnings = valued.drop("close").join(margins, ["ticker", "fetched_at", "report_date"], "left")
    return (
        ends.join(month_news(news, ends), ["ticker", "month"], "left")
        .join(earnings, ["ticker", "as_of"], "left")
        .select(
            "ticker",
            "month",
            "as_of",
            "close",
            "last_return",
            F.coalesce("n_articles", F.lit(0)).alias("n_articles"),
            "mean_score",
            "report_date",
            F.when(F.col("revenue") != 0, F.col("income") / F.col("revenue")).alias("net_margin"),
            "price_earnings",
            "next_return",
        )
    )


def sentiment_portfolio_backtest(panel: DataFrame, portfolios: int = PORTFOLIOS) -> DataFrame:
    """What portfolios by a month's sentiment earned in the month after; the last one holds the best news.

    Companies with equal scores share a portfolio, so one can be empty. ``value`` is what 1
    invested at the start has become.
    """
    month = Window.partitionBy("month")
    lower = F.rank().over(month.orderBy(F.round("mean_score", 12))) - 1
    placed = panel.where("mean_score is not null and next_return is not null").select(
        "month",
        "next_return",
        (1 + F.floor(lower * portfolios / F.count("*").over(month))).cast("int").alias("portfolio"),
        F.avg("next_return").over(month).alias("of_all"),
    )
    earned = placed.groupBy("month", "portfolio").agg(
        F.count("*").alias("n_companies"), F.avg("next_return").alias("portfolio_return"), F.first("of_all").alias("of_all")
    )
    so_far = Window.partitionBy("portfolio").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return earned.select(
        "month",
        "portfolio",
        "n_companies",
        "portfolio_return",
        (F.col("portfolio_return") - F.col("of_all")).alias("excess_return"),
        F.product(1 + F.col("portfolio_return")).over(so_far).alias("value"),
    )
