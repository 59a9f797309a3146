"""Share prices next to news, statements and company profiles.

Windows here run over one company's days: one row per company and day, however
many articles or price rows the day had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.scalars import utc_date
from fundlake.operators.prices import dealt_by_ticker
from fundlake.operators.statements import clean_cells
from fundlake.schemas import BASIC_EPS

#: Trading days by which returns are shifted against sentiment, both ways.
MAX_LAG = 5

BRIEF_ARTICLE_FIELDS = ["feed_pos", "title", "url", "source", "time_published", "overall_sentiment_score"]


def ticker_sentiment_vs_price(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per company and day with an article or a price, with the returns around it.

    ``day_return`` leads from the previous priced day to this one. ``next_return``
    leads from the latest priced day so far to the first one after, so news of a
    weekend stands next to the return from Friday to Monday.
    """
    news = daily.filter("pub_date is not null").withColumnRenamed("pub_date", "day")
    closes = prices.select("ticker", F.col("trade_date").alias("day"), "close")
    # Articles and prices without a ticker do not belong together.
    apart = F.when(F.col("ticker").isNull(), F.col("close").isNull())
    both = closes.unionByName(news, allowMissingColumns=True).withColumn("apart", apart)
    values = [F.max(name).alias(name) for name in ("close", "n_articles", "n_scored", "mean_score")]
    days = dealt_by_ticker(both).groupBy("ticker", "day", "apart").agg(*values)
    in_order = "over (partition by ticker order by day)"
    previous = F.expr(f"lag(close) ignore nulls {in_order}")
    following = F.expr(f"lead(close) ignore nulls {in_order}")
    return days.select(
        "ticker",
        "day",
        "close",
        F.coalesce("n_articles", F.lit(0)).alias("n_articles"),
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        "mean_score",
        (F.col("close") / previous - 1).alias("day_return"),
        (following / F.coalesce("close", previous) - 1).alias("next_return"),
    )


def sentiment_lead_lag(days: DataFrame, profiles: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Correlation of daily sentiment with returns some trading days earlier and later.

    ``days`` comes from ``ticker_sentiment_vs_price``. Lag 0 is the return of the
    latest priced day up to the articles' day, lag 1 the next one. Days before a
    company's first price or after its last have no pair. There is one row per
    sector and lag, and one per lag over all companies (scope ``all``).
    """
    priced = F.col("close").isNotNull()
    in_order = "ignore nulls over (partition by ticker order by day)"
    marked = days.withColumn("here", F.when(priced, F.struct("day_return")))
    before = [F.expr(f"lag(here, {n}) {in_order}") for n in range(1, max_lag + 2)]
    after = [F.expr(f"lead(here, {n}) {in_order}") for n in range(1, max_lag + 1)]
    marked = marked.select("ticker", "mean_score", "close", "next_return", "here", F.array(*before).alias("before"), F.array(*after).alias("after"))
    # On a day without a price, the latest priced day is the first one before it.
    up_to = F.when(priced, F.concat(F.array("here"), F.slice("before", 1, max_lag))).otherwise(F.col("before"))
    returns = F.concat(F.reverse(up_to), "after")["day_return"]
    anchored = marked.withColumn("returns", returns)
    scored = anchored.filter("mean_score is not null and (close is not null or next_return is not null)")
    pairs = (
        scored.join(profiles.select("ticker", "sector"), "ticker", "left")
        .select("sector", "mean_score", F.posexplode("returns").alias("place", "return"))
        .filter("return is not null")
        .withColumn("lag", F.col("place") - max_lag)
    )
    found = pairs.rollup("lag", "sector").agg(
        F.grouping("sector").alias("over_all"),
        F.count("*").alias("n_pairs"),
        F.covar_pop("mean_score", "return").alias("together"),
        (F.stddev_pop("mean_score") * F.stddev_pop("return")).alias("spread"),
        (F.min("mean_score") < F.max("mean_score")).alias("scores_vary"),
        (F.min("return") < F.max("return")).alias("returns_vary"),
    )
    return found.filter("lag is not null").select(
        F.when(F.col("over_all") == 1, "all").otherwise("sector").alias("sector_scope"),
        "sector",
        "lag",
        "n_pairs",
        F.when(F.expr("n_pairs >= 3 and scores_vary and returns_vary"), F.try_divide("together", "spread")).alias("pearson"),
    )


def agreed_value(metric: str) -> Column:
    """Aggregate over cleaned cells: the value of ``metric``, NULL if absent, unusable or in conflict."""
    named = F.col("metric") == metric
    value = F.when(named, F.col("value"))
    return F.when((F.count(value) == F.count_if(named)) & (F.min(value) == F.max(value)), F.min(value))


def trailing_earnings(lines: DataFrame) -> DataFrame:
    """Per statement fetch: its newest report date and the earnings per share of the year up to it.

    ``ttm_eps`` is NULL unless the year has exactly four report dates, each with
    one finite value of earnings per share.
    """
    dates = clean_cells(lines).groupBy("ticker", "fetched_at", "report_date").agg(agreed_value(BASIC_EPS).alias("eps"))
    # A fetch holds a handful of report dates.
    fetches = dates.groupBy("ticker", "fetched_at").agg(
        F.max("report_date").alias("report_date"),
        F.array_sort(F.collect_list(F.struct("report_date", "eps"))).alias("dates"),
    )
    year = F.filter("dates", lambda d: d["report_date"] > F.add_months("report_date", -12))
    total = F.aggregate("year", F.lit(0.0), lambda total, d: total + d["eps"])
    return fetches.withColumn("year", year).select(
        "ticker", "fetched_at", "report_date", F.when(F.size("year") == 4, F.round(total, 6)).alias("ttm_eps")
    )


def price_earnings_history(prices: DataFrame, lines: DataFrame) -> DataFrame:
    """Price-earnings ratio of every priced day, from the statement fetch known by the end of that day.

    Days before a company's first statement fetch keep their row, with NULLs.
    """
    known = trailing_earnings(lines).groupBy("ticker", utc_date(F.col("fetched_at")).alias("trade_date")).agg(
        F.max(F.struct("fetched_at", "report_date", "ttm_eps")).alias("fetch")
    )
    days = prices.select("ticker", "trade_date", "close").join(known, ["ticker", "trade_date"], "full")
    so_far = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    latest = days.withColumn("fetch", F.last("fetch", ignorenulls=True).over(so_far)).filter("close is not null")
    return latest.select(
        "ticker",
        "trade_date",
        "close",
        F.col("fetch.fetched_at").alias("statement_fetched_at"),
        "fetch.report_date",
        "fetch.ttm_eps",
        F.when(F.col("fetch.ttm_eps") > 0, F.col("close") / F.col("fetch.ttm_eps")).alias("price_earnings"),
    )


def company_brief(companies: DataFrame, reports: DataFrame, news_landing: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per star company: profile, sentiment with its articles, newest report, latest price."""
    newest = reports.groupBy("ticker").agg(
        F.max(F.struct("report_date", "total_revenue", "net_income", "gross_profit", "eps")).alias("report")
    )
    latest = prices.groupBy("ticker").agg(F.max(F.struct("trade_date", "close")).alias("price"))
    # The landing holds ten articles of a company at most.
    articles = (
        news_landing.join(companies.select("ticker"), "ticker", "left_semi")
        .groupBy("ticker")
        .agg(F.array_sort(F.collect_list(F.struct(*BRIEF_ARTICLE_FIELDS))).alias("articles"))
    )
    joined = companies.join(newest, "ticker", "left").join(latest, "ticker", "left").join(articles, "ticker", "left")
    return joined.select("ticker", "company_name", "sector", "average_sentiment", "report.*", "price.*", "articles")


def sector_month_articles(articles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Articles per month and sector, to be set against the sectors' companies.

    ``articles`` has one row per ticker and story, with ``pub_date``. Articles are
    counted per ticker first, so one row per ticker and month meets the profiles.
    """
    month = F.trunc("pub_date", "month").alias("month")
    per_ticker = articles.filter("pub_date is not null").groupBy("ticker", month).agg(F.count("*").alias("n"))
    sectors = per_ticker.join(profiles.select("ticker", "sector"), "ticker", "left")
    return sectors.groupBy("month", "sector").agg(F.sum("n").alias("n_articles"))


def sector_coverage(monthly: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each sector's monthly share of the articles against its share of the companies.

    ``monthly`` comes from ``sector_month_articles``. The result has a row for every
    month and every sector, so months and sectors are paired as they are: a few
    dozen rows each, whatever the number of articles.
    """
    companies = profiles.groupBy("sector").agg(F.count("*").alias("n"))
    sectors = companies.union(monthly.select("sector", F.lit(0).alias("n"))).groupBy("sector").agg(F.sum("n").alias("companies"))
    grid = monthly.select(F.col("month").alias("of_month")).distinct().crossJoin(
        sectors.withColumnRenamed("sector", "of_sector")
    )
    same = (F.col("month") == F.col("of_month")) & F.col("sector").eqNullSafe(F.col("of_sector"))
    counted = grid.join(monthly, same, "left").select(
        F.col("of_month").alias("month"),
        F.col("of_sector").alias("sector"),
        F.coalesce("n_articles", F.lit(0)).alias("n_articles"),
        "companies",
    )
    whole = Window.partitionBy("month")
    shares = counted.select(
        "month",
        "sector",
        "n_articles",
        (F.col("n_articles") / F.sum("n_articles").over(whole)).alias("news_share"),
        (F.col("companies") / F.sum("companies").over(whole)).alias("company_share"),
    )
    coverage = F.when(F.col("company_share") > 0, F.col("news_share") / F.col("company_share"))
    return shares.withColumn("coverage", coverage)
