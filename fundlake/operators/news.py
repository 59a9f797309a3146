"""News: landing the feed, sentiment figures and news analytics.

The landing keeps, for each ticker, its latest fetch capped at the first ten
articles -- the articles the sentiment figure is computed from. Analytics over
"all fetches" read the raw feed instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.scalars import (
    decimal_text_to_double,
    decimal_text_to_float,
    published_date,
    published_timestamp,
)
from fundlake.schemas import FEED_CAP, NEWS_LANDING_COLUMNS

# The sentiment figure divides the score sum by this constant, whatever the
# number of usable scores.
SENTIMENT_DIVISOR = 10.0


def latest_fetches(news: DataFrame) -> DataFrame:
    """Each ticker's latest fetch: greatest fetched_at, ties broken by the greater fetch_id."""
    latest = news.groupBy("ticker").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("l"))
    return latest.select("ticker", F.col("l.fetched_at").alias("fetched_at"), F.col("l.fetch_id").alias("fetch_id"))


def news_landing_rows(news: DataFrame, cap: int = FEED_CAP) -> DataFrame:
    """The news landing: each ticker's latest fetch, first ``cap`` articles, repeats once.

    Every column passes through unchanged; scores stay text. The cap is applied
    by feed position before anything else, so article 11 never replaces a
    dropped one.
    """
    head = news.where((F.col("feed_pos") >= 0) & (F.col("feed_pos") < cap))
    latest = latest_fetches(news).select("ticker", "fetch_id")
    kept = head.join(latest, ["ticker", "fetch_id"], "left_semi")
    return kept.dropDuplicates(["ticker", "feed_pos"]).select(*NEWS_LANDING_COLUMNS)


def sentiment_scores(landing: DataFrame) -> DataFrame:
    """Usable 32-bit article scores of landed articles: (ticker, feed_pos, score float)."""
    scored = landing.select(
        "ticker", "feed_pos", decimal_text_to_float(F.col("overall_sentiment_score")).alias("score")
    )
    return scored.where(F.col("score").isNotNull())


def sentiment_sum_by_ticker(scores: DataFrame) -> DataFrame:
    """Per ticker: number of usable scores and their sum, summed in double precision."""
    return scores.groupBy("ticker").agg(
        F.count("score").alias("n_scores"),
        F.sum(F.col("score").cast("double")).alias("sentiment_sum"),
    )


def average_sentiment(sums: DataFrame, divisor: float | None = SENTIMENT_DIVISOR) -> DataFrame:
    """The sentiment figure: score sum divided by ten (``divisor=None`` gives the true mean)."""
    denominator = F.col("n_scores") if divisor is None else F.lit(float(divisor))
    return sums.select("ticker", (F.col("sentiment_sum") / denominator).alias("average_sentiment"))


def mean_sentiment(sums: DataFrame) -> DataFrame:
    """True mean of each ticker's usable scores."""
    return sums.select(
        "ticker", "n_scores", (F.col("sentiment_sum") / F.col("n_scores")).alias("mean_sentiment")
    )


def sentiment_label_mix(landing: DataFrame) -> DataFrame:
    """Share of each sentiment label among a ticker's landed articles (NULL is its own label)."""
    counts = landing.groupBy("ticker", F.col("overall_sentiment_label").alias("label")).agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    # A ticker has at most ten landed rows, so this window is bounded.
    total = F.sum("n_articles").over(Window.partitionBy("ticker"))
    return counts.select("ticker", "label", "n_articles", (F.col("n_articles") / total).alias("share"))


def topic_sentiment(landing: DataFrame) -> DataFrame:
    """Article count and mean usable score per topic of landed articles."""
    rows = landing.select(
        F.explode(F.array_distinct(F.col("topics.topic"))).alias("topic"),
        decimal_text_to_double(F.col("overall_sentiment_score")).alias("score"),
    )
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
    )


def ticker_mention_sentiment(landing: DataFrame) -> DataFrame:
    """Relevance-weighted sentiment of every ticker mentioned inside landed articles."""
    mentions = landing.select(F.explode("ticker_sentiment").alias("m")).select(
        F.col("m.ticker").alias("mentioned_ticker"),
        decimal_text_to_double(F.col("m.relevance_score")).alias("relevance"),
        decimal_text_to_double(F.col("m.ticker_sentiment_score")).alias("score"),
    )
    kept = mentions.where(F.col("relevance").isNotNull() & F.col("score").isNotNull())
    agg = kept.groupBy("mentioned_ticker").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.sum(F.col("relevance") * F.col("score")).alias("_weighted"),
        F.sum("relevance").alias("_relevance"),
    )
    return agg.select(
        "mentioned_ticker",
        "n_mentions",
        F.when(F.col("_relevance") != 0, F.col("_weighted") / F.col("_relevance")).alias("weighted_score"),
    )


def source_coverage(news: DataFrame) -> DataFrame:
    """Per publisher host: distinct stories and tickers, first and last publish time."""
    published = published_timestamp(F.col("time_published"))
    return news.groupBy("source_domain").agg(
        F.count_distinct("url").alias("n_articles"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.min(published).alias("first_published"),
        F.max(published).alias("last_published"),
    )


def author_coverage(news: DataFrame) -> DataFrame:
    """Per author: distinct stories and publishers among the articles listing them."""
    rows = news.select(F.explode("authors").alias("author"), "url", "source_domain")
    return rows.groupBy("author").agg(
        F.count_distinct("url").alias("n_articles"),
        F.count_distinct("source_domain").alias("n_sources"),
    )


def syndicated_stories(news: DataFrame) -> DataFrame:
    """Stories (urls) found in the feeds of two or more tickers."""
    agg = news.groupBy("url").agg(
        F.count_distinct("ticker").alias("n_tickers"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.where(F.col("n_tickers") >= 2)


def news_duplicate_rows(news: DataFrame) -> DataFrame:
    """Feed positions landed more than once, with their copy count."""
    agg = news.groupBy("fetch_id", "feed_pos").agg(
        F.first("ticker", ignorenulls=True).alias("ticker"), F.count(F.lit(1)).alias("n_copies")
    )
    return agg.where(F.col("n_copies") > 1).select("fetch_id", "feed_pos", "ticker", "n_copies")


def news_freshness(universe: DataFrame, news: DataFrame, stale_days: int = 30) -> DataFrame:
    """Freshness of each universe ticker's news: last fetch, its newest article, staleness."""
    per_fetch = news.groupBy("ticker", "fetched_at", "fetch_id").agg(
        F.max(published_timestamp(F.col("time_published"))).alias("newest")
    )
    per_ticker = per_fetch.groupBy("ticker").agg(
        F.max(F.struct("fetched_at", "fetch_id", "newest")).alias("l")
    ).select(
        "ticker",
        F.col("l.fetched_at").alias("last_fetched_at"),
        F.col("l.newest").alias("last_published"),
    )
    joined = universe.join(per_ticker, "ticker", "left")
    # Whole 24-hour days between instants, independent of the session time zone.
    too_old = F.unix_micros("last_fetched_at") - F.unix_micros("last_published") > F.lit(stale_days * 86_400_000_000)
    stale = F.col("last_fetched_at").isNull() | F.coalesce(too_old, F.lit(False))
    return joined.select("ticker", "universe_pos", "last_fetched_at", "last_published", stale.alias("stale"))


def distinct_articles(news: DataFrame) -> DataFrame:
    """One row per (ticker, url) over all fetches: the newest occurrence.

    The occurrence with the greatest fetched_at, then greatest fetch_id, then
    smallest feed_pos wins. Built with a partial aggregate, so a ticker with a
    very large feed is combined map-side rather than in one task.
    """
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), (-F.col("feed_pos")).alias("neg_pos"))
    picked = news.groupBy("ticker", "url").agg(
        F.max_by(
            F.struct("time_published", "overall_sentiment_score"), order
        ).alias("a")
    )
    return picked.select(
        "ticker",
        "url",
        published_date(F.col("a.time_published")).alias("pub_date"),
        decimal_text_to_double(F.col("a.overall_sentiment_score")).alias("score"),
    )


def daily_ticker_sentiment(news: DataFrame) -> DataFrame:
    """Per ticker and publish date: distinct articles, scored articles and mean score."""
    return distinct_articles(news).groupBy("ticker", "pub_date").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
    )


def sector_daily_sentiment(news: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per sector and publish date: tickers with an article, scored articles and mean score.

    Articles are folded per (ticker, day) first, so only one row per ticker and
    day is joined to the ticker's profile.
    """
    per_day = distinct_articles(news).groupBy("ticker", "pub_date").agg(
        F.count("score").alias("n_scored"), F.sum("score").alias("score_sum")
    )
    rows = per_day.join(profiles.select("ticker", "sector"), "ticker", "left")
    agg = rows.groupBy("sector", "pub_date").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.sum("n_scored").alias("n_scored"),
        F.sum("score_sum").alias("_sum"),
    )
    return agg.select(
        "sector",
        "pub_date",
        "n_tickers",
        "n_scored",
        F.when(F.col("n_scored") > 0, F.col("_sum") / F.col("n_scored")).alias("mean_score"),
    )
