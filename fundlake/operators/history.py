"""Versioned (type-2) history of each ticker's sentiment figure across news fetches.

Every fetch yields a figure (usable 32-bit scores of its first ten articles,
summed and divided by ten). A new version starts at a ticker's first figured
fetch and whenever the figure differs from the version in force. The history
is kept together with the scores of every fetch, so a merge can place a late,
out-of-order fetch correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.scalars import decimal_text_to_float
from fundlake.operators.news import SENTIMENT_DIVISOR
from fundlake.schemas import FEED_CAP
from fundlake.sources import storage
from fundlake.sources.buckets import BucketedTable

FETCH_SCORES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("feed_pos", T.IntegerType()),
        T.StructField("score", T.FloatType()),
    ]
)
HISTORY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("average_sentiment", T.DoubleType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def fetch_scores(news: DataFrame) -> DataFrame:
    """The usable scores among the first ten articles of every fetch, one row per feed position."""
    head = news.where((F.col("feed_pos") >= 0) & (F.col("feed_pos") < FEED_CAP)).dropDuplicates(
        ["fetch_id", "feed_pos"]
    )
    score = decimal_text_to_float(F.col("overall_sentiment_score")).alias("score")
    return head.select("ticker", "fetch_id", "fetched_at", F.col("feed_pos").cast("int").alias("feed_pos"), score).where(
        F.col("score").isNotNull()
    )


def fetch_figures(scores: DataFrame) -> DataFrame:
    """One figure per fetch from its ``fetch_scores``."""
    return scores.groupBy("ticker", "fetch_id", "fetched_at").agg(
        (F.sum(F.col("score").cast("double")) / F.lit(SENTIMENT_DIVISOR)).alias("average_sentiment")
    )


def history_from_figures(figures: DataFrame) -> DataFrame:
    """Versions of each ticker's figure, in fetch order (fetched_at, then fetch_id)."""
    w = Window.partitionBy("ticker").orderBy("fetched_at", "fetch_id")
    starts = figures.withColumn("_prev", F.lag("average_sentiment").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("average_sentiment"))
    )
    wv = Window.partitionBy("ticker").orderBy("fetched_at", "fetch_id")
    versions = starts.select(
        "ticker",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        "average_sentiment",
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


class SentimentHistory:
    """A history table under ``root``, kept in buckets by ticker together with the scores it rests on.

    A merge rewrites the buckets of the tickers it brings and leaves the others as they
    are. If it stops between the two tables, repeating it completes the history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._scores = BucketedTable(spark, f"{root.rstrip('/')}/scores", FETCH_SCORES)
        self._history = BucketedTable(spark, f"{root.rstrip('/')}/history", HISTORY)

    def history(self) -> DataFrame:
        return self._history.read()

    def merge(self, news: DataFrame) -> None:
        """Merge the articles in ``news``, closing the versions that newer fetches supersede.

        A fetch can arrive in several deliveries, also late: its figure covers all its
        articles so far. Articles already merged are ignored.
        """
        incoming = storage.materialize(fetch_scores(news).select(*FETCH_SCORES.names), "incoming-scores")
        buckets = self._scores.buckets_of(incoming)
        if not buckets:
            return
        article = ["fetch_id", "feed_pos"]
        known = self._scores.read(buckets)
        new = incoming.join(known.select(*article), article, "left_anti").select(*FETCH_SCORES.names)
        self._scores.replace(buckets, known.unionByName(new))
        self._history.replace(buckets, history_from_figures(fetch_figures(self._scores.read(buckets))))
