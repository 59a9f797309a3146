"""Daily share prices: one trusted close per company and trading day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def price_fault() -> Column:
    """Why a price row is unusable: missing, not_finite or not_positive; NULL when it is fine."""
    infinite = F.isnan("close") | (F.abs("close") == float("inf"))
    return (
        F.when(F.col("close").isNull(), "missing").when(infinite, "not_finite").when(F.col("close") <= 0, "not_positive")
    )


def price_quarantine(prices: DataFrame) -> DataFrame:
    """Unusable price rows as they came, with the ``reason``."""
    return prices.withColumn("reason", price_fault()).filter("reason is not null")


def dealt_by_ticker(rows: DataFrame) -> DataFrame:
    """``rows`` in as many parts as the session shuffles into, each ticker in one of them.

    The parts are never merged: price rows take little room in a shuffle, but many times
    that in the memory of a task that sorts them.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ticker")


def share_price_landing(prices: DataFrame) -> DataFrame:
    """The usable row fetched last for each ticker and trading day.

    Rows fetched at the same time are told apart by the greater close, then
    volume. Days without a usable row have none. Rows are dealt out before they are
    sorted by day, as one input file may hold very many.
    """
    newest = F.max(F.struct("fetched_at", "close", "volume")).alias("newest")
    return (
        dealt_by_ticker(prices.filter(price_fault().isNull()))
        .groupBy("ticker", "trade_date")
        .agg(newest)
        .select("ticker", "trade_date", "newest.close", "newest.volume", "newest.fetched_at")
    )
