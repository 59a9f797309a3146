"""Builders for small hand-made input tables."""

from __future__ import annotations

import datetime as dt

from fundlake.schemas import NEWS_FEED, STATEMENT_LINES

UTC = dt.timezone.utc


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def news_rows(spark, rows: list[dict]):
    """News feed rows; unspecified columns are NULL (arrays empty)."""
    full = []
    for r in rows:
        row = {f.name: None for f in NEWS_FEED.fields}
        row.update({"authors": [], "topics": [], "ticker_sentiment": []})
        row.update(r)
        full.append(tuple(row[f.name] for f in NEWS_FEED.fields))
    return spark.createDataFrame(full, NEWS_FEED)


def statement_rows(spark, rows: list[tuple]):
    """Statement cells as (ticker, metric, period_end, value, fetched_at)."""
    return spark.createDataFrame(rows, STATEMENT_LINES)
