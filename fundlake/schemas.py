"""Schemas of the raw inputs and of the frames the lake produces."""

from __future__ import annotations

from pyspark.sql import types as T

# The four statement metrics the report dimension is built from, by exact name.
TOTAL_REVENUE = "Total Revenue"
TOTAL_EXPENSES = "Total Expenses"
NET_INCOME = "Net Income"
BASIC_EPS = "Basic EPS"
REQUIRED_METRICS = [TOTAL_REVENUE, TOTAL_EXPENSES, NET_INCOME, BASIC_EPS]

# Articles kept per ticker feed when news is landed.
FEED_CAP = 10

TOPIC = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("relevance_score", T.StringType())]
)
TICKER_SENTIMENT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("relevance_score", T.StringType()),
        T.StructField("ticker_sentiment_score", T.StringType()),
        T.StructField("ticker_sentiment_label", T.StringType()),
    ]
)

# Article fields shared by the parsed news feed and raw payload articles, in order.
ARTICLE_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("time_published", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("summary", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("category_within_source", T.StringType()),
    T.StructField("source_domain", T.StringType()),
    T.StructField("topics", T.ArrayType(TOPIC)),
    T.StructField("overall_sentiment_score", T.StringType()),
    T.StructField("overall_sentiment_label", T.StringType()),
    T.StructField("ticker_sentiment", T.ArrayType(TICKER_SENTIMENT)),
]

NEWS_FEED = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("feed_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        *ARTICLE_FIELDS,
    ]
)

STATEMENT_LINES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Column order of a landed news row (the news landing zone).
NEWS_LANDING_COLUMNS = [
    "ticker",
    "feed_pos",
    "fetch_id",
    "fetched_at",
    "title",
    "url",
    "time_published",
    "authors",
    "summary",
    "source",
    "category_within_source",
    "source_domain",
    "topics",
    "overall_sentiment_score",
    "overall_sentiment_label",
    "ticker_sentiment",
]

NEWS_LANDING = T.StructType([NEWS_FEED[c] for c in NEWS_LANDING_COLUMNS])

# A landed statement row: one per ticker and report date, every metric in a map.
STATEMENT_LANDING = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("duplicated", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
STATEMENT_LANDING_COLUMNS = ["ticker", "report_date", "metrics", "duplicated"]

# What the lake keeps of delivered index pages and company profiles.
HELD_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)
HELD_PROFILES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("long_name", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]
)

UNIVERSE = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("universe_pos", T.LongType())]
)

REJECTS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("universe_pos", T.LongType()),
    ]
)

DIM_TICKER = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("average_sentiment", T.DoubleType()),
    ]
)

DIM_REPORT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("net_income", T.DoubleType()),
        T.StructField("total_expenses", T.DoubleType()),
        T.StructField("gross_profit", T.DoubleType()),
        T.StructField("eps", T.DoubleType()),
    ]
)

FACT_ANALYSIS = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("report_date", T.DateType()),
    ]
)

STAR_JOIN_COLUMNS = [
    "fact_id",
    "ticker",
    "report_date",
    "company_name",
    "sector",
    "average_sentiment",
    "total_revenue",
    "net_income",
    "total_expenses",
    "gross_profit",
    "eps",
]
