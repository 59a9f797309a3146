"""Access to the raw input tables of the lake.

Each raw table is one Parquet dataset named ``<name>.parquet`` inside a data
directory. Readers return lazy DataFrames; Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INDEX_PAGES = "index_pages"
COMPANY_PROFILES = "company_profiles"
STATEMENT_LINES = "statement_lines"
NEWS_FEED = "news_feed"
NEWS_PAYLOADS = "news_payloads"
SHARE_PRICES = "share_prices"

RAW_TABLES = [INDEX_PAGES, COMPANY_PROFILES, STATEMENT_LINES, NEWS_FEED, NEWS_PAYLOADS, SHARE_PRICES]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INDEX_PAGES)


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPANY_PROFILES)


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATEMENT_LINES)


def news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NEWS_FEED)


def news_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NEWS_PAYLOADS)
