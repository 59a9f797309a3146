"""Data-quality checks: reject lists, completeness and key audits.

Each check is a relational statement over whole tables (anti joins, grouped
flags), so skipping or purging a ticker never needs a driver-side loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.schemas import REQUIRED_METRICS, TOTAL_EXPENSES, TOTAL_REVENUE

NO_NEWS = "no_news"
NO_REPORTS = "no_reports"
NO_SENTIMENT = "no_sentiment"
NO_PROFILE = "no_profile"
INCOMPLETE = "incomplete"


def _without(universe: DataFrame, present: DataFrame) -> DataFrame:
    return universe.join(present.select("ticker"), "ticker", "left_anti").select("ticker", "universe_pos")


def tickers_without_news(universe: DataFrame, news: DataFrame) -> DataFrame:
    """Universe tickers with no news row in any fetch."""
    return _without(universe, news)


def tickers_without_reports(universe: DataFrame, lines: DataFrame) -> DataFrame:
    """Universe tickers with no statement row in any fetch."""
    return _without(universe, lines)


def tickers_without_sentiment(universe: DataFrame, sums: DataFrame) -> DataFrame:
    """Universe tickers with no usable landed score."""
    return _without(universe, sums)


def _with_reason(df: DataFrame, reason: str) -> DataFrame:
    return df.select("ticker", F.lit(reason).alias("reason"), "universe_pos")


def skipped_tickers(no_sentiment: DataFrame, no_reports: DataFrame) -> DataFrame:
    """The skip list: one row per (ticker, cause); a ticker with both causes appears twice."""
    return _with_reason(no_sentiment, NO_SENTIMENT).unionByName(_with_reason(no_reports, NO_REPORTS))


def eligible_tickers(universe: DataFrame, skipped: DataFrame) -> DataFrame:
    """Universe tickers with both usable sentiment and statements."""
    return _without(universe, skipped)


def incomplete_flags(landing: DataFrame) -> DataFrame:
    """Per landed ticker: whether its statements cannot load completely.

    Incomplete when a required metric is absent from every landed date, or
    revenue or total expenses is NULL in any row, or any row is duplicated.
    A NULL net income or EPS alone is acceptable.
    """
    rows = landing.select(
        "ticker",
        "metrics",
        "duplicated",
        F.col("metrics").getItem(TOTAL_REVENUE).alias("total_revenue"),
        F.col("metrics").getItem(TOTAL_EXPENSES).alias("total_expenses"),
    )
    has_metric = [F.bool_or(F.map_contains_key("metrics", m)).alias(f"_has{i}") for i, m in enumerate(REQUIRED_METRICS)]
    bad_row = F.col("total_revenue").isNull() | F.col("total_expenses").isNull() | F.col("duplicated")
    agg = rows.groupBy("ticker").agg(*has_metric, F.bool_or(bad_row).alias("_bad"))
    missing = reduce(lambda a, b: a | b, [~F.col(f"_has{i}") for i in range(len(REQUIRED_METRICS))])
    return agg.select("ticker", (missing | F.col("_bad")).alias("incomplete"))


def incomplete_tickers(eligible: DataFrame, landing: DataFrame) -> DataFrame:
    """Eligible tickers whose landed statements cannot load completely."""
    flagged = incomplete_flags(landing).where("incomplete").select("ticker")
    return eligible.join(flagged, "ticker", "left_semi").select("ticker", "universe_pos")


def exclusion_report(
    no_reports: DataFrame,
    no_sentiment: DataFrame,
    eligible: DataFrame,
    profiles: DataFrame,
    incomplete: DataFrame,
) -> DataFrame:
    """Every universe ticker left out of the star, one row per applicable reason."""
    no_profile = eligible.join(profiles.select("ticker"), "ticker", "left_anti")
    parts = [
        _with_reason(no_reports, NO_REPORTS),
        _with_reason(no_sentiment, NO_SENTIMENT),
        _with_reason(no_profile, NO_PROFILE),
        _with_reason(incomplete, INCOMPLETE),
    ]
    return reduce(DataFrame.unionByName, parts)


def excluded_tickers(exclusions: DataFrame) -> DataFrame:
    """The distinct tickers of the exclusion report."""
    return exclusions.select("ticker").distinct()


def profile_gaps(universe: DataFrame, profiles: DataFrame) -> DataFrame:
    """Universe tickers whose profile is missing or lacks a name or sector."""
    p = profiles.select("ticker", "long_name", "sector", F.lit(True).alias("_has"))
    joined = universe.join(p, "ticker", "left")
    missing_profile = F.col("_has").isNull()
    rows = joined.select(
        "ticker",
        "universe_pos",
        missing_profile.alias("missing_profile"),
        (missing_profile | F.col("long_name").isNull()).alias("missing_name"),
        (missing_profile | F.col("sector").isNull()).alias("missing_sector"),
    )
    return rows.where(F.col("missing_name") | F.col("missing_sector"))


def universe_orphans(
    universe: DataFrame, lines: DataFrame, news: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Tickers found in statements, news or profiles that are on no index page."""
    tagged = (
        lines.select("ticker", F.lit(1).alias("src"))
        .unionByName(news.select("ticker", F.lit(2).alias("src")))
        .unionByName(profiles.select("ticker", F.lit(3).alias("src")))
        .where(F.col("ticker").isNotNull())
    )
    flags = tagged.groupBy("ticker").agg(
        F.bool_or(F.col("src") == 1).alias("in_statements"),
        F.bool_or(F.col("src") == 2).alias("in_news"),
        F.bool_or(F.col("src") == 3).alias("in_profiles"),
    )
    return flags.join(universe.select("ticker"), "ticker", "left_anti")


PRIMARY_KEY_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("fact_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def _key_violations(table: DataFrame, name: str, keys: list[str]) -> DataFrame:
    counts = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = counts.where(any_null | (F.col("n_rows") > 1))
    cols = []
    for field in PRIMARY_KEY_AUDIT_SCHEMA.fields:
        if field.name == "table_name":
            cols.append(F.lit(name).alias("table_name"))
        elif field.name in keys or field.name == "n_rows":
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return bad.select(*cols)


def primary_key_audit(dim_ticker: DataFrame, dim_report: DataFrame, fact: DataFrame) -> DataFrame:
    """Keys of the three star tables that are NULL in part or occur in more than one row."""
    return (
        _key_violations(dim_ticker, "dim_ticker", ["ticker"])
        .unionByName(_key_violations(dim_report, "dim_report", ["ticker", "report_date"]))
        .unionByName(_key_violations(fact, "fact_analysis", ["fact_id"]))
    )


def foreign_key_audit(dim_ticker: DataFrame, dim_report: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows matching no company (fk_ticker) or no report (fk_report).

    A fact row with a NULL ticker or date violates both; identical fact rows
    are reported once with their count.
    """
    companies = dim_ticker.select("ticker").distinct().withColumn("_t", F.lit(True))
    reports = dim_report.select("ticker", "report_date").distinct().withColumn("_r", F.lit(True))
    keys = fact.select("fact_id", "ticker", "report_date")
    flagged = keys.join(companies, "ticker", "left").join(reports, ["ticker", "report_date"], "left")
    null_key = F.col("ticker").isNull() | F.col("report_date").isNull()
    fk_ticker = F.col("_t").isNull() | null_key
    fk_report = F.col("_r").isNull()
    violations = flagged.select(
        "fact_id",
        "ticker",
        "report_date",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(fk_ticker, F.lit("fk_ticker")),
                    F.when(fk_report, F.lit("fk_report")),
                )
            )
        ).alias("constraint_name"),
    )
    return violations.groupBy("constraint_name", "fact_id", "ticker", "report_date").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
