"""The star schema: company and report dimensions and the fact table.

A ticker is in all three tables or in none: skipped, profile-less and
incomplete tickers are removed by anti joins before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators import news as news_ops
from fundlake.operators import quality
from fundlake.operators.ordering import number_rows
from fundlake.operators.statements import report_metrics
from fundlake.schemas import DIM_REPORT, DIM_TICKER, STAR_JOIN_COLUMNS

# Tickers per numbering block of the fact table; bounds the rows any one task
# numbers, while the running offset runs over one row per block.
FACT_BLOCK_TICKERS = 1024


def company_enrich(eligible: DataFrame, profiles: DataFrame) -> DataFrame:
    """Eligible tickers with a profile: name (``N/A`` when NULL) and sector."""
    p = profiles.select("ticker", "long_name", "sector")
    return eligible.join(p, "ticker").select(
        "ticker",
        F.coalesce(F.col("long_name"), F.lit("N/A")).alias("company_name"),
        "sector",
    )


def sentiment_lookup(universe: DataFrame, averages: DataFrame) -> DataFrame:
    """Every universe ticker's sentiment figure, 0.0 when it has none."""
    return universe.join(averages, "ticker", "left").select(
        "ticker", F.coalesce(F.col("average_sentiment"), F.lit(0.0)).alias("average_sentiment")
    )


def dim_ticker(enriched: DataFrame, incomplete: DataFrame, averages: DataFrame) -> DataFrame:
    """Company dimension: enriched tickers that are complete, with their sentiment figure."""
    kept = enriched.join(incomplete.select("ticker"), "ticker", "left_anti")
    return kept.join(averages, "ticker").select("ticker", "company_name", "sector", "average_sentiment")


def dim_report(reports: DataFrame, companies: DataFrame) -> DataFrame:
    """Report dimension: report rows of the companies in the company dimension."""
    return reports.join(companies.select("ticker"), "ticker", "left_semi")


def fact_analysis(reports: DataFrame, universe: DataFrame) -> DataFrame:
    """Fact table: fact_id 1..n in load order (universe order, then newest report first)."""
    keyed = reports.select("ticker", "report_date").join(universe, "ticker")
    numbered = number_rows(
        keyed,
        F.floor(F.col("universe_pos") / F.lit(FACT_BLOCK_TICKERS)),
        [F.col("universe_pos"), F.desc("report_date")],
        "fact_id",
        start=1,
    )
    return numbered.select("fact_id", "ticker", "report_date")


def star_join(fact: DataFrame, reports: DataFrame, companies: DataFrame) -> DataFrame:
    """The fact table with both dimensions: one wide row per report."""
    return (
        fact.join(reports, ["ticker", "report_date"])
        .join(companies, "ticker")
        .select(*STAR_JOIN_COLUMNS)
    )


#: What the star reads of the landed news; article text stays where it is.
STAR_NEWS_COLUMNS = ["ticker", "feed_pos", "overall_sentiment_score"]


@dataclass
class StarInputs:
    """The inputs the star is built from; ``news_landing`` needs the ``STAR_NEWS_COLUMNS`` only."""

    universe: DataFrame
    statement_landing: DataFrame
    news_landing: DataFrame
    profiles: DataFrame
    statement_lines: DataFrame


@dataclass
class Star:
    """The star tables and every intermediate frame the checks and views use."""

    universe: DataFrame
    sums: DataFrame
    averages: DataFrame
    no_news: DataFrame
    no_reports: DataFrame
    no_sentiment: DataFrame
    skipped: DataFrame
    eligible: DataFrame
    incomplete: DataFrame
    enriched: DataFrame
    reports: DataFrame
    dim_ticker: DataFrame
    dim_report: DataFrame
    fact_analysis: DataFrame
    exclusions: DataFrame

    def served(self) -> DataFrame:
        return star_join(self.fact_analysis, self.dim_report, self.dim_ticker)


def build_star(inputs: StarInputs) -> Star:
    """Wire the whole star as one lazy graph; nothing is computed until written or read."""
    universe = inputs.universe
    sums = news_ops.sentiment_sum_by_ticker(news_ops.sentiment_scores(inputs.news_landing))
    averages = news_ops.average_sentiment(sums)
    no_news = quality.tickers_without_news(universe, inputs.news_landing)
    no_reports = quality.tickers_without_reports(universe, inputs.statement_lines)
    no_sentiment = quality.tickers_without_sentiment(universe, sums)
    skipped = quality.skipped_tickers(no_sentiment, no_reports)
    eligible = quality.eligible_tickers(universe, skipped)
    incomplete = quality.incomplete_tickers(eligible, inputs.statement_landing)
    enriched = company_enrich(eligible, inputs.profiles)
    reports = report_metrics(inputs.statement_landing)
    companies = dim_ticker(enriched, incomplete, averages)
    report_dim = dim_report(reports, companies)
    fact = fact_analysis(report_dim, universe)
    exclusions = quality.exclusion_report(no_reports, no_sentiment, eligible, inputs.profiles, incomplete)
    return Star(
        universe=universe,
        sums=sums,
        averages=averages,
        no_news=no_news,
        no_reports=no_reports,
        no_sentiment=no_sentiment,
        skipped=skipped,
        eligible=eligible,
        incomplete=incomplete,
        enriched=enriched,
        reports=reports,
        dim_ticker=companies,
        dim_report=report_dim,
        fact_analysis=fact,
        exclusions=exclusions,
    )


def star_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows that a newer star inserts, updates and deletes in the two dimensions of an older one.

    A row has the newer values, or the older ones for a delete; columns that its table lacks are NULL.
    """
    changes = []
    for name, schema, keys in (("dim_ticker", DIM_TICKER, ["ticker"]), ("dim_report", DIM_REPORT, ["ticker", "report_date"])):
        row = F.struct(*schema.names)
        old, new = before[name].select(*keys, row.alias("old")), after[name].select(*keys, row.alias("new"))
        change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
        changes.append(
            old.join(new, keys, "full")
            .where(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.lit(name).alias("table_name"), change.alias("change"), F.coalesce("new", "old").alias("row"))
            .select("table_name", "change", "row.*")
        )
    columns = ["table_name", "ticker", "report_date", "change", *DIM_TICKER.names[1:], *DIM_REPORT.names[2:]]
    return changes[0].unionByName(changes[1], allowMissingColumns=True).select(*columns)
