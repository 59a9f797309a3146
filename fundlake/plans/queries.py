"""Named queries over a data directory of raw tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Most analytic
queries are lazy plans straight over the raw tables. Queries over the star write
its small tables once, while they are being built, and the landing and publishing
jobs write to a new folder under the session's checkpoint folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import graph, learning, news as news_ops, payloads as payload_ops
from fundlake.operators import prices, quality, sketches, statements as stmt_ops
from fundlake.operators import star as star_ops
from fundlake.operators.reconciliation import load_reconciliation as reconcile
from fundlake.operators.star import STAR_NEWS_COLUMNS, StarInputs, build_star, company_enrich as enrich_op
from fundlake.operators.star import sentiment_lookup as lookup_op
from fundlake.operators.universe import universe_from_pages
from fundlake.plans import lake
from fundlake.schemas import STATEMENT_LANDING_COLUMNS
from fundlake.sources import storage, tables
from fundlake.sources.export import export_manifest

#: When the second of two deliveries starts, unless a query is told otherwise.
REFRESH_CUTOFF = "2024-10-01T00:00:00Z"


# ---------------------------------------------------------------- shared inputs


def _universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe_from_pages(tables.index_pages(spark, data_dir))


def _news_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_ops.news_landing_rows(tables.news_feed(spark, data_dir))


def _statement_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return stmt_ops.statement_landing_rows(tables.statement_lines(spark, data_dir))


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return stmt_ops.report_metrics(_statement_landing(spark, data_dir))


def _sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_ops.sentiment_sum_by_ticker(news_ops.sentiment_scores(_news_landing(spark, data_dir)))


def _materialized(df: DataFrame, name: str) -> DataFrame:
    """Compute a frame once; the star reads the universe and both landings many times over."""
    return storage.materialize(df, name)


class _BuiltStar:
    """The star over one data directory, with its tables computed once.

    The universe and both landings are written once; the three star tables
    are written on first use and read back, so every view over them plans
    against small, already-computed tables instead of the whole build chain.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inputs = StarInputs(
            universe=_materialized(_universe(spark, data_dir), "universe"),
            statement_landing=_materialized(_statement_landing(spark, data_dir), "statement-landing"),
            news_landing=_materialized(_news_landing(spark, data_dir).select(*STAR_NEWS_COLUMNS), "news-scores"),
            profiles=tables.company_profiles(spark, data_dir),
            statement_lines=tables.statement_lines(spark, data_dir),
        )
        self.lazy = build_star(self.inputs)

    def __getattr__(self, name: str):
        return getattr(self.lazy, name)

    @cached_property
    def dim_ticker(self) -> DataFrame:
        return _materialized(self.lazy.dim_ticker, "dim-ticker")

    @cached_property
    def dim_report(self) -> DataFrame:
        return _materialized(star_ops.dim_report(self.lazy.reports, self.dim_ticker), "dim-report")

    @cached_property
    def fact_analysis(self) -> DataFrame:
        return _materialized(star_ops.fact_analysis(self.dim_report, self.inputs.universe), "fact-analysis")

    def served(self) -> DataFrame:
        return star_ops.star_join(self.fact_analysis, self.dim_report, self.dim_ticker)


def _star(spark: SparkSession, data_dir: str) -> _BuiltStar:
    return _BuiltStar(spark, data_dir)


def _served(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).served()


# ---------------------------------------------------------------- landing jobs


def universe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ordered universe from index pages, persist it, return it as read back."""
    paths = lake.LakePaths(storage.new_work_dir(spark, "universe"))
    return lake.land_universe(spark, tables.index_pages(spark, data_dir), paths)


def statement_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every ticker's latest statement fetch (recording no_reports rejects); return the landing."""
    paths = lake.LakePaths(storage.new_work_dir(spark, "statements"))
    universe = lake.land_universe(spark, tables.index_pages(spark, data_dir), paths)
    lake.land_statements(spark, tables.statement_lines(spark, data_dir), paths, universe)
    return lake.read_statement_landing(spark, paths).select(*STATEMENT_LANDING_COLUMNS)


def news_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every ticker's latest news fetch, first ten articles (recording no_news rejects)."""
    paths = lake.LakePaths(storage.new_work_dir(spark, "news"))
    universe = lake.land_universe(spark, tables.index_pages(spark, data_dir), paths)
    lake.land_news(spark, tables.news_feed(spark, data_dir), paths, universe)
    return lake.read_news_landing(spark, paths)


def news_payload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the news feed, then land parsed raw payloads over it ticker by ticker."""
    paths = lake.LakePaths(storage.new_work_dir(spark, "payloads"))
    lake.land_news(spark, tables.news_feed(spark, data_dir), paths)
    lake.land_payloads(spark, tables.news_payloads(spark, data_dir), paths)
    return lake.read_news_landing(spark, paths)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land everything, build and audit the star, publish it, and serve the published snapshot."""
    paths = lake.build_lake(spark, data_dir, storage.new_work_dir(spark, "star"))
    return lake.served_view(lake.read_published_star(spark, paths))


def star_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, land raw payloads over the news landing, publish the rebuilt star."""
    paths = lake.refresh_lake(spark, data_dir, storage.new_work_dir(spark, "refresh"), land=("payloads",), payloads_win=True)
    return lake.served_view(lake.read_published_star(spark, paths))


def _deliveries(spark: SparkSession, data_dir: str, cutoff: str) -> Iterator[lake.LakePaths]:
    """A lake after each of two deliveries: what was fetched before ``cutoff``, and the rest.

    The first delivery founds the lake; the second refreshes what the lake holds.
    """
    paths = lake.LakePaths(storage.new_work_dir(spark, "deliveries"))
    everything = lake.read_delivery(spark, data_dir)
    early = F.col("fetched_at") < F.lit(cutoff).cast("timestamp")
    for run, part in ((1, early), (2, ~early)):
        delivery = lake.Delivery(**{name: getattr(everything, name).where(part) for name in lake.RAW_TABLES})
        lake.receive(spark, delivery, paths, f"delivery-{run}")
        yield paths


def lake_refresh(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """The star after each of two deliveries: what was fetched before ``cutoff``, and the rest."""
    stars = [
        lake.served_view(lake.read_published_star(spark, paths)).select(F.lit(run).alias("run"), "*")
        for run, paths in enumerate(_deliveries(spark, data_dir, cutoff), start=1)
    ]
    return stars[0].unionByName(stars[1])


def star_change_feed(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """What a refresh with the rows fetched since ``cutoff`` inserts, updates and deletes in the star."""
    *_, paths = _deliveries(spark, data_dir, cutoff)
    return lake.change_feed(spark, paths)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fetched rows a star build loads, and what becomes of the rest."""
    star = _star(spark, data_dir)
    return reconcile(
        star.inputs.universe,
        _materialized(quality.excluded_tickers(star.exclusions), "excluded"),
        tables.statement_lines(spark, data_dir),
        tables.news_feed(spark, data_dir),
        tables.company_profiles(spark, data_dir),
    )


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the star; return the export plan for a SQL warehouse (tables, keys, rows)."""
    paths = lake.build_lake(spark, data_dir, storage.new_work_dir(spark, "export"))
    return export_manifest(lake.read_published_star(spark, paths))


# ---------------------------------------------------------------- payloads


def payload_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article of every usable raw payload, uncapped."""
    rows = payload_ops.payload_articles(tables.news_payloads(spark, data_dir))
    return rows.select(
        "fetch_id", "ticker", "fetched_at", "feed_pos", "title", "url", "time_published", "overall_sentiment_score"
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payloads that yield no articles, with the reason."""
    return payload_ops.payload_quarantine(tables.news_payloads(spark, data_dir))


# ---------------------------------------------------------------- sentiment


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable 32-bit scores of the landed articles (latest fetch, first ten), one row per article."""
    return news_ops.sentiment_scores(_news_landing(spark, data_dir))


def sentiment_sum_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: number and sum of usable landed scores."""
    return _sums(spark, data_dir)


def average_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's sentiment figure: the sum of its usable landed scores divided by ten."""
    return news_ops.average_sentiment(_sums(spark, data_dir))


def mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's true mean of usable landed scores."""
    return news_ops.mean_sentiment(_sums(spark, data_dir))


def sentiment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every universe ticker's sentiment figure, 0.0 when it has none."""
    return lookup_op(_universe(spark, data_dir), news_ops.average_sentiment(_sums(spark, data_dir)))


def sentiment_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sentiment label among each ticker's landed articles."""
    return news_ops.sentiment_label_mix(_news_landing(spark, data_dir))


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article count and mean usable score per news topic of the landed articles."""
    return news_ops.topic_sentiment(_news_landing(spark, data_dir))


def ticker_mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance-weighted sentiment of every ticker mentioned inside landed articles."""
    return news_ops.ticker_mention_sentiment(_news_landing(spark, data_dir))


def daily_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and publish day: distinct articles over all fetches, scored ones and their mean."""
    return news_ops.daily_ticker_sentiment(tables.news_feed(spark, data_dir))


def sector_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and publish day: tickers with an article, scored articles and mean score."""
    return news_ops.sector_daily_sentiment(
        tables.news_feed(spark, data_dir), tables.company_profiles(spark, data_dir)
    )


# ---------------------------------------------------------------- news analytics


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher host: distinct stories and tickers, first and last publish time."""
    return news_ops.source_coverage(tables.news_feed(spark, data_dir))


def author_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: distinct stories and publishers."""
    return news_ops.author_coverage(tables.news_feed(spark, data_dir))


def syndicated_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories found in the feeds of two or more tickers."""
    return news_ops.syndicated_stories(tables.news_feed(spark, data_dir))


def news_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed positions delivered more than once, for de-duplication."""
    return news_ops.news_duplicate_rows(tables.news_feed(spark, data_dir))


def news_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fresh each universe ticker's news is, with a staleness flag."""
    return news_ops.news_freshness(_universe(spark, data_dir), tables.news_feed(spark, data_dir))


def approx_distinct_stories_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stories and publishers per sector, from mergeable sketches."""
    return sketches.approx_distinct_stories_by_sector(
        tables.news_feed(spark, data_dir), tables.company_profiles(spark, data_dir)
    )


def sentiment_quantiles_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and median of article scores per sector, from mergeable sketches."""
    return sketches.sentiment_quantiles_by_sector(
        tables.news_feed(spark, data_dir), tables.company_profiles(spark, data_dir)
    )


def heavy_hitter_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers holding at least one percent of all ticker mentions."""
    return sketches.heavy_hitter_mentions(tables.news_feed(spark, data_dir))


def co_mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tickers mentioned together in landed articles, with the number of such articles."""
    return graph.co_mention_pairs(_news_landing(spark, data_dir))


def co_mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of the co-mention graph, labelled by their smallest ticker."""
    return graph.co_mention_components(co_mention_pairs(spark, data_dir))


def co_mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of every ticker in the co-mention graph."""
    return graph.co_mention_pagerank(co_mention_pairs(spark, data_dir))


def sentiment_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sentiment labels of held-out articles from a model trained on earlier ones."""
    return learning.sentiment_label_classifier(tables.news_feed(spark, data_dir))


# ---------------------------------------------------------------- statements


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed report row projected onto the five money columns of the report dimension."""
    return _reports(spark, data_dir)


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's newest landed report with its revenue and net income."""
    return stmt_ops.latest_report(_reports(spark, data_dir))


def financials_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of every landed metric per ticker."""
    return stmt_ops.financials_describe(_statement_landing(spark, data_dir))


def quarter_over_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue growth and net income change against each ticker's previous report."""
    return stmt_ops.quarter_over_quarter_growth(_reports(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and net income growth against the same month a year earlier."""
    return stmt_ops.year_over_year_growth(_reports(spark, data_dir))


def trailing_twelve_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing four-quarter revenue and net income totals."""
    return stmt_ops.trailing_twelve_month_totals(_reports(spark, data_dir))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement cells whose value changed between a ticker's last two fetches."""
    return stmt_ops.restatement_changes(tables.statement_lines(spark, data_dir))


def statement_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statement cells unusable as delivered: NULL, not finite or conflicting."""
    return stmt_ops.statement_cell_quarantine(tables.statement_lines(spark, data_dir))


def earnings_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each held-out report is followed by higher net income."""
    return learning.earnings_direction_model(_reports(spark, data_dir), tables.news_feed(spark, data_dir))


# ---------------------------------------------------------------- reject lists


def tickers_without_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe tickers with no news in any fetch."""
    return quality.tickers_without_news(_universe(spark, data_dir), tables.news_feed(spark, data_dir))


def tickers_without_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe tickers with no statements in any fetch."""
    return quality.tickers_without_reports(_universe(spark, data_dir), tables.statement_lines(spark, data_dir))


def _no_sentiment(spark: SparkSession, data_dir: str, universe: DataFrame) -> DataFrame:
    return quality.tickers_without_sentiment(universe, _sums(spark, data_dir))


def _skipped(spark: SparkSession, data_dir: str, universe: DataFrame) -> DataFrame:
    no_reports = quality.tickers_without_reports(universe, tables.statement_lines(spark, data_dir))
    return quality.skipped_tickers(_no_sentiment(spark, data_dir, universe), no_reports)


def _eligible(spark: SparkSession, data_dir: str, universe: DataFrame) -> DataFrame:
    return quality.eligible_tickers(universe, _skipped(spark, data_dir, universe))


def tickers_without_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe tickers with no usable landed score."""
    return _no_sentiment(spark, data_dir, _universe(spark, data_dir))


def skipped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skip list: universe tickers without sentiment or reports, one row per cause."""
    return _skipped(spark, data_dir, _universe(spark, data_dir))


def eligible_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe tickers with both usable sentiment and statements."""
    return _eligible(spark, data_dir, _universe(spark, data_dir))


def incomplete_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible tickers whose landed statements cannot load completely."""
    universe = _materialized(_universe(spark, data_dir), "universe")
    return quality.incomplete_tickers(_eligible(spark, data_dir, universe), _statement_landing(spark, data_dir))


def exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every universe ticker left out of the star, with each reason that applies."""
    return _star(spark, data_dir).exclusions


def excluded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct tickers left out of the star."""
    return quality.excluded_tickers(_star(spark, data_dir).exclusions)


def profile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe tickers whose profile is missing or lacks a name or sector."""
    return quality.profile_gaps(_universe(spark, data_dir), tables.company_profiles(spark, data_dir))


def universe_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers found in statements, news or profiles that are on no index page."""
    return quality.universe_orphans(
        _universe(spark, data_dir),
        tables.statement_lines(spark, data_dir),
        tables.news_feed(spark, data_dir),
        tables.company_profiles(spark, data_dir),
    )


# ---------------------------------------------------------------- star tables and views


def company_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible tickers with a profile, with company name and sector."""
    eligible = _eligible(spark, data_dir, _universe(spark, data_dir))
    return enrich_op(eligible, tables.company_profiles(spark, data_dir))


def dim_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension of the star."""
    return _star(spark, data_dir).dim_ticker


def dim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report dimension of the star."""
    return _star(spark, data_dir).dim_report


def fact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of the star, numbered in load order."""
    return _star(spark, data_dir).fact_analysis


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three star tables built from the raw tables, keyed by table name."""
    star = _star(spark, data_dir)
    return {"dim_ticker": star.dim_ticker, "dim_report": star.dim_report, "fact_analysis": star.fact_analysis}


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table joined to both dimensions, one wide row per report."""
    return _served(spark, data_dir)


def share_price_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily share prices; unusable rows are written to a quarantine beside them."""
    fetched = tables.read_table(spark, data_dir, tables.SHARE_PRICES)
    _materialized(prices.price_quarantine(fetched), "price-quarantine")
    return _materialized(prices.share_price_landing(fetched), "share-prices")
