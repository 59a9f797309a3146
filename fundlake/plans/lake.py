"""Landing jobs and the published star snapshot.

Layout under a lake root::

    held/pages/, held/profiles/       index pages and profiles as delivered, one folder a delivery
    universe/                         ordered ticker universe
    landing/statements/               latest statement fetch per ticker, in buckets of tickers
    landing/news/                     latest news (first ten articles) per ticker, likewise
    rejects/<source>/                 tickers a landing could not serve, with reason
    quarantine/payloads/              raw responses that yield no articles
    star/snapshots/<id>/<table>/      one complete star per snapshot id
    star/_published/<seq>-<id>        commit markers; the greatest one is current

A delivery brings any of the raw tables. It adds to what the lake holds: a page, a
profile and a ticker's landings each come from their newest fetch so far, whatever
delivery that was in, so a repeated delivery changes nothing.

A snapshot becomes visible only when its marker is created, after all of its
tables are written and audited, so readers never see a mix of two snapshots.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.operators import news as news_ops
from fundlake.operators import payloads as payload_ops
from fundlake.operators import quality
from fundlake.operators.star import STAR_NEWS_COLUMNS, Star, StarInputs, build_star, fact_analysis
from fundlake.operators.star import dim_report as dim_report_op
from fundlake.operators.star import star_changes
from fundlake.operators.statements import statement_landing_rows
from fundlake.operators.universe import universe_from_pages
from fundlake.schemas import (
    DIM_REPORT,
    DIM_TICKER,
    FACT_ANALYSIS,
    HELD_PAGES,
    HELD_PROFILES,
    NEWS_LANDING,
    NEWS_LANDING_COLUMNS,
    REJECTS,
    STAR_JOIN_COLUMNS,
    STATEMENT_LANDING,
    STATEMENT_LANDING_COLUMNS,
    UNIVERSE,
)
from fundlake.sources import legacy, storage, tables
from fundlake.sources.buckets import BucketedTable

STAR_TABLES = {"dim_ticker": DIM_TICKER, "dim_report": DIM_REPORT, "fact_analysis": FACT_ANALYSIS}


class AuditFailed(RuntimeError):
    """A star snapshot failed its key audits and was not published."""


@dataclass(frozen=True)
class LakePaths:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def held(self, table: str) -> str:
        return self._p("held", table)

    @property
    def universe(self) -> str:
        return self._p("universe")

    @property
    def statements(self) -> str:
        return self._p("landing", "statements")

    @property
    def news(self) -> str:
        return self._p("landing", "news")

    def rejects(self, source: str) -> str:
        return self._p("rejects", source)

    @property
    def payload_quarantine(self) -> str:
        return self._p("quarantine", "payloads")

    def snapshot(self, snapshot_id: str) -> str:
        return self._p("star", "snapshots", snapshot_id)

    @property
    def published(self) -> str:
        return self._p("star", "_published")

    def step_marker(self, run_id: str, step: str) -> str:
        return self._p("_steps", run_id, step)


# ---------------------------------------------------------------- pages and profiles


def _hold(rows: DataFrame, schema: T.StructType, folder: str, run: str) -> None:
    """Keep the rows of one delivery; the same run writes its folder again."""
    storage.write_table(rows.select(*schema.names), f"{folder}/delivery={run}")


def _held(spark: SparkSession, schema: T.StructType, folder: str) -> DataFrame:
    if not storage.path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def held_pages(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Every index page delivered so far in its newest fetch."""
    pages = _held(spark, HELD_PAGES, paths.held("pages"))
    newest = pages.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"))
    return pages.join(newest, ["page_id", "fetched_at"], "left_semi")


def held_profiles(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """One row per ticker ever looked up: its newest profile."""
    profiles = _held(spark, HELD_PROFILES, paths.held("profiles"))
    newest = F.max(F.struct("fetched_at", "long_name", "sector")).alias("newest")
    return profiles.groupBy("ticker").agg(newest).select("ticker", "newest.*")


# ---------------------------------------------------------------- universe


def land_universe(spark: SparkSession, pages: DataFrame, paths: LakePaths) -> DataFrame:
    """Extract the universe from index pages, write it, and return it as read back."""
    storage.write_table(universe_from_pages(pages).select("ticker", "universe_pos"), paths.universe)
    return read_universe(spark, paths)


def read_universe(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return spark.read.schema(UNIVERSE).parquet(paths.universe)


# ---------------------------------------------------------------- landings


def land_statements(
    spark: SparkSession, lines: DataFrame, paths: LakePaths, universe: DataFrame | None = None
) -> None:
    """Land each ticker's latest statement fetch, replacing only the tickers in ``lines``.

    With a universe, universe tickers without any statement are recorded as
    rejects with reason no_reports.
    """
    actions = [lambda: BucketedTable(spark, paths.statements, STATEMENT_LANDING).replace_tickers(statement_landing_rows(lines))]
    if universe is not None:
        rejects = quality.tickers_without_reports(universe, lines).select(
            "ticker", F.lit(quality.NO_REPORTS).alias("reason"), "universe_pos"
        )
        actions.append(lambda: storage.write_table(rejects, paths.rejects("statements")))
    run_concurrently(actions)


def read_statement_landing(spark: SparkSession, paths: LakePaths, with_fetch_time: bool = False) -> DataFrame:
    cols = STATEMENT_LANDING_COLUMNS + (["fetched_at"] if with_fetch_time else [])
    return BucketedTable(spark, paths.statements, STATEMENT_LANDING).read().select(*cols)


def land_news(
    spark: SparkSession, news: DataFrame, paths: LakePaths, universe: DataFrame | None = None
) -> None:
    """Land each ticker's latest news fetch (first ten articles), replacing only those tickers.

    With a universe, universe tickers without any news are recorded as rejects
    with reason no_news.
    """
    actions = [lambda: BucketedTable(spark, paths.news, NEWS_LANDING).replace_tickers(news_ops.news_landing_rows(news))]
    if universe is not None:
        rejects = quality.tickers_without_news(universe, news).select(
            "ticker", F.lit(quality.NO_NEWS).alias("reason"), "universe_pos"
        )
        actions.append(lambda: storage.write_table(rejects, paths.rejects("news")))
    run_concurrently(actions)


def land_payloads(spark: SparkSession, payloads: DataFrame, paths: LakePaths) -> None:
    """Parse raw responses and land them over the news landing, ticker by ticker.

    Only tickers with a usable response are overwritten; unusable responses go
    to the quarantine with their reason.
    """
    run_concurrently(
        [
            lambda: storage.write_table(payload_ops.payload_quarantine(payloads), paths.payload_quarantine),
            lambda: BucketedTable(spark, paths.news, NEWS_LANDING).replace_tickers(payload_ops.payload_landing_rows(payloads)),
        ]
    )


def take_over_ticker_folders(spark: SparkSession, landing: str, schema: T.StructType) -> None:
    """Bring a landing kept as ``ticker=<value>`` folders into buckets, once; the folders stay."""
    table = BucketedTable(spark, landing, schema)
    if table.state["slots"] or not any(name.startswith("ticker=") for name in storage.list_children(spark, landing)):
        return
    table.replace_tickers(spark.read.schema(schema).option("basePath", landing).parquet(f"{landing}/ticker=*"))


def read_news_landing(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return BucketedTable(spark, paths.news, NEWS_LANDING).read()


def read_rejects(spark: SparkSession, paths: LakePaths, source: str) -> DataFrame:
    return spark.read.schema(REJECTS).parquet(paths.rejects(source))


# ---------------------------------------------------------------- star snapshots


def published_snapshot(spark: SparkSession, paths: LakePaths) -> str | None:
    """Id of the current (most recently published) snapshot, if any."""
    markers = sorted(storage.list_children(spark, paths.published))
    if not markers:
        return None
    return markers[-1].split("-", 1)[1]


def read_snapshot(spark: SparkSession, paths: LakePaths, snapshot_id: str) -> dict[str, DataFrame]:
    base = paths.snapshot(snapshot_id)
    return {name: spark.read.schema(schema).parquet(f"{base}/{name}") for name, schema in STAR_TABLES.items()}


def read_published_star(spark: SparkSession, paths: LakePaths) -> dict[str, DataFrame]:
    """The three tables of the current snapshot."""
    snapshot_id = published_snapshot(spark, paths)
    if snapshot_id is None:
        raise FileNotFoundError(f"no published star under {paths.root}")
    return read_snapshot(spark, paths, snapshot_id)


def served_view(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows joined to both dimensions, as served to dashboards."""
    return (
        star["fact_analysis"]
        .join(star["dim_report"], ["ticker", "report_date"])
        .join(star["dim_ticker"], "ticker")
        .select(*STAR_JOIN_COLUMNS)
    )


def change_feed(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """What the current snapshot changed in the one published before it, for a warehouse to follow.

    Written once, next to the current star.
    """
    before, current = [m.split("-", 1)[1] for m in sorted(storage.list_children(spark, paths.published))[-2:]]
    folder = f"{paths.snapshot(current)}/changes"
    changes = star_changes(read_snapshot(spark, paths, before), read_snapshot(spark, paths, current))
    if not storage.path_exists(spark, f"{folder}/_SUCCESS"):
        storage.write_table(changes, folder)
    return spark.read.schema(changes.schema).parquet(folder)


def _publish(spark: SparkSession, paths: LakePaths, snapshot_id: str) -> None:
    if published_snapshot(spark, paths) == snapshot_id:
        return
    sequence = len(storage.list_children(spark, paths.published)) + 1
    storage.write_marker(spark, f"{paths.published}/{sequence:012d}-{snapshot_id}", snapshot_id)


def _is_published(spark: SparkSession, paths: LakePaths, snapshot_id: str) -> bool:
    return any(m.split("-", 1)[1] == snapshot_id for m in storage.list_children(spark, paths.published))


def create_star_tables(spark: SparkSession, paths: LakePaths) -> None:
    """Create the three star tables, empty and typed, unless a snapshot already exists."""
    if published_snapshot(spark, paths) is not None:
        return
    base = paths.snapshot("empty")
    for name, schema in STAR_TABLES.items():
        storage.write_table(spark.createDataFrame([], schema), f"{base}/{name}")
    _publish(spark, paths, "empty")


def audit_star(star: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    return (
        quality.primary_key_audit(star["dim_ticker"], star["dim_report"], star["fact_analysis"]),
        quality.foreign_key_audit(star["dim_ticker"], star["dim_report"], star["fact_analysis"]),
    )


def write_and_publish_star(spark: SparkSession, star: Star, paths: LakePaths, snapshot_id: str) -> None:
    """Write one snapshot (three tables and the exclusion report), audit it, then publish it.

    Each table is built from the tables already written (reports from the
    written companies, facts from the written reports), so the build chain is
    computed once. What both the companies and the exclusions rest on, one row a
    ticker, is cached until both are written. Re-running with the same id after it was
    published changes nothing; a run stopped before publishing is redone from the
    start of the snapshot.
    """
    if _is_published(spark, paths, snapshot_id):
        return
    create_star_tables(spark, paths)
    base = paths.snapshot(snapshot_id)

    def reports_facts() -> None:
        companies = read_snapshot_table(spark, base, "dim_ticker")
        storage.write_table(dim_report_op(star.reports, companies), f"{base}/dim_report")
        reports = read_snapshot_table(spark, base, "dim_report")
        storage.write_table(fact_analysis(reports, star.universe), f"{base}/fact_analysis")

    def exclusions() -> None:
        storage.write_table(star.exclusions, f"{base}/exclusions")

    # In the order in which each rests on the ones before it.
    shared = [star.sums, star.no_reports, star.no_sentiment, star.eligible, star.incomplete]
    try:
        for df in shared:
            df.cache()
        storage.write_table(star.dim_ticker, f"{base}/dim_ticker")
        run_concurrently([reports_facts, exclusions])
    finally:
        for df in reversed(shared):
            df.unpersist()
    pk, fk = audit_star(read_snapshot(spark, paths, snapshot_id))
    clean = run_concurrently([pk.isEmpty, fk.isEmpty])
    if not all(clean):
        raise AuditFailed(f"snapshot {snapshot_id} has key violations; not published")
    if read_snapshot_table(spark, base, "dim_ticker").isEmpty():
        if not read_published_star(spark, paths)["dim_ticker"].isEmpty():
            raise AuditFailed(f"snapshot {snapshot_id} has no companies but the published one has; not published")
    _publish(spark, paths, snapshot_id)


def run_concurrently(actions):
    """Run independent Spark actions as concurrent jobs; return their results in order.

    Jobs submitted from separate threads share the cluster, which keeps it busy
    while one job waits on file commits.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]


def read_snapshot_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(STAR_TABLES[name]).parquet(f"{base}/{name}")


def read_exclusions(spark: SparkSession, paths: LakePaths, snapshot_id: str | None = None) -> DataFrame:
    sid = snapshot_id or published_snapshot(spark, paths)
    return spark.read.schema(REJECTS).parquet(f"{paths.snapshot(sid)}/exclusions")


def star_from_landings(spark: SparkSession, paths: LakePaths) -> Star:
    """The star over what the lake holds."""
    statements = read_statement_landing(spark, paths)
    return build_star(
        StarInputs(
            universe=read_universe(spark, paths),
            statement_landing=statements,
            news_landing=read_news_landing(spark, paths),
            profiles=held_profiles(spark, paths),
            statement_lines=statements,
        )
    )


def publish_from_landings(spark: SparkSession, paths: LakePaths, snapshot_id: str) -> None:
    """Build, audit and publish a snapshot from what the lake holds.

    The landings are read several times while the snapshot is built; they are
    cached for that span (recomputed from storage if an executor is lost) and
    released afterwards.
    """
    scores = read_news_landing(spark, paths).select(*STAR_NEWS_COLUMNS)
    held = [read_universe(spark, paths), read_statement_landing(spark, paths), held_profiles(spark, paths)]
    universe, statements, profiles = [df.cache() for df in held]
    star = build_star(StarInputs(universe, statements, scores, profiles, statement_lines=statements))
    try:
        write_and_publish_star(spark, star, paths, snapshot_id)
    finally:
        for df in held:
            df.unpersist()


def publish_from_ticker_folders(
    spark: SparkSession, pages: DataFrame, profiles: DataFrame, reports_root: str, news_root: str, paths: LakePaths, snapshot_id: str
) -> None:
    """Build, audit and publish a snapshot from landings kept as one bare folder per ticker.

    Only universe tickers with both folders can enter the star.
    """
    universe, statements, scores = run_concurrently(
        [
            lambda: land_universe(spark, pages, paths),
            lambda: storage.materialize(legacy.read_wide_statements(spark, reports_root), "folder-statements"),
            lambda: storage.materialize(legacy.read_bare_news(spark, news_root).select(*STAR_NEWS_COLUMNS), "folder-scores"),
        ]
    )
    star = build_star(StarInputs(universe, statements, scores, profiles, statement_lines=statements))
    write_and_publish_star(spark, star, paths, snapshot_id)


def _step(spark: SparkSession, paths: LakePaths, run_id: str, name: str, action) -> None:
    """Run one pipeline step unless a previous run already completed it."""
    marker = paths.step_marker(run_id, name)
    if storage.path_exists(spark, marker):
        return
    action()
    storage.write_marker(spark, marker, name)


@dataclass(frozen=True)
class Delivery:
    """Newly fetched raw tables; None for a table that did not come."""

    pages: DataFrame | None = None
    profiles: DataFrame | None = None
    statements: DataFrame | None = None
    news: DataFrame | None = None
    payloads: DataFrame | None = None


#: Raw tables of a delivery, and the file each one comes in.
RAW_TABLES = {
    "pages": tables.INDEX_PAGES,
    "profiles": tables.COMPANY_PROFILES,
    "statements": tables.STATEMENT_LINES,
    "news": tables.NEWS_FEED,
    "payloads": tables.NEWS_PAYLOADS,
}


def read_delivery(spark: SparkSession, data_dir: str, land: tuple[str, ...] = tuple(RAW_TABLES)) -> Delivery:
    """The tables named in ``land``, as far as ``data_dir`` has them."""
    if unknown := set(land) - set(RAW_TABLES):
        raise ValueError(f"no raw tables {sorted(unknown)}; choose from {list(RAW_TABLES)}")
    found = [name for name in land if storage.path_exists(spark, tables.table_path(data_dir, RAW_TABLES[name]))]
    return Delivery(**{name: tables.read_table(spark, data_dir, RAW_TABLES[name]) for name in found})


def _unless_older(rows: DataFrame, landing: BucketedTable, fetch: list[F.Column], landed_fetch: list[F.Column]) -> DataFrame:
    """Landing rows less those of tickers whose landed fetch is newer.

    ``fetch`` and ``landed_fetch`` order the fetches; of equal ones the landed one stays.
    """
    if landing.empty:
        return rows
    newest = landing.read().groupBy("ticker").agg(F.max(F.struct(*landed_fetch)).alias("landed"))
    later = F.col("landed").isNull() | (F.struct(*fetch) > F.col("landed"))
    return rows.join(newest, "ticker", "left").where(later).drop("landed")


def merge_statements(spark: SparkSession, lines: DataFrame, paths: LakePaths) -> None:
    """Land the delivered statements of every ticker whose landed ones are not newer."""
    fetched = [F.col("fetched_at")]
    landing = BucketedTable(spark, paths.statements, STATEMENT_LANDING)
    landing.replace_tickers(_unless_older(statement_landing_rows(lines), landing, fetched, fetched))


def merge_news(
    spark: SparkSession, news: DataFrame | None, payloads: DataFrame | None, paths: LakePaths, run: str, payloads_win: bool = False
) -> None:
    """Land each ticker's newest delivered articles unless its landed ones are newer.

    Articles come parsed or as raw responses; of fetches at one time, the greater id
    counts, then the response. With ``payloads_win``, a usable response replaces any
    articles. Unusable responses go to the quarantine with their reason.
    """
    came = []
    if news is not None:
        came.append(news_ops.news_landing_rows(news).withColumn("raw", F.lit(False)))
    if payloads is not None:
        storage.write_table(payload_ops.payload_quarantine(payloads), f"{paths.payload_quarantine}/delivery={run}")
        came.append(payload_ops.payload_landing_rows(payloads).withColumn("raw", F.lit(True)))
    order = (["raw"] if payloads_win else []) + ["fetched_at", "fetch_id", "raw"]
    rows = came[0]
    if len(came) == 2:
        # A ticker has ten articles of each kind at most.
        newest = F.max(F.struct(*order)).over(Window.partitionBy("ticker"))
        rows = came[0].unionByName(came[1]).withColumn("newest", newest).where("raw = newest.raw").drop("newest")
    landed = [F.lit(False) if name == "raw" else F.col(name) for name in order]
    landing = BucketedTable(spark, paths.news, NEWS_LANDING)
    landing.replace_tickers(_unless_older(rows, landing, [F.col(name) for name in order], landed))


def receive(spark: SparkSession, delivery: Delivery, paths: LakePaths, snapshot_id: str, payloads_win: bool = False) -> None:
    """Add a delivery to the lake, then build, audit and publish the star of all it holds.

    Each step leaves a completion marker, so a stopped run resumes where it stopped
    and a repeated run with the same id changes nothing.
    """

    def step(name: str, action) -> None:
        _step(spark, paths, snapshot_id, name, action)

    def pages() -> None:
        if delivery.pages is not None:
            _hold(delivery.pages, HELD_PAGES, paths.held("pages"), snapshot_id)
        land_universe(spark, held_pages(spark, paths), paths)

    def rejects() -> None:
        universe = read_universe(spark, paths)
        no_reports = quality.tickers_without_reports(universe, read_statement_landing(spark, paths))
        no_news = quality.tickers_without_news(universe, read_news_landing(spark, paths))
        for source, rows, reason in (("statements", no_reports, quality.NO_REPORTS), ("news", no_news, quality.NO_NEWS)):
            storage.write_table(rows.select("ticker", F.lit(reason).alias("reason"), "universe_pos"), paths.rejects(source))

    take_over_ticker_folders(spark, paths.statements, STATEMENT_LANDING)
    take_over_ticker_folders(spark, paths.news, NEWS_LANDING)
    landings = []
    if delivery.pages is not None or not storage.path_exists(spark, paths.universe):
        landings.append(lambda: step("universe", pages))
    if delivery.profiles is not None:
        landings.append(lambda: step("profiles", lambda: _hold(delivery.profiles, HELD_PROFILES, paths.held("profiles"), snapshot_id)))
    if delivery.statements is not None:
        landings.append(lambda: step("statements", lambda: merge_statements(spark, delivery.statements, paths)))
    if delivery.news is not None or delivery.payloads is not None:
        landings.append(lambda: step("news", lambda: merge_news(spark, delivery.news, delivery.payloads, paths, snapshot_id, payloads_win)))
    if landings:
        run_concurrently(landings)
    run_concurrently(
        [lambda: step("rejects", rejects), lambda: step("star", lambda: publish_from_landings(spark, paths, snapshot_id))]
    )


def build_lake(spark: SparkSession, data_dir: str, root: str, snapshot_id: str = "build") -> LakePaths:
    """A lake and its star from the pages, profiles, statements and parsed news of ``data_dir``."""
    paths = LakePaths(root)
    receive(spark, read_delivery(spark, data_dir, ("pages", "profiles", "statements", "news")), paths, snapshot_id)
    return paths


def refresh_lake(
    spark: SparkSession,
    data_dir: str,
    root: str,
    snapshot_id: str | None = None,
    land: tuple[str, ...] = tuple(RAW_TABLES),
    payloads_win: bool = False,
) -> LakePaths:
    """Add the tables of ``data_dir`` named in ``land`` to a lake and publish its rebuilt star.

    Builds the lake first if the root holds none. Tickers without newer data keep their
    landings. Every call is a new refresh; pass the ``snapshot_id`` of a stopped one to
    resume it. See ``merge_news`` for ``payloads_win``.
    """
    paths = LakePaths(root)
    delivery = read_delivery(spark, data_dir, land)
    if published_snapshot(spark, paths) in (None, "empty"):
        build_lake(spark, data_dir, root)
    receive(spark, delivery, paths, snapshot_id or f"refresh-{uuid.uuid4().hex[:12]}", payloads_win)
    return paths
