import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundlake.operators import quality
from fundlake.operators.star import StarInputs, build_star, fact_analysis
from fundlake.plans import lake, queries
from fundlake.schemas import STATEMENT_LANDING
from fundlake.sources import storage, tables


def test_fact_ids_follow_universe_then_newest_report(spark):
    universe = spark.createDataFrame([("Z", 0), ("A", 1)], "ticker string, universe_pos bigint")
    reports = spark.createDataFrame(
        [("A", dt.date(2024, 3, 31)), ("Z", dt.date(2023, 12, 31)), ("A", dt.date(2023, 12, 31)), ("Z", dt.date(2024, 3, 31))],
        "ticker string, report_date date",
    )
    got = [tuple(r) for r in fact_analysis(reports, universe).orderBy("fact_id").collect()]
    assert got == [
        (1, "Z", dt.date(2024, 3, 31)),
        (2, "Z", dt.date(2023, 12, 31)),
        (3, "A", dt.date(2024, 3, 31)),
        (4, "A", dt.date(2023, 12, 31)),
    ]


def test_fact_ids_are_dense_across_blocks(spark):
    n = 3000
    universe = spark.range(n).select(F.concat(F.lit("T"), F.col("id").cast("string")).alias("ticker"), F.col("id").alias("universe_pos"))
    reports = universe.select("ticker", F.lit(dt.date(2024, 1, 1)).alias("report_date"))
    ids = fact_analysis(reports, universe).join(universe, "ticker").orderBy("fact_id").collect()
    assert [r.fact_id for r in ids] == list(range(1, n + 1))
    assert [r.universe_pos for r in ids] == list(range(n))


def test_star_partitions_the_universe(spark, small):
    star = queries._star(spark, small)
    universe = {r.ticker for r in star.inputs.universe.collect()}
    kept = {r.ticker for r in star.dim_ticker.collect()}
    excluded = {r.ticker for r in quality.excluded_tickers(star.exclusions).collect()}
    assert kept | excluded == universe and not (kept & excluded)
    assert {r.ticker for r in star.dim_report.select("ticker").distinct().collect()} == kept
    facts = star.fact_analysis.collect()
    assert sorted(r.fact_id for r in facts) == list(range(1, len(facts) + 1))
    assert star.dim_report.count() == len(facts)
    pk = quality.primary_key_audit(star.dim_ticker, star.dim_report, star.fact_analysis)
    fk = quality.foreign_key_audit(star.dim_ticker, star.dim_report, star.fact_analysis)
    assert pk.isEmpty() and fk.isEmpty()


def _snapshot_rows(spark, paths):
    star = lake.read_published_star(spark, paths)
    return {name: sorted(map(tuple, df.collect())) for name, df in star.items()}


def test_build_is_idempotent_and_matches_the_lazy_star(spark, tiny, scratch):
    paths = lake.build_lake(spark, tiny, scratch)
    first = _snapshot_rows(spark, paths)
    lake.build_lake(spark, tiny, scratch)
    assert _snapshot_rows(spark, paths) == first
    served = sorted(map(tuple, lake.served_view(lake.read_published_star(spark, paths)).collect()))
    assert served == sorted(map(tuple, queries.star_join(spark, tiny).collect()))


def test_refresh_resumes_to_the_same_snapshot(spark, tiny, scratch):
    whole = lake.refresh_lake(spark, tiny, scratch + "/whole")
    expected = _snapshot_rows(spark, whole)
    # A refresh stopped after landing its news, before the star was written.
    partial = lake.build_lake(spark, tiny, scratch + "/partial")
    lake.merge_news(spark, None, tables.news_payloads(spark, tiny), partial, "stopped")
    storage.write_marker(spark, partial.step_marker("stopped", "news"), "news")
    assert lake.published_snapshot(spark, partial) == "build"
    lake.refresh_lake(spark, tiny, partial.root, "stopped")
    assert _snapshot_rows(spark, partial) == expected
    lake.refresh_lake(spark, tiny, partial.root)
    assert _snapshot_rows(spark, partial) == expected


def _deliveries(spark, data_dir):
    """Everything fetched before October 2024, and the rest."""
    whole, early = lake.read_delivery(spark, data_dir), F.col("fetched_at") < F.lit("2024-10-01T00:00:00Z").cast("timestamp")
    return [lake.Delivery(**{name: getattr(whole, name).where(part) for name in lake.RAW_TABLES}) for part in (early, ~early)]


def test_deliveries_in_any_order_and_again_give_one_star(spark, tiny, scratch):
    first, second = _deliveries(spark, tiny)
    stars = []
    for number, order in enumerate([(first, second, second), (second, first), (lake.read_delivery(spark, tiny),)]):
        paths = lake.LakePaths(f"{scratch}/{number}")
        for run, delivery in enumerate(order):
            lake.receive(spark, delivery, paths, f"run-{run}")
            stars.append(_snapshot_rows(spark, paths))
    after_first, both, again, after_second, reversed_order, at_once = stars
    assert both == again == reversed_order == at_once
    assert after_first != both and all(len(after_first[name]) for name in after_first)
    assert after_second != both


def test_a_delivery_without_pages_keeps_the_universe(spark, tiny, scratch):
    first, second = _deliveries(spark, tiny)
    paths = lake.LakePaths(scratch)
    lake.receive(spark, first, paths, "first")
    before, universe = _snapshot_rows(spark, paths), lake.read_universe(spark, paths).count()
    empty = lake.Delivery(**{name: getattr(second, name).limit(0) for name in lake.RAW_TABLES})
    lake.receive(spark, empty, paths, "empty")
    assert _snapshot_rows(spark, paths) == before
    lake.receive(spark, lake.Delivery(statements=second.statements), paths, "statements")
    assert lake.read_universe(spark, paths).count() == universe
    assert {row[0] for row in _snapshot_rows(spark, paths)["dim_ticker"]} >= {row[0] for row in before["dim_ticker"]}


def test_an_empty_star_does_not_replace_a_filled_one(spark, tiny, scratch):
    paths = lake.build_lake(spark, tiny, scratch)
    storage.write_table(lake.read_universe(spark, paths).limit(0), paths.universe)
    with pytest.raises(lake.AuditFailed, match="no companies"):
        lake.publish_from_landings(spark, paths, "emptied")
    assert lake.published_snapshot(spark, paths) == "build"


def test_refresh_changes_sentiment_only_for_tickers_with_payloads(spark, tiny, scratch):
    from fundlake.operators.payloads import classify_payloads

    built = lake.served_view(lake.read_published_star(spark, lake.build_lake(spark, tiny, scratch + "/b")))
    refreshed = lake.served_view(lake.read_published_star(spark, lake.refresh_lake(spark, tiny, scratch + "/r")))
    usable = {r.ticker for r in classify_payloads(tables.news_payloads(spark, tiny)).where("reason is null").collect()}
    before = {r.ticker: r.average_sentiment for r in built.collect()}
    after = {r.ticker: r.average_sentiment for r in refreshed.collect()}
    changed = {t for t in set(before) | set(after) if before.get(t) != after.get(t)}
    assert changed <= usable


def test_landing_overwrites_only_landed_tickers(spark, tiny, scratch):
    paths = lake.LakePaths(scratch)
    news = tables.news_feed(spark, tiny)
    lake.land_news(spark, news, paths)
    before = {r.ticker: r.n for r in lake.read_news_landing(spark, paths).groupBy("ticker").agg(F.count("*").alias("n")).collect()}
    one = sorted(before)[0]
    lake.land_news(spark, news.where(F.col("ticker") == one).where(F.col("feed_pos") == 0), paths)
    after = {r.ticker: r.n for r in lake.read_news_landing(spark, paths).groupBy("ticker").agg(F.count("*").alias("n")).collect()}
    assert after[one] == 1
    assert {t: n for t, n in after.items() if t != one} == {t: n for t, n in before.items() if t != one}


def test_landings_in_ticker_folders_are_taken_over_once(spark, scratch):
    paths = lake.LakePaths(scratch)
    rows = [(ticker, dt.date(2024, 3, 31), {"Net Income": 1.0}, False, None) for ticker in ("0700", "BRK.B")]
    spark.createDataFrame(rows, STATEMENT_LANDING).write.partitionBy("ticker").parquet(paths.statements)
    for _ in range(2):
        lake.take_over_ticker_folders(spark, paths.statements, STATEMENT_LANDING)
        assert sorted(map(tuple, lake.read_statement_landing(spark, paths).collect())) == [row[:4] for row in rows]


def test_files_of_a_landing_do_not_grow_with_its_tickers(spark, tiny, scratch):
    paths = lake.build_lake(spark, tiny, scratch)
    for landing, rows in ((paths.statements, lake.read_statement_landing(spark, paths)), (paths.news, lake.read_news_landing(spark, paths))):
        files = list(Path(landing).rglob("*.parquet"))
        assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions")) < rows.select("ticker").distinct().count()


def test_a_star_failing_its_audits_is_not_published(spark, tiny, scratch):
    import dataclasses


    paths = lake.build_lake(spark, tiny, scratch)
    star = lake.star_from_landings(spark, paths)
    doubled = dataclasses.replace(star, dim_ticker=star.dim_ticker.unionByName(star.dim_ticker))
    with pytest.raises(lake.AuditFailed):
        lake.write_and_publish_star(spark, doubled, paths, "damaged")
    assert lake.published_snapshot(spark, paths) == "build"


def test_companies_and_exclusions_share_one_read_of_the_news(spark, scratch):
    universe = spark.createDataFrame([("A", 0), ("B", 1), ("C", 2), ("D", 3), (None, 4)], "ticker string, universe_pos bigint")
    cells = dict.fromkeys(("Total Revenue", "Total Expenses", "Net Income", "Basic EPS"), 1.0)
    landed = [("A", cells), ("B", {"Net Income": 1.0}), ("D", cells), (None, cells)]
    statements = spark.createDataFrame([(t, dt.date(2024, 3, 31), metrics, False, None) for t, metrics in landed], STATEMENT_LANDING)
    scores = [("A", 0, "0.5"), ("A", 0, "0.5"), ("A", 1, None), ("B", 0, "0.1"), ("C", 0, "0.2"), ("D", 0, "none"), (None, 0, "0.3")]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    news = spark.createDataFrame(scores, "ticker string, feed_pos int, overall_sentiment_score string")
    profiles = spark.createDataFrame([("A", None, "Energy"), (None, "Nobody", None)], "ticker string, long_name string, sector string")
    star = build_star(StarInputs(universe, statements, news.mapInArrow(counted, news.schema), profiles, statements))
    lake.write_and_publish_star(spark, star, lake.LakePaths(scratch), "counted")
    assert read.value == len(scores)
    assert [tuple(r) for r in lake.read_published_star(spark, lake.LakePaths(scratch))["dim_ticker"].collect()] == [("A", "N/A", "Energy", 0.1)]
    left_out = {tuple(r) for r in lake.read_exclusions(spark, lake.LakePaths(scratch)).collect()}
    of_null = {(None, reason, 4) for reason in ("no_reports", "no_sentiment", "no_profile")}  # NULL matches no ticker
    assert left_out == {("B", "no_profile", 1), ("B", "incomplete", 1), ("C", "no_reports", 2), ("D", "no_sentiment", 3)} | of_null
