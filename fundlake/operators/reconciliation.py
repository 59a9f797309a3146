"""What became of every fetched row in a star build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.scalars import decimal_text_to_float
from fundlake.schemas import FEED_CAP, REQUIRED_METRICS


def _fetch_counts(rows: DataFrame, fetch: list[str], fate: Column) -> DataFrame:
    """Rows per ticker, fetch and ``fate``, with the number of ``repeats`` among them.

    Equal rows are found by a digest of all columns, so texts are not shuffled. ``fate`` is what
    the row alone decides.
    """
    # JSON shortens times to milliseconds, so they are spelled out in microseconds.
    whole = F.struct(*[F.unix_micros(name).alias(name) if kind == "timestamp" else name for name, kind in rows.dtypes])
    digest = F.sha2(F.to_json(whole), 256).alias("digest")
    copies = rows.groupBy("ticker", *fetch, fate.alias("fate"), digest).agg(F.count("*").alias("n"))
    return copies.groupBy("ticker", F.struct(F.lit(0), *fetch).alias("fetch"), "fate").agg(
        F.count("*").alias("n"), F.sum(F.col("n") - 1).alias("repeats")
    )


def load_reconciliation(
    universe: DataFrame, excluded: DataFrame, statements: DataFrame, news: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Rows and tickers per raw table and outcome; each row has the first outcome that applies.

    ``repeated`` rows equal one that is counted, ``superseded`` ones are not of the ticker's newest
    fetch, ``beyond_cap`` articles stand too far down their feed, ``outside_universe`` and ``excluded``
    go by the ticker, ``unused`` rows hold no figure that the star takes, and the rest is ``loaded``.
    """
    loaded = F.lit("loaded")
    scored = decimal_text_to_float(F.col("overall_sentiment_score")).isNotNull()
    counts = {
        "statement_lines": _fetch_counts(
            statements, ["fetched_at"], F.when(F.col("metric").isin(REQUIRED_METRICS), loaded).otherwise("unused")
        ),
        "news_feed": _fetch_counts(
            news,
            ["fetched_at", "fetch_id"],
            F.when(~F.col("feed_pos").between(0, FEED_CAP - 1), "beyond_cap").when(scored, loaded).otherwise("unused"),
        ),
        "company_profiles": _fetch_counts(profiles, [], loaded),
    }
    tickers = universe.select("ticker", F.lit(True).alias("listed")).join(
        excluded.select("ticker", F.lit(True).alias("excluded")), "ticker", "left"
    )

    def outcomes(table: str, fetches: DataFrame) -> DataFrame:
        newest = fetches.groupBy("ticker").agg(F.max("fetch").alias("newest"))
        known = fetches.join(newest, "ticker").join(tickers, "ticker", "left")
        outcome = (
            F.when(F.col("fetch") < F.col("newest"), "superseded")
            .when(F.col("fate") == "beyond_cap", "beyond_cap")
            .when(F.col("listed").isNull(), "outside_universe")
            .when(F.col("excluded"), "excluded")
            .otherwise(F.col("fate"))
        )
        parts = F.array(
            F.struct(outcome.alias("outcome"), F.col("n").alias("n")),
            F.struct(F.lit("repeated").alias("outcome"), F.col("repeats").alias("n")),
        )
        per_ticker = known.select("ticker", F.inline(parts)).where("n > 0").groupBy("ticker", "outcome").agg(F.sum("n").alias("n"))
        return per_ticker.groupBy(F.lit(table).alias("table_name"), "outcome").agg(
            F.sum("n").alias("n_rows"), F.count("*").alias("n_tickers")
        )

    return reduce(DataFrame.unionByName, [outcomes(table, fetches) for table, fetches in counts.items()])
