"""Raw news API responses: validation, quarantine and article extraction.

A response body is usable when it is one JSON object whose ``feed`` is a
non-empty array. Bodies and articles are read with ``from_json``. A JSON number given as the overall score keeps its
literal text: the number is quoted in the body before parsing, because the
JSON reader would otherwise re-format it (``0.10`` would read back as ``0.1``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.schemas import ARTICLE_FIELDS, FEED_CAP, NEWS_LANDING_COLUMNS

NOT_JSON = "not_json"
NO_FEED = "no_feed"
EMPTY_FEED = "empty_feed"

# An overall score given as a bare JSON number; group 2 is its literal text.
SCORE_NUMBER_PATTERN = (
    r'("overall_sentiment_score"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)


ARTICLE = T.StructType(ARTICLE_FIELDS)
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "~end~"


def _computed_once(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with ``value`` as a generated column.

    A plain column would be merged into every expression and filter that reads it,
    and a response would be parsed once for each.
    """
    return rows.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when usable), ``n_articles`` and ``feed_texts`` to each payload row.

    The body is parsed as the first of two array elements. Only one complete
    value, with nothing after it, leaves the marker in second place. A key that
    occurs twice has its last value. ``feed_texts`` holds each element of the
    feed as text.
    """
    quoted = F.regexp_replace("payload", SCORE_NUMBER_PATTERN, '$1"$2"')
    values = F.from_json(F.concat(F.lit("["), quoted, F.lit(f',"{END}"]')), "array<string>", STRICT)
    parsed = _computed_once(payloads, values, "_values")
    whole = (F.size("_values") == 2) & (F.get("_values", F.lit(1)) == END)
    is_object = F.col("payload").rlike(r"^\s*\{")
    feed = F.when(whole & is_object, F.from_json(F.get("_values", F.lit(0)), "feed array<string>", STRICT)["feed"])
    parsed = _computed_once(parsed, feed, "feed_texts")
    n_articles = F.size("feed_texts")
    reason = (
        F.when(~F.coalesce(whole, F.lit(False)), F.lit(NOT_JSON))
        .when(F.col("feed_texts").isNull(), F.lit(NO_FEED))
        .when(n_articles == 0, F.lit(EMPTY_FEED))
    )
    return parsed.withColumn("reason", reason).withColumn("n_articles", F.when(F.col("reason").isNull(), n_articles)).drop("_values")


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that yield no articles, with the reason."""
    classified = classify_payloads(payloads)
    return classified.where(F.col("reason").isNotNull()).select("fetch_id", "ticker", "fetched_at", "reason")


def _articles(usable: DataFrame, cap: int | None) -> DataFrame:
    """One row per element of ``feed_texts``, of the first ``cap`` ones if given."""
    feed = F.col("feed_texts") if cap is None else F.slice("feed_texts", 1, cap)
    texts = usable.select("fetch_id", "ticker", "fetched_at", F.posexplode(feed).alias("feed_pos", "text"))
    exploded = _computed_once(texts, F.from_json("text", ARTICLE), "a")
    return exploded.select(
        "fetch_id",
        "ticker",
        "fetched_at",
        F.col("feed_pos").cast("int").alias("feed_pos"),
        *[F.col("a").getField(f.name).alias(f.name) for f in ARTICLE_FIELDS],
    )


def payload_articles(payloads: DataFrame, cap: int | None = None) -> DataFrame:
    """One row per article of every usable payload, feed_pos its 0-based index.

    An element that is no object gives a row without values. With ``cap`` only the first ``cap`` articles are kept; the array is sliced
    before it is exploded, so dropped articles are never materialised.
    """
    return _articles(classify_payloads(payloads).where(F.col("reason").isNull()), cap)


def payload_landing_rows(payloads: DataFrame, cap: int = FEED_CAP) -> DataFrame:
    """Landing rows from each ticker's latest usable payload (greatest fetched_at, then fetch_id)."""
    usable = classify_payloads(payloads).where(F.col("reason").isNull() & F.col("ticker").isNotNull())
    feeds = usable.select("fetch_id", "ticker", "fetched_at", F.slice("feed_texts", 1, cap).alias("feed_texts"))
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    latest = feeds.withColumn("place", F.rank().over(newest_first)).where("place = 1")
    return _articles(latest, cap).select(*NEWS_LANDING_COLUMNS)
