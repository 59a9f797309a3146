"""Models over the lake: label classifier, company segments, earnings direction.

Training and scoring use Spark ML, so features, fitting and prediction are
distributed; only model parameters (a few numbers per class or cluster)
ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.scalars import decimal_text_to_double, published_date, quarter_start
from fundlake.sources.storage import materialize

LABEL_SPLIT = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
N_SEGMENTS = 5
SEED = 7


def labelled_articles(news: DataFrame) -> DataFrame:
    """One example per url: the newest occurrence (fetched_at, fetch_id, then lowest feed_pos)."""
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), (-F.col("feed_pos")).alias("neg_pos"))
    picked = news.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.max_by(F.struct("fetched_at", "title", "summary", "overall_sentiment_label"), order).alias("a")
    )
    rows = picked.select(
        "url",
        F.col("a.fetched_at").alias("fetched_at"),
        F.concat_ws(" ", F.col("a.title"), F.col("a.summary")).alias("text"),
        F.col("a.overall_sentiment_label").alias("label"),
    )
    return rows.where(F.col("label").isNotNull())


def sentiment_label_classifier(news: DataFrame, split: dt.datetime = LABEL_SPLIT) -> DataFrame:
    """Train on examples fetched before ``split``, predict the rest: (url, label, predicted).

    Bag of words with IDF weights feeding a multinomial naive Bayes model.
    """
    examples = labelled_articles(news)
    train = examples.where(F.col("fetched_at") < F.lit(split))
    test = examples.where(F.col("fetched_at") >= F.lit(split))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep").fit(train)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features"),
            indexer,
            NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=1.0),
        ]
    )
    model = pipeline.fit(train)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(model.transform(test)).select("url", "label", "predicted")


def _standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        sd = stats[f"s_{c}"] or 0.0
        mean = stats[f"m_{c}"] or 0.0
        out = out.withColumn(f"z_{c}", (F.col(c) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0))
    return out


def _nearest(points: DataFrame, centres: list[list[float]], zcols: list[str]) -> DataFrame:
    """Assign each point to its nearest centre (centres are k literal vectors)."""
    dists = [
        F.sqrt(sum((F.col(z) - F.lit(float(c[j]))) ** 2 for j, z in enumerate(zcols))) for c in centres
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        cluster = F.when(dists[i] == best, F.lit(i)).otherwise(cluster)
    return points.withColumn("cluster", cluster).withColumn("distance", best)


def ticker_financial_clusters(margins: DataFrame, k: int = N_SEGMENTS) -> DataFrame:
    """Segment companies with positive revenue into k groups by margin, log revenue and sentiment.

    Features are standardised (population standard deviation); k-means|| picks
    the start, then Lloyd rounds run until no company changes cluster, so each
    centre is exactly the mean of its members and every company sits at its
    nearest centre.
    """
    rows = margins.where(F.col("total_revenue") > 0).select(
        "ticker",
        F.col("net_margin").alias("margin"),
        F.log10("total_revenue").alias("log_revenue"),
        F.col("average_sentiment").alias("sentiment"),
    )
    feats = ["margin", "log_revenue", "sentiment"]
    z = _standardise(rows, feats)
    zcols = [f"z_{c}" for c in feats]
    vectors = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=SEED, maxIter=100, tol=0.0, featuresCol="features").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # A few numbers per company, read once per round.
    held = materialize(z, "segment-features")
    assigned = _nearest(held, centres, zcols)
    while True:
        stats = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]).collect()
        members = {r["cluster"]: [float(r[c]) for c in zcols] for r in stats}
        renewed = [members.get(i, centres[i]) for i in range(k)]
        empty = [i for i in range(k) if i not in members]
        if empty:  # start them again at the companies farthest from their centres
            far = assigned.orderBy(F.desc("distance"), "ticker").limit(len(empty)).filter("distance > 0").collect()
            for i, row in zip(empty, far):
                renewed[i] = [float(row[c]) for c in zcols]
        moved = _nearest(held, renewed, zcols)
        before = _nearest(held, centres, zcols).select(*held.columns, F.col("cluster").alias("was"))
        settled = _nearest(before, renewed, zcols).filter("cluster != was").isEmpty()
        centres, assigned = renewed, moved
        if settled:
            break
    return assigned.select("ticker", F.col("cluster").cast("int").alias("cluster"), "distance")


def earnings_direction_examples(reports: DataFrame, news: DataFrame) -> DataFrame:
    """One example per usable report: features now, label = next net income rises.

    The label is NULL while the next result is unknown.

    Features: revenue growth and net income change against the previous
    report, net margin, and the mean usable article score of the ticker's
    articles published in the report's calendar quarter.
    """
    w = Window.partitionBy("ticker").orderBy("report_date")
    seq = reports.select(
        "ticker",
        "report_date",
        "total_revenue",
        "net_income",
        F.lag("total_revenue").over(w).alias("prev_revenue"),
        F.lag("net_income").over(w).alias("prev_net_income"),
        F.lead("net_income").over(w).alias("next_net_income"),
    )
    articles = news.select("fetch_id", "feed_pos", "ticker", "time_published", "overall_sentiment_score").distinct()
    scored = articles.select(
        "ticker",
        quarter_start(published_date(F.col("time_published"))).alias("quarter"),
        decimal_text_to_double(F.col("overall_sentiment_score")).alias("score"),
    )
    quarterly = scored.groupBy("ticker", "quarter").agg(F.avg("score").alias("quarter_sentiment"))
    joined = seq.withColumn("quarter", quarter_start(F.col("report_date"))).join(
        quarterly, ["ticker", "quarter"], "left"
    )
    usable = joined.where(
        F.col("net_income").isNotNull() & F.col("total_revenue").isNotNull() & (F.col("total_revenue") != 0)
    )
    return usable.select(
        "ticker",
        "report_date",
        F.coalesce(
            F.when(F.col("prev_revenue") != 0, F.col("total_revenue") / F.col("prev_revenue") - 1), F.lit(0.0)
        ).alias("revenue_growth"),
        F.coalesce(
            F.when(F.col("total_revenue") != 0, (F.col("net_income") - F.col("prev_net_income")) / F.abs(F.col("total_revenue"))),
            F.lit(0.0),
        ).alias("income_change"),
        (F.col("net_income") / F.abs(F.col("total_revenue"))).alias("net_margin"),
        F.coalesce(F.col("quarter_sentiment"), F.lit(0.0)).alias("quarter_sentiment"),
        (F.col("next_net_income") > F.col("net_income")).cast("double").alias("label"),
    )


def earnings_direction_model(reports: DataFrame, news: DataFrame, test_from: dt.date | None = None) -> DataFrame:
    """Fit a logistic model on earlier reports and score later ones.

    Returns (ticker, report_date, rises, probability_rise, predicted_rise) for
    the reports dated on or after ``test_from`` (default 2024-01-01), each
    company's newest one included; there ``rises`` is NULL, as the next result
    is not known yet.
    """
    examples = earnings_direction_examples(reports, news)
    cut = test_from or dt.date(2024, 1, 1)
    feats = ["revenue_growth", "income_change", "net_margin", "quarter_sentiment"]
    assembler = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="skip")
    train = assembler.transform(examples.where((F.col("report_date") < F.lit(cut)) & F.col("label").isNotNull()))
    test = assembler.transform(examples.where(F.col("report_date") >= F.lit(cut)))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=1000, tol=1e-8, regParam=0.01).fit(train)
    scored = model.transform(test)
    return scored.select(
        "ticker",
        "report_date",
        (F.col("label") > 0).alias("rises"),
        vector_to_array(F.col("probability"))[1].alias("probability_rise"),
        (F.col("prediction") > 0).alias("predicted_rise"),
    )
