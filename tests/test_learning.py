import math

from fundlake.operators import learning
from fundlake.plans import queries
from fundlake.sources import tables


def test_label_classifier_beats_majority_on_held_out_articles(spark, small):
    out = learning.sentiment_label_classifier(tables.news_feed(spark, small)).collect()
    assert out
    labels = [r.label for r in out]
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    accuracy = sum(r.label == r.predicted for r in out) / len(out)
    assert accuracy >= majority + 0.05
    assert len({r.url for r in out}) == len(out)


def test_earnings_model_scores_held_out_reports(spark, small):
    out = queries.earnings_direction_model(spark, small)
    rows = out.collect()
    assert rows and all(0.0 <= r.probability_rise <= 1.0 for r in rows)
    assert {r.report_date.year for r in rows} >= {2024}
