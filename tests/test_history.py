from pyspark.sql import functions as F

from fundlake.operators.history import SentimentHistory, fetch_figures, fetch_scores, history_from_figures
from fundlake.sources import tables
from tests.helpers import news_rows, ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_versions_start_when_the_figure_changes(spark, scratch):
    def fetch(fid, t, score):
        return {"fetch_id": fid, "ticker": "A", "feed_pos": 0, "fetched_at": t, "overall_sentiment_score": score}

    rows = [fetch(1, ts(2024, 1, 1), "0.5"), fetch(2, ts(2024, 2, 1), "0.5"), fetch(3, ts(2024, 3, 1), "n/a"),
            fetch(4, ts(2024, 4, 1), "0.25"), fetch(5, ts(2024, 5, 1), "0.5")]
    got = _rows(history_from_figures(fetch_figures(fetch_scores(news_rows(spark, rows)))))
    naive = [ts(2024, m, 1).replace(tzinfo=None) for m in (1, 4, 5)]  # collected timestamps are naive UTC
    assert got == [("A", naive[0], naive[1], 0.05, False), ("A", naive[1], naive[2], 0.025, False), ("A", naive[2], None, 0.05, True)]


def test_merging_in_pieces_out_of_order_equals_one_merge(spark, tiny, scratch):
    news = tables.news_feed(spark, tiny)
    whole = SentimentHistory(spark, scratch + "/whole")
    whole.merge(news)
    pieces = SentimentHistory(spark, scratch + "/pieces")
    odd_fetch = F.pmod(F.col("fetch_id"), F.lit(2)) == 1
    pieces.merge(news.where(odd_fetch))
    pieces.merge(news.where(~odd_fetch))
    pieces.merge(news.where(odd_fetch))  # a repeated delivery changes nothing
    assert _rows(pieces.history()) == _rows(whole.history())


def test_a_fetch_split_over_two_deliveries_counts_whole(spark, scratch):
    rows = [
        {"fetch_id": 1, "ticker": "A", "feed_pos": pos, "fetched_at": ts(2024, 1, 1), "overall_sentiment_score": "0.5"}
        for pos in (0, 1)
    ]
    history = SentimentHistory(spark, scratch)
    for row in rows:
        history.merge(news_rows(spark, [row]))
    assert [r.average_sentiment for r in history.history().collect()] == [0.1]
