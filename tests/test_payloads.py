from fundlake.operators import payloads as pl
from tests.helpers import ts

# Made-up response bodies for the test.
GOOD = (
    '{"items": "3", "feed": [{"title": "Caf\\u00e9 opens", "url": "u1", "time_published": "20240101T000000",'
    ' "overall_sentiment_score": 0.10, "authors": ["x"], "topics": [{"topic": "t", "relevance_score": "0.5"}],'
    ' "ticker_sentiment": [], "banner_image": "b"},'
    ' {"title": "Café opens", "url": "u2", "overall_sentiment_score": "n/a"},'
    ' {"title": "t3", "url": "u3", "overall_sentiment_score": 1e-05},'
    ' {"title": "t4", "url": "u4", "overall_sentiment_score": null}, {"title": "t5"}]}'
)
BODIES = [
    (1, "A", GOOD),
    (2, "B", '{"Information": "Request volume above plan limit"}'),
    (3, "C", '{"items": "0", "feed": []}'),
    (4, "D", "<html><body><h1>503 Service Unavailable</h1></body></html>"),
    (5, "E", '{"items": "2", "feed": [{"title": "cut'),
    (6, "F", '{"feed": 3}'),
]


def payloads(spark):
    return spark.createDataFrame(
        [(i, t, ts(2024, 1, i), b) for i, t, b in BODIES], "fetch_id bigint, ticker string, fetched_at timestamp, payload string"
    )


def test_quarantine_reasons(spark):
    got = {r.fetch_id: r.reason for r in pl.payload_quarantine(payloads(spark)).collect()}
    assert got == {2: "no_feed", 3: "empty_feed", 4: "not_json", 5: "not_json", 6: "no_feed"}


def test_articles_keep_order_text_and_literal_scores(spark):
    rows = pl.payload_articles(payloads(spark)).orderBy("feed_pos").collect()
    assert [(r.fetch_id, r.feed_pos) for r in rows] == [(1, p) for p in range(5)]
    assert rows[0].title == rows[1].title.replace("Café", "Café") and rows[0].title == "Café opens"
    assert [r.overall_sentiment_score for r in rows] == ["0.10", "n/a", "1e-05", None, None]
    assert rows[0].topics[0].topic == "t" and rows[0].authors == ["x"]


def test_cap_slices_feed(spark):
    rows = pl.payload_articles(payloads(spark), cap=2).collect()
    assert sorted(r.feed_pos for r in rows) == [0, 1]


def test_only_one_complete_value_is_json(spark):
    bodies = {
        1: '{"feed": []} {"feed": []}', 2: '{"feed": [{"title": "a"}]}}', 3: "123 abc", 4: '{"feed": [1]}, {"a": 1}',
        5: None, 6: "[1]", 7: '{"a": 1, "a": 2, "feed": [{"title": "x"}, 7]}',
    }
    made = spark.createDataFrame([(i, "T", ts(2024, 1, 1), b) for i, b in bodies.items()], payloads(spark).schema)
    got = {r.fetch_id: r.reason for r in pl.payload_quarantine(made).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json", 6: "no_feed"}
    assert [(r.feed_pos, r.title) for r in pl.payload_articles(made).orderBy("feed_pos").collect()] == [(0, "x"), (1, None)]


def test_a_response_is_parsed_once_for_all_that_reads_it(spark, capsys):
    pl.payload_quarantine(payloads(spark)).explain("formatted")
    plan = capsys.readouterr().out
    # The body, then the feed inside it.
    assert plan.count("from_json(") == 2


def test_landing_takes_the_newest_usable_response(spark):
    again = payloads(spark).unionByName(
        spark.createDataFrame(
            [(7, "A", ts(2024, 2, 1), '{"feed": [{"title": "new"}]}'), (8, "A", ts(2024, 3, 1), '{"feed": []}')],
            "fetch_id bigint, ticker string, fetched_at timestamp, payload string",
        )
    )
    assert [(r.ticker, r.fetch_id, r.title) for r in pl.payload_landing_rows(again).collect()] == [("A", 7, "new")]
