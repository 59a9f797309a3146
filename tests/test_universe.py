from fundlake.operators.universe import universe_from_pages
from fundlake.plans import lake
from tests.helpers import ts

DECOY = '<table class="wikitable"><tr><th>Date</th></tr><tr><td>NOPE</td><td>x</td></tr></table>'


def page(rows: str, cls: str = "wikitable sortable") -> str:
    header = "<tr><th>Symbol</th><th>Security</th></tr>"
    return f"<html><body>{DECOY}<table class=\"{cls}\" id=\"c\"><tbody>\n{header}\n{rows}</tbody></table></body></html>"


def test_universe_order_distinct_and_cleaning(spark):
    p1 = page(
        '<tr><td><a href="/q/ZZ">ZZ</a>\n</td><td>Zed &amp; Co</td></tr>\n'
        "<tr><th colspan=2>footnote row</th></tr>\n"
        "<tr><td>  BRK.B  </td><td>B</td></tr>\n"
        "<tr><td>0700\n</td><td>T</td></tr>\n"
        "<tr><td></td><td>empty cell</td></tr>\n"
    )
    p2 = page("<tr><td>AA\n</td></tr>\n<tr><td>ZZ</td></tr>\n<tr><td>A&amp;B</td></tr>\n")
    p3 = "<html><table class=\"wikitable\"><tr><td>NOTME</td></tr></table></html>"
    pages = spark.createDataFrame(
        [(2, "u2", ts(2024, 1, 1), p2), (1, "u1", ts(2024, 1, 1), p1), (3, "u3", ts(2024, 1, 1), p3)],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )
    got = [tuple(r) for r in universe_from_pages(pages).orderBy("universe_pos").collect()]
    assert got == [("ZZ", 0), ("BRK.B", 1), ("0700", 2), ("AA", 3), ("A&B", 4)]


def test_universe_round_trip_keeps_text_and_positions(spark, tiny, scratch):
    from fundlake.sources import tables

    paths = lake.LakePaths(scratch)
    pages = tables.index_pages(spark, tiny)
    written = lake.land_universe(spark, pages, paths)
    expected = universe_from_pages(pages)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
    assert dict(written.dtypes)["ticker"] == "string"
