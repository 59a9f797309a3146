import random

import pytest

from fundlake.llm import html_text

PROSE = "The harbour was quiet that morning and the boats lay still on the grey water."
PAGE = """<html><head><title>T</title></head><body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>{}
<div class="comments"><p>First! I like this article very much indeed.</p></div><footer>All rights reserved</footer></body></html>"""


@pytest.fixture(scope="module")
def weights(spark):
    page = PAGE.format(f"<article><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></article>")
    return html_text.learn_weights(spark.createDataFrame([(i, page) for i in range(60)], "page_id long, html string"))


@pytest.mark.parametrize("body,text", [
    (f"<article><p>{PROSE}</p><ul><li>one boat</li><li>two boats</li></ul></article>", f"{PROSE} one boat two boats"),
    (f"<article><p>{PROSE}</p><table><tr><td>boats<td>2</tr></table></article>", f"{PROSE} boats 2"),
    (f"<article><p>{PROSE}</p></article><div class=ad>Buy now, buy here, buy everything</div><article><p>Short.</p></article>", f"{PROSE} Short."),
    (f'<article><p>{PROSE}</p><div class="market share"><p>A third.</p></div></article>', f"{PROSE} A third."),
    (f'<article><p>{PROSE}</p><div class="share-buttons">Tweet</div><p>End &amp; out.</p></article>', f"{PROSE} End & out."),
    (f"<div><p>{PROSE}</p><ul><li>one boat</li><li>two more boats</li></ul><p>{PROSE}</p></div>", f"{PROSE} one boat two more boats {PROSE}"),
])
def test_whole_articles_are_kept(weights, body, text):
    assert html_text.main_text(PAGE.format(body), weights) == text


def test_the_scan_finds_the_region_of_greatest_sum():
    draw = random.Random(1)
    for _ in range(500):
        values = [draw.choice([-3.0, -1.0, -0.5, 0.0, 1.0, 2.0]) for _ in range(draw.randint(0, 25))]
        start, end = html_text.best_region(values)
        sums = [sum(values[a:b]) for a in range(len(values)) for b in range(a, len(values) + 1)]
        assert sum(values[start:end]) == max([0.0, *sums])


def test_odd_pages(spark, weights):
    # Repeated rows, null and empty pages, markup that never ends, and a very long text.
    pages = [(1, "u", None), (1, "u", None), (2, None, ""), (3, "u", "<p>" * 50 + PROSE + "<!-- open"), (4, "u", f"<article>{'word ' * 200_000}</article>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as n_chars")
    rows = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_pages(table, weights).collect())
    assert [(i, n) for i, _, n in rows] == [(1, 0), (1, 0), (2, 0), (3, len(PROSE)), (4, 999_999)]
    assert html_text.extract_pages(table.limit(0)).collect() == []
