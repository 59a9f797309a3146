from fundlake.llm import url_filter

PAGES = "page_id bigint, url string, html string"


def judged(spark, pages):
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(pages, PAGES)).collect()}


def test_the_longest_rule_that_fits_decides(spark):
    urls = [
        None, "", "no scheme.net/x", "http://A.Example.NET/en/x?y#z", "https://example.net/EN/", "https://example.net", "http://xnet/",
        "https://w.example.com/de/1", "https://example.com/de", "http://a.org/fr/#t", "a://b.net/x://c", "http://notexample.com/de/",
    ]
    found = judged(spark, [(i, u, "") for i, u in enumerate(urls)])
    assert [found[i] for i in range(len(urls))] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("example.net", "/EN/", "net/", "block"), ("example.net", "", None, "allow"), ("xnet", "/", None, "allow"),
        ("w.example.com", "/de/1", "example.com/de/", "block"), ("example.com", "/de", None, "allow"), ("a.org", "/fr/", "org/fr/", "allow"),
        ("b.net", "/x://c", "net/", "block"), ("notexample.com", "/de/", None, "allow"),
    ]


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    link, refresh = '<link href="{}" rel="canonical">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://a.com/1", link.format("http://bad.net/1")), (2, "http://b.com/2#x", refresh.format("http://a.com/1")),
        (3, "http://c.com/3", link.format("http://bad.net/3")), (4, "http://c.com/4", link.format("http://c.com/3")),
        (5, "http://ok.org/fr/5", refresh.format("http://c.com/3")), (6, "http://d.com/x/6", link.format("7")), (7, "http://d.com/x/7", None),
    ]
    assert {i: r[3] for i, r in judged(spark, pages).items()} == {
        1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow"
    }


def test_links_reach_their_page_however_they_are_written(spark):
    link = '<link rel="canonical" href="{}">'
    bad = link.format("http://bad.net/x")
    pages = [
        (1, "http://a.com/p?x=1&y=2", bad), (2, "http://b.com/2", link.format("HTTP://A.com/p?x=1&amp;y=2#top")),
        (3, "http://c.com/d/e/3", bad), (4, "http://C.com/d/f/4", link.format("../e/./3")), (5, "http://c.com/d/5", link.format("../../../d/e/3")),
        (6, "http://e.com", bad), (7, "http://f.com/7", link.format("http://e.com/")), (8, "http://f.com/8", link.format("http://e.com/other")),
    ]
    # Repeated rows and columns with the names of the result.
    table = spark.createDataFrame(pages + pages[:1], PAGES).selectExpr("*", "'x' as host", "'y' as verdict", "'z' as address")
    found = [(row.page_id, row.verdict) for row in url_filter.judge_urls(table).collect()]
    assert sorted(found) == [(1, "block"), (1, "block"), *[(i, "block") for i in range(2, 8)], (8, "allow")]
    assert url_filter.judge_urls(table.limit(0)).collect() == []
