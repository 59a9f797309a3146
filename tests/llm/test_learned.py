"""Held-out accuracy and odd rows of the operators that learn from labels."""

import os

import pytest

from fundlake.llm import html_text, language_id, toxicity
from fundlake.sources.tables import read_table
from tests.llm.helpers import documents, prose


@pytest.fixture(scope="module")
def data(spark):
    return lambda name, size="sf0.01": read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], size), name)


def test_held_out_languages_are_recognised(spark, data):
    docs = data("documents")
    model = language_id.learn_from(docs)
    rows = language_id.predict_languages(docs, model).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    odd = documents(spark, [None, "", "123 !?", "y", "the " * 50_000])
    assert [r.lang_pred for r in language_id.predict_languages(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert language_id.keep_identified(odd, model).columns == odd.columns
    nobody = language_id.learn_from(odd)
    assert {r.lang_pred for r in language_id.predict_languages(odd, nobody).collect()} == {"und"}


def test_held_out_toxic_documents_score_higher(spark, data):
    # The smaller sets label only some forty toxic documents in four languages.
    docs, labels = data("documents", "sf0.1"), data("labels", "sf0.1")
    model = toxicity.train_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).filter("held_out").join(labels, "doc_id").collect()
    bad, good = ([r.score for r in rows if r.toxic == y] for y in (1, 0))
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))
    assert wins >= 0.9
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(documents(spark, [None, "", "x" * 100_000]), model).collect())


def test_misspelled_terms_match_within_one_edit():
    trie = toxicity.build_trie([("scoundrel", 3.0), ("villa*", 2.0)])
    assert toxicity.match("scoundrel", trie) == (3.0, 0)
    for word in ("scoundrl", "scoundrell", "sc0undrel", "coundrel", "xscoundrel"):
        assert toxicity.match(word, trie) == (3.0, 1), word
    assert toxicity.match("villainous", trie) == (2.0, 0) and toxicity.match("vilain", trie)[1] <= 1
    for word in ("scndrel", "sound", "", "vi"):
        assert toxicity.match(word, trie) == (0.0, 0), word


def test_main_text_leaves_out_everything_else():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
    <nav><a href=x>Menu</a></nav><div class="ad">Buy this now and then</div><article><h1>A &amp; B</h1><p>First  <b>bo</b>ld
    line.<p>Second.<script>var a = "</p>";</script><aside>Box</aside><form>Mail: <input></form>
    <div class="comments"><p>Reader says hello</p></div></article><div id="sidebar">More</div><footer>&copy; 2024</footer></body></html>"""
    assert html_text.main_text(page, {}) == "A & B First bold line. Second."
    assert html_text.main_text(None, {}) == html_text.main_text("", {}) == html_text.main_text("<nav>x</nav>", {}) == ""
    plain = "<div class=menu>a b c</div><div><p>" + "word " * 50 + "</p></div><div class='cookie-notice'>We use cookies</div>"
    assert html_text.main_text(plain, {}) == ("word " * 50).strip()


def test_main_text_is_the_article_of_every_page(spark, data):
    pages = data("pages").limit(50)
    rows = html_text.extract_pages(pages).collect()
    assert len(rows) == 50 and all(r.n_chars == len(r.text) and "&copy;" not in r.text and "<" not in r.text for r in rows)


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    other = str.maketrans("bdfglmnrst", "cvkpxzhjwq")
    # Made-up languages: the rare one uses other consonants, and one text of the common one is copied often.
    texts = [prose(i, 30) for i in range(2000)] + [prose(0, 30)] * 1000 + [prose(5000 + i, 30).translate(other) for i in range(30)]
    lang = {i: "common" if i < 3000 else "rare" for i in range(len(texts))}
    model = language_id.train_language_filters(documents(spark, texts, lang=lang), sample_documents=60)
    found, _, coverage = language_id.identify(prose(9000, 60).translate(other), model)
    assert found == "rare" and coverage >= 0.2
