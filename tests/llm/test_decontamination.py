import re

from fundlake.llm import decontamination
from tests.llm.helpers import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def tables(spark):
    passage = prose(5, 25)
    items = [(1, passage), (2, "Two Words"), (10, "été Über"), (3, None), (4, " ... "), (5, prose(6, 10)), (10, "été Über")]
    texts = [
        None, "", "clean text here", f"Start! {passage.upper()} End. " + prose(7, 40), passage[10:], "two, words and two-words",
        "ÉTÉ über été über", prose(6, 10), prose(6, 9), prose(6, 10) + " " + passage, prose(8, 3000) + " two words " + prose(9, 3000),
    ]
    return texts, items, documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")


def test_report_matches_brute_force(spark):
    texts, items, docs, benchmark = tables(spark)
    rows = decontamination.contamination_report(docs.union(docs), benchmark).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        n_words, n_hit, found = expected(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (n_words, n_hit, found, n_hit > 0), row.doc_id


def test_passages_are_cut_and_clean_texts_stay(spark):
    texts, items, docs, benchmark = tables(spark)
    left = {r.doc_id: r for r in decontamination.remove_benchmark_passages(docs, benchmark).collect()}
    for doc_id, text in enumerate(texts):
        n_words, n_hit, _ = expected(text, items)
        assert (doc_id in left) == (n_hit <= 0.5 * n_words), doc_id
        if doc_id in left:
            row = left[doc_id]
            assert len(words(row.text)) == n_words - n_hit
            assert row.text == text or n_hit
            assert row.n_chars == (None if text is None else len(row.text))


def test_empty_benchmark_hits_nothing(spark):
    texts, _, docs, benchmark = tables(spark)
    rows = decontamination.contamination_report(docs, benchmark.limit(0)).collect()
    assert len(rows) == len(texts) and not any(r.contaminated for r in rows)
