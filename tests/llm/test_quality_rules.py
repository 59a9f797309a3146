import re

from pyspark.sql import functions as F

from fundlake.llm import quality_rules
from tests.llm.helpers import documents, prose

SPLIT = re.compile(r"[\x20\x09-\x0D]+")


def expected(text):
    """The figures by brute force."""
    text = text or ""
    words = [w for w in SPLIT.split(text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if SPLIT.sub("", line)]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
    )


def test_figures_match_brute_force_on_odd_texts(spark):
    texts = [
        None, "", " \n\t", "a", "a b c a b c", "x x x x x", "a\u00a0b \U0001f600 c", "l1 a\nl1 a\n\n\nl1 a\r\n", "# * $ <b>|</b> & %",
        "a b c d a b c d e a b c", prose(1, 300), prose(1, 60) + "\n" + prose(1, 60), "w" * 50_000,
    ]
    rows = quality_rules.text_statistics(documents(spark, texts)).select("doc_id", "stats.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:] == expected(texts[row.doc_id]), row.doc_id


def test_clean_prose_is_kept_and_noise_is_not(spark):
    clean = prose(2, 120)
    shouted, symbols = clean.upper(), " ".join(w + "***" for w in clean.split())
    table = " | ".join(clean.split())
    rows = quality_rules.judge_quality(documents(spark, [clean, shouted, symbols, table, "short text", None, clean])).collect()
    assert {r.doc_id: r.kept for r in rows} == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True}


def test_verdicts_do_not_depend_on_the_order_of_rules(spark):
    docs = documents(spark, [prose(i, 80) if i % 2 else prose(i, 80).upper() for i in range(10)])
    rules = quality_rules.default_rules()
    once = quality_rules.judge_quality(docs, rules).select("doc_id", "kept").collect()
    again = quality_rules.judge_quality(docs, dict(reversed(rules.items()))).select("doc_id", "kept").collect()
    assert sorted(once) == sorted(again)


def test_empty_table(spark):
    assert quality_rules.judge_quality(documents(spark, ["a"]).limit(0)).count() == 0


def test_a_slow_rule_that_rejects_as_much_comes_last(spark):
    docs = quality_rules.text_statistics(documents(spark, [prose(i, 300) for i in range(300)]))
    words = F.col("stats.n_words")
    slow = F.aggregate(F.sequence(F.lit(1), F.lit(3000)), F.lit(0), lambda total, i: total + i % 7) * words < 0
    rules = {"a slow one": slow | (F.col("text") > "m"), "quick": F.col("text") > "m", "short": F.length("text") > 10}
    for _ in range(3):
        assert quality_rules.order_rules(docs, rules)[-1] == "a slow one"


def test_clashing_columns_and_an_empty_table(spark):
    docs = documents(spark, [prose(1, 80), None]).selectExpr("*", "'x' as stats", "1 as time")
    rows = quality_rules.judge_quality(docs)
    assert [row.stats.n_words for row in rows.orderBy("doc_id").collect()] == [80, 0]
    assert quality_rules.judge_quality(docs.limit(0)).collect() == []
