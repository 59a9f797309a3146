import itertools
import random

from fundlake.llm import spelling
from tests.llm.helpers import documents


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def grouped(spark, counts: dict[str, int]) -> list[tuple]:
    return [tuple(row) for row in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()]


def test_variants_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 6))) for _ in range(250)}
    counts = {word: draw.choice([3, 3, 4, 6, 9, 13, 40]) for word in sorted(words)}
    rows = grouped(spark, counts)
    assert len(rows) == len(counts) and set(rows) == expected(counts)


def test_very_long_words_take_few_levels(spark):
    base = "".join(random.Random(2).choice("xyz") for _ in range(5000))
    words = [base, base[:4000] + base[4001:], base[:33] + "a" + base[34:], base + "q", "q" + base, base[:64] + "a" + base[64:], "a" * 70, "a" * 71]
    counts = {word: 3 + i for i, word in enumerate(words)}
    assert set(grouped(spark, counts)) == expected(counts)
    assert len(spelling._depths(5001)) < 45


def test_forms_lead_to_a_root_and_ties_go_to_the_first_word(spark):
    counts = {"table": 100, "tabel": 3, "tabl": 20, "tab": 4, "cabln": 50, "cablm": 50, "cabl": 5}
    rows = {row[0]: row for row in grouped(spark, counts)}
    assert rows["tab"][1:3] == ("tabl", "table")
    assert rows["cabl"][1] == "cablm"
    assert rows["tabel"][1:3] == ("tabl", "table")


def test_letter_runs_of_odd_texts(spark):
    docs = documents(spark, ["Éa ÉA x9y", None, "", "×Straße÷Ā", "a" * 50_000])
    runs = sorted((row.doc_id, row.word) for row in spelling.letter_runs(docs).collect())
    assert runs == [(0, "x"), (0, "y"), (0, "Éa"), (0, "Éa"), (3, "×straße÷"), (4, "a" * 50_000)]


def test_vocabulary_counts_repeated_rows_and_may_be_empty(spark):
    docs = documents(spark, ["Words words", "worde"]).unionAll(documents(spark, ["Words words"]))
    found = spelling.vocabulary(spelling.letter_runs(docs))
    assert [tuple(row) for row in found.collect()] == [("words", 4)]
    assert spelling.group_variants(found.limit(0)).collect() == []
