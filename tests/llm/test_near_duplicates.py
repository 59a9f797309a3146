import random
from itertools import combinations

import pytest

from fundlake.llm import near_duplicates as nd
from fundlake.llm.components import connected_components
from tests.llm.helpers import documents, prose


def changed(text, *places):
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def similarity(a, b, least=0.8):
    x = nd.words_of(a)
    return nd.aligned_similarity(nd.places_of(x), len(x), nd.words_of(b), least)


def common_words(a: list[str], b: list[str]) -> int:
    """Longest common subsequence by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignment_counts_common_words_in_order():
    draw = random.Random(3)
    for _ in range(300):
        a = [draw.choice("abcdefgh") for _ in range(draw.randint(1, 40))]
        b = [x for x in a if draw.random() > 0.06]
        for _ in range(draw.randint(0, 3)):
            b.insert(draw.randint(0, len(b)), draw.choice("abcdxyz"))
        if b:
            common = common_words(a, b)
            exact = common / (len(a) + len(b) - common)
            found = similarity(" ".join(a), " ".join(b))
            assert found == pytest.approx(exact) if exact >= 0.8 else found < 0.8
    halves = prose(1, 200).split()
    assert similarity(prose(1, 200), " ".join(halves[100:] + halves[:100])) < 0.8
    assert similarity("one " * 20_000, "one " * 20_000) == 1.0


@pytest.fixture(scope="module")
def copies(spark):
    base, other = prose(1, 200), prose(2, 200)
    texts = [base, base, changed(base, 20), changed(base, 150), other, changed(other, 3), prose(3, 100), None, "", "...", "one two", "ONE two!"]
    docs = documents(spark, texts)
    return texts, docs, {r.doc_id: r for r in nd.duplicate_classes(docs).collect()}


def test_classes_are_those_of_all_similar_pairs(spark, copies):
    texts, _, found = copies
    classes = {i: i for i in range(len(texts))}
    for a, b in combinations(range(len(texts)), 2):
        if (texts[a] or "") == (texts[b] or "") or (nd.words_of(texts[a]) and similarity(texts[a], texts[b]) >= 0.8):
            low, high = sorted((classes[a], classes[b]))
            classes = {k: low if v == high else v for k, v in classes.items()}
    assert {i: r.class_id for i, r in found.items()} == classes
    assert {i for i, r in found.items() if r.kept} == set(classes.values())


def test_one_document_of_each_class_stays(spark, copies):
    _, docs, found = copies
    left = nd.drop_near_duplicates(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in left) == sorted({r.class_id for r in found.values()})


def test_a_large_group_of_different_near_copies_is_one_class(spark):
    base = prose(4, 300)
    docs = documents(spark, [changed(base, i) for i in range(150)] + [prose(100 + i, 50) for i in range(20)])
    found = nd.duplicate_classes(docs).collect()
    assert {r.class_size for r in found if r.doc_id < 150} == {150}
    assert all(r.class_size == 1 for r in found if r.doc_id >= 150)


def test_copies_that_resemble_one_original_but_not_one_another_are_one_class(spark):
    original, draw = prose(5, 400), random.Random(5)
    # Made-up copies, each with 6 to 10 words in a hundred changed to words of its own.
    copies = []
    for number in range(300):
        words = original.split()
        for place in draw.sample(range(400), draw.randint(24, 40)):
            words[place] = f"other{number}x{place}"
        copies.append(" ".join(words))
    assert all(similarity(original, text) >= 0.8 for text in copies)
    assert sum(similarity(copies[0], text) >= 0.8 for text in copies) < 100
    classes = nd.duplicate_classes(documents(spark, [*copies, original])).collect()
    assert max(r.class_size for r in classes) >= 285


def test_near_copies_of_short_texts_are_found(spark):
    # Made-up pairs: every text with two of its 50 or 60 words changed.
    texts = [text for i in range(100) for text in (prose(i, 50 + i % 2 * 10), changed(prose(i, 50 + i % 2 * 10), 11 + i % 20, 38))]
    found = {r.doc_id: r.class_id for r in nd.duplicate_classes(documents(spark, texts)).collect()}
    assert sum(found[2 * i] == found[2 * i + 1] for i in range(100)) >= 95
    assert len(set(found.values())) >= 100


@pytest.mark.parametrize("block_words", [nd.BLOCK_WORDS, 500])
def test_all_texts_of_a_large_bucket_are_compared(spark, monkeypatch, block_words):
    monkeypatch.setattr(nd, "BLOCK_WORDS", block_words)
    # Made-up texts: 30 pairs of near copies and a group of 20, which share one bucket and no other.
    texts = [text for i in range(30) for text in (prose(i, 60), changed(prose(i, 60), 5, 40))]
    texts += [changed(prose(99, 60), i) for i in range(20)]
    docs = documents(spark, texts)
    keys = {r.doc_id: r.text_id for r in docs.select("doc_id", nd.text_key().alias("text_id")).collect()}
    rows = [(keys[i], 60, [7, *range(100 * i + 100, 100 * i + 115)], [i % 5] * nd.SUMMED) for i in range(len(texts))]
    sketched = spark.createDataFrame(rows, "text_id string, words int, buckets array<long>, summary array<int>")
    links = nd.similar_texts(sketched, docs)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert links.count() == links.distinct().count()
    assert all(found[keys[2 * i]] == found[keys[2 * i + 1]] for i in range(30))
    assert len({found[keys[i]] for i in range(60, 80)}) == 1
    assert len(set(found.values())) == 31


def test_empty_table(spark):
    assert nd.duplicate_classes(documents(spark, ["a"]).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200}
