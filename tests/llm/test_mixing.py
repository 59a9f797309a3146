from collections import Counter

import pytest

from fundlake.llm import mixing
from tests.llm.helpers import documents, prose


def targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what exceeds a cap is shared again until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 5, None: 300}, {"z": 7}, {"a": 0, "b": 10}, {str(i): 10 * i + 1 for i in range(12)}])
def test_targets_match_resharing_by_hand(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert found == pytest.approx(targets(sizes))


def test_taken_words_meet_the_targets_and_shards_hold_each_copy_once(spark):
    texts = [prose(i, 5 + i % 40) for i in range(600)] + [None, "", " "]
    docs = documents(spark, texts, source={i: ("a", "b", "c", None)[0 if i % 3 else i % 4] for i in range(603)})
    rows = mixing.taken_documents(docs).collect()
    again = mixing.taken_documents(docs.repartition(3)).collect()
    assert sorted((r.doc_id, r.taken, r.shards) for r in rows) == sorted((r.doc_id, r.taken, r.shards) for r in again)
    assert len(rows) == 603 and all(r.size == len((texts[r.doc_id] or "").split()) for r in rows)
    assert all(r.taken <= 3 * r.size for r in rows)
    sources = {r.doc_id: r.source for r in docs.collect()}
    for source in {"a", "b", "c", None}:
        mine = [r for r in rows if sources[r.doc_id] == source]
        if mine:
            assert 0 <= mine[0].target - sum(r.taken for r in mine) <= 45
    mixed = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert mixed == Counter({r.doc_id: len(r.shards) for r in rows if r.shards})


def test_splitting_keeps_every_block(spark):
    quotas = {"a": 37, "b": 1, None: 12}
    split = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source string, quota bigint"), 3).collect()
    assert {s: sum(r.quota for r in split if r.source == s) for s in quotas} == quotas
    per_shard = Counter()
    for r in split:
        per_shard[r.shard] += r.quota
    assert max(per_shard.values()) - min(per_shard.values()) <= 1


def test_empty_table(spark):
    assert mixing.taken_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_a_large_block_fills_its_part_with_its_smallest_documents(spark):
    sizes = spark.range(100_000).selectExpr("id as doc_id", "'a' as source", "cast(id as string) as text_key", "id % 50 + 1 as size", "0L as block")
    takes = spark.createDataFrame([("a", 0, 0, 9000.0)], "source string, block bigint, whole bigint, part double")
    taken = mixing._partly_taken(sizes, takes).join(sizes.withColumnRenamed("doc_id", "d"), "d").agg({"size": "sum", "d": "count"}).first()
    assert 8997 <= taken["sum(size)"] <= 9000
    assert taken["count(d)"] == 2000 + 2000 + 1000


def test_repeated_rows_and_clashing_columns(spark):
    docs = documents(spark, [prose(i, 20) for i in range(40)]).selectExpr("*", "'x' as text_key", "1 as size", "2 as block", "3 as mix_copy")
    mixed = mixing.mix_sources(docs.union(docs))
    assert mixed.columns == [*docs.columns[:-1], "mix_copy", "mix_shard"]
    assert mixed.count() == 80 and mixed.filter("size = 1 and text_key = 'x'").count() == 80


def test_shards_follow_the_number_of_words(spark):
    plan = lambda words: mixing.MixturePlan(None, spark.createDataFrame([("a", words)], "source string, target double"), None, None)
    assert mixing._shards(plan(10.0)) == 16
    assert mixing._shards(plan(1e12)) == 65536
