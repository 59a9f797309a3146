import hashlib

import pytest
from pyspark.sql import functions as F

from fundlake.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and the path of every node, by lists in memory."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 8 * 8
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
            at[i] = place // 8
        nodes = [sha(*nodes[run : run + 8]) for run in range(0, len(nodes), 8)]
    return nodes[0], paths


def proven(spark, rows, schema="id long, lang string, text string"):
    table = spark.createDataFrame(rows, schema)
    leaves = table.withColumn("leaf", manifest.leaf_hash(F.col("id"), F.col("text")))
    return manifest.prove_rows(leaves, "lang", "id")


@pytest.mark.parametrize("sizes", [[1], [8, 1], [9, 3, 65], [512, 513, 4097]])
def test_paths_and_roots_match_a_tree_in_memory(spark, sizes):
    rows = [(i * 7 % size + 10_000 * g, ["de", None, "É"][g], f"text {i}") for g, size in enumerate(sizes) for i in range(size) if size % 7 or size == 1]
    found = {(row.id, row.text): row for row in proven(spark, rows).collect()}
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    field = lambda value: f"{len(str(value).encode())}:{value}"
    trees = [climb([sha(field(i), field(text)) for i, _, text in sorted(groups[lang], key=lambda r: r[0])]) for lang in order]
    root, above = climb([tree[0] for tree in trees])
    assert len(found) == len(rows)
    for lang, (subroot, paths), top in zip(order, trees, above):
        for (i, _, text), path in zip(sorted(groups[lang], key=lambda r: r[0]), paths):
            row = found[i, text]
            assert (row.subroot, row.root) == (subroot, root)
            assert [(step.before, step.after) for step in row.path] == path + top


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = proven(spark, [(i, "en", "Text") for i in range(20)])
    other = F.when(F.col("id") == 3, manifest.leaf_hash(F.col("id"), F.lit("text"))).otherwise(F.col("leaf"))
    bad = rows.filter(manifest.folded_root(other, F.col("path")) != F.col("root"))
    assert [row.id for row in bad.collect()] == [3]


def test_odd_rows_are_leaves(spark):
    rows = [(1, "a", None), (1, "a", None), (None, None, ""), (None, "a", "x"), (2, "a", "y" * 300_000)]
    found = proven(spark, rows)
    assert found.count() == 5
    assert found.filter(manifest.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == 5
    assert found.select("leaf").distinct().count() == 4


def test_clashing_columns_and_an_empty_table(spark):
    rows = [(1, "a", "x", 5, "r")]
    schema = "id long, lang string, text string, place int, root string"
    found = proven(spark, rows, schema)
    assert found.columns == ["id", "lang", "text", "place", "leaf", "subroot", "root", "path"]
    row = found.first()
    assert (row.place, row.root, row.path) == (5, row.leaf, [])
    assert proven(spark, rows, schema).filter("id > 1").count() == 0
    assert proven(spark, []).collect() == []
