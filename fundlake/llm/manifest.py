"""A Merkle tree over a table, with a proof for every row.

A row's leaf is the SHA-256 of its columns. Leaves are put in order within their
group; while a group has several nodes, every eight consecutive ones hash to their
parent. The roots of the groups, in order, form one more tree, whose root stands for
the whole table. A row is checked against that root with its proof alone: the
siblings on its path.

Levels are kept as text. A block of 512 leaves is one string of their 64-digit
hashes, so a fixed-width substring holds the children of a parent, and what stands
beside a node in it are its siblings. Blocks hash on their own up to one node each;
these nodes are the leaves of the next, 512 times smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.sources.storage import materialize

DIGITS = 64
CHILDREN = 8
#: Levels that a block spans; a block has CHILDREN ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3
BLOCK = CHILDREN**BLOCK_LEVELS
_RUN = CHILDREN * DIGITS


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of a row: each column as ``-`` if null, else its length in bytes, ``:`` and its text."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``place``, their number from 0 in their tree by ``order``, and the tree's ``count``.

    Rows are dealt to tasks in ranges and numbered there; only the counts of the
    ranges are added up.
    """
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    number = F.monotonically_increasing_id()
    rows = materialize(rows.withColumn("number", number).withColumn("range", F.shiftright("number", 33)), "leaves")
    ranges = rows.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("count"))
    return rows.join(ranges, ["tree", "range"]).withColumn("place", F.col("number") + F.col("shift")).drop("number", "range", "shift")


def _parents(level: Column) -> Column:
    """The next level of a block as one string: the hash of every eight nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / _RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * _RUN + 1, F.lit(_RUN)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, block, count, members, level0`` to ``level3``: one row per block of nodes, with its levels.

    ``nodes`` has ``tree, place, count, hash, row``. A tree that fits into one block
    stops at its root; its further levels repeat it.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "hash", "row"))).alias("members")
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "count").agg(members)
    blocks = blocks.withColumn("level0", F.array_join("members.hash", "").cast("binary"))
    for level in range(BLOCK_LEVELS):
        below = F.col(f"level{level}")
        finished = (F.col("count") <= BLOCK) & (F.length(below) == DIGITS)
        blocks = blocks.withColumn(f"level{level + 1}", F.when(finished, below).otherwise(_parents(below)))
    return materialize(blocks, "blocks")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all rounds, lowest first, and the roots of the trees: ``tree, root``."""
    rounds = []
    while True:
        blocks = _blocks(nodes)
        rounds.append(blocks)
        top = F.col(f"level{BLOCK_LEVELS}").cast("string")
        if blocks.filter(F.col("count") > BLOCK).isEmpty():
            return rounds, blocks.select("tree", top.alias("root"))
        nodes = blocks.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("count") / BLOCK).alias("count"), top.alias("hash"),
            F.lit(None).cast("int").alias("row"),
        )


def _siblings() -> Column:
    """What stands before and after a node on each level of its block."""
    steps = []
    for level in range(BLOCK_LEVELS):
        nodes, at = F.col(f"level{level}"), F.floor(F.col("member.place") % BLOCK / CHILDREN**level).cast("int")
        first = F.floor(at / CHILDREN).cast("int") * _RUN
        before = F.substring(nodes, first + 1, at * DIGITS - first)
        after = F.substring(nodes, (at + 1) * DIGITS + 1, first + _RUN - (at + 1) * DIGITS)
        step = F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))
        # Only a tree within one block can end below the block's top.
        steps.append(F.when((F.col("count") > BLOCK) | (F.length(nodes) > DIGITS), step))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, place, hash, row, root, path`` of the nodes of the first round.

    ``above`` has ``tree, root, path`` of the trees' roots.
    """
    keys = ["tree"]
    for blocks in reversed(rounds):
        below = blocks.join(above, keys).withColumn("member", F.explode("members"))
        nodes = below.select("tree", "member.*", "root", F.concat(_siblings(), "path").alias("path"))
        above, keys = nodes.select("tree", F.col("place").alias("block"), "root", "path"), ["tree", "block"]
    return nodes


def prove_rows(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Every row of ``leaves`` with ``subroot``, ``root`` and ``path``.

    ``leaves`` has a column ``leaf`` (see ``leaf_hash``) beside ``group``, ``order`` and
    any others. Groups follow each other by the bytes of their text, null first, and
    rows by ``order``, null first, then by leaf; equal rows are leaves of their own.
    ``path`` lists the siblings from the leaf up to the root as ``before, after``. Columns
    of these three names are replaced. An empty table has no rows and no root.
    """
    leaves = leaves.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("key"), F.col("leaf").alias("hash"), F.struct("*").alias("row"))
    rounds, subroots = _climb(_placed(rows, ["key", "hash"]))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("hash"), F.struct("tree", "root").alias("row"))
    group_rounds, roots = _climb(_placed(groups, ["key"]))
    roots = roots.withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    named = materialize(_descend(group_rounds, roots), "subroots").select(
        F.col("row.tree").alias("tree"), F.struct(F.col("row.root").alias("subroot"), "root").alias("root"), "path"
    )
    return _descend(rounds, named).select("row.*", "root.subroot", "root.root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def proof_hash(path: Column) -> Column:
    """One SHA-256 for all siblings of a path, from the leaf up and left to right."""
    steps = F.transform(path, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)
