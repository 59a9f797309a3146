"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source gets a target number of words. Its documents are cut into blocks by
a hash, and whole blocks are taken until the target is reached; only the last
block is taken in part. The taken blocks are the exact quotas that a binary tree
splits over the output shards: at each node the blocks are dealt left or right
without replacement, so every shard holds a random share of each source. Shards
then draw disjoint blocks of a permutation of each source and shuffle locally.
All steps are built-in expressions, and equal inputs give equal mixtures.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundlake.llm.columns import text_key, white_words
from fundlake.sources.storage import materialize

#: Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
#: Documents per block, on average, until a source has ``MOST_BLOCKS``; from then on blocks grow.
BLOCK_DOCUMENTS, MOST_BLOCKS = 64, 1 << 16
#: Fewest output shards, and words that a shard holds at most on average.
LEAST_SHARDS, SHARD_WORDS = 16, 20_000_000


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` only."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    Sources are weighted in code-point order, null last. Together they get as
    many words as they hold; a target stops at ``most`` times its source's size
    and the excess goes to the other sources by weight.
    """
    # One row per source: the whole list is an array, filled up like water.
    listed = sizes.agg(
        F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("missing"), "source", "source_size"))).alias("all")
    )
    weight = F.array(*[F.lit(float(w)) for w in weights])
    weighted = F.transform(
        "all",
        lambda s, i: F.struct(
            s["source"].alias("source"), s["source_size"].alias("source_size"),
            weight[i % len(weights)].alias("weight"), (s["source_size"] * float(most)).alias("cap"),
        ),
    )
    total = F.aggregate("all", F.lit(0.0), lambda t, s: t + s["source_size"])
    # Sources reach their cap in the order of cap / weight. The level is the number of
    # words per unit of weight for all that stay below their cap.
    by_cap = F.array_sort(F.transform("w", lambda s: F.struct((s["cap"] / s["weight"]).alias("at"), s["cap"].alias("cap"), s["weight"].alias("weight"))))
    filled = F.aggregate(
        by_cap,
        F.struct(F.col("total").alias("words"), F.aggregate("w", F.lit(0.0), lambda t, s: t + s["weight"]).alias("weight"), F.lit(False).alias("done")),
        lambda left, s: F.when(left["done"] | (s["at"] * left["weight"] > left["words"]), F.struct(left["words"].alias("words"), left["weight"].alias("weight"), F.lit(True).alias("done")))
        .otherwise(F.struct((left["words"] - s["cap"]).alias("words"), (left["weight"] - s["weight"]).alias("weight"), F.lit(False).alias("done"))),
        lambda left: F.when(left["done"], left["words"] / left["weight"]).otherwise(F.lit(float("inf"))),
    )
    levelled = listed.select(weighted.alias("w"), total.alias("total")).select("w", filled.alias("level"))
    return levelled.select(F.explode("w").alias("s"), "level").select(
        "s.source", "s.source_size", F.least(F.col("s.cap"), F.col("level") * F.col("s.weight")).alias("target")
    )


def _in_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` with their ``block``; ``blocks`` has the number of blocks of each source."""
    spot = _uniform(F.col("doc_id"), F.col("text_key"), F.lit("spot"))
    counts = blocks.select(F.col("source").alias("s"), "blocks")
    placed = rows.join(counts, F.col("source").eqNullSafe(F.col("s")))
    return placed.withColumn("block", F.floor(spot * F.col("blocks"))).drop("s", "blocks")


@dataclass(frozen=True)
class MixturePlan:
    """Small tables that say how often each document is taken.

    ``sizes`` has ``doc_id, source, text_key, size`` of every document; ``targets`` the
    ``source_size``, ``target`` and number of ``blocks`` of each source; ``takes`` how
    often all of a block is taken (``whole``) and how many more words are taken from it
    (``part``); ``partly`` the documents of blocks taken in part.
    """

    sizes: DataFrame
    targets: DataFrame
    takes: DataFrame
    partly: DataFrame


def plan_mixture(documents: DataFrame) -> MixturePlan:
    """How often each document is taken; its text is read once and goes nowhere."""
    size = F.size(white_words("text")).cast("long").alias("size")
    sizes = materialize(documents.select("doc_id", "source", text_key().alias("text_key"), size), "sizes")
    sums = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), "sources")
    blocks = sums.select(
        F.col("source").alias("s"), F.least(F.ceil(F.col("documents") / BLOCK_DOCUMENTS), F.lit(MOST_BLOCKS)).cast("long").alias("blocks")
    )
    targets = source_targets(sums.select("source", "source_size"))
    targets = materialize(targets.join(blocks, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "targets")
    placed = _in_blocks(sizes, targets)
    wanted = targets.select(
        F.col("source").alias("s"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long").alias("rounds"),
        F.when(F.col("source_size") > 0, F.col("target") % F.col("source_size")).otherwise(0.0).alias("rest"),
    )
    order = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", F.lit("draw")), "block")
    drawn = placed.groupBy("source", "block").agg(F.sum("size").alias("words"))
    drawn = drawn.withColumn("before", F.sum("words").over(order) - F.col("words"))
    left = F.col("rest") - F.col("before")
    takes = materialize(drawn.join(wanted, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "block",
        (F.col("rounds") + F.when(left >= F.col("words"), 1).otherwise(0)).cast("long").alias("whole"),
        F.when((left > 0) & (left < F.col("words")), left).otherwise(0.0).alias("part"),
    ), "takes")
    return MixturePlan(sizes, targets, takes, materialize(_partly_taken(placed, takes), "partly"))


def _partly_taken(placed: DataFrame, takes: DataFrame) -> DataFrame:
    """``d, t, o`` (doc_id, text_key, source) of the documents that blocks taken in part give:
    their smallest ones, as many as fit. Equal rows are taken together."""
    some = takes.filter("part > 0").select(F.col("source").alias("s"), F.col("block").alias("b"), "part")
    inside = placed.join(some, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    smallest = Window.partitionBy("source", "block").orderBy("size", "text_key", "doc_id")
    fitting = inside.withColumn("words", F.sum("size").over(smallest)).filter(F.col("words") <= F.col("part"))
    return fitting.select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), F.col("source").alias("o")).distinct()


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """``shard, source, quota``: block quotas dealt over ``2 ** levels`` shards.

    ``quotas`` has ``source, quota``. Each tree node deals its blocks to two
    equal halves, one by one without replacement, which draws the left half's
    quotas from the multivariate hypergeometric distribution. Every block lands
    in exactly one shard.
    """
    node = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "quota"))).alias("each")).withColumn("shard", F.lit(0).cast("long"))
    for level in range(levels):
        total = F.aggregate("each", F.lit(0).cast("long"), lambda t, q: t + q["quota"])

        def deal(state: Column, q: Column) -> Column:
            drawn = F.aggregate(
                F.when(q["quota"] > 0, F.sequence(F.lit(1).cast("long"), q["quota"])).otherwise(F.array().cast("array<bigint>")),
                F.struct(state["left"].alias("left"), state["total"].alias("total")),
                lambda s, i: F.struct(
                    (s["left"] - F.when(_uniform(F.col("shard"), F.lit(level), q["source"], i) * s["total"] < s["left"], 1).otherwise(0)).cast("long").alias("left"),
                    (s["total"] - 1).alias("total"),
                ),
            )
            return F.transform(
                F.array(drawn),
                lambda d: F.struct(
                    d["left"].alias("left"), d["total"].alias("total"),
                    F.concat(state["got"], F.array(state["left"] - d["left"])).alias("got"),
                ),
            )[0]

        start = F.struct(
            F.floor(F.col("total") / 2).cast("long").alias("left"), F.col("total").alias("total"), F.array().cast("array<bigint>").alias("got")
        )
        node = node.withColumn("total", total).withColumn("got", F.aggregate("each", start, deal, lambda s: s["got"]))
        half = lambda right: F.transform(
            "each", lambda q, i: F.struct(q["source"].alias("source"), (q["quota"] - F.col("got")[i] if right else F.col("got")[i]).alias("quota"))
        )
        node = node.select(
            F.explode(F.array(F.struct((F.col("shard") * 2).alias("shard"), half(False).alias("each")), F.struct((F.col("shard") * 2 + 1).alias("shard"), half(True).alias("each")))).alias("n")
        ).select("n.shard", "n.each")
    return node.select("shard", F.explode("each").alias("q")).select("shard", "q.source", "q.quota").filter("quota > 0")


def draw_blocks(takes: DataFrame, shards: int) -> DataFrame:
    """``source, block, copy, shard`` for every time a block is taken, wholly or in part."""
    levels = max(0, math.ceil(math.log2(max(shards, 1))))
    times = takes.select("source", "block", (F.col("whole") + F.when(F.col("part") > 0, 1).otherwise(0)).alias("times"), "whole")
    copies = times.filter("times > 0").select("source", "block", "whole", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy"))
    quotas = copies.groupBy("source").agg(F.count("*").alias("quota"))
    split = materialize(split_quotas(quotas, levels), "quotas")
    dealt = Window.partitionBy("source").orderBy("shard")
    ranges = split.withColumn("last", F.sum("quota").over(dealt)).select(F.col("source").alias("s"), "shard", "last", (F.col("last") - F.col("quota")).alias("first"))
    permuted = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", "copy", F.lit("deal")), "block", "copy")
    ranked = copies.withColumn("rank", F.row_number().over(permuted) - 1)
    return ranked.join(
        ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    ).select("source", "block", "copy", (F.col("copy") > F.col("whole")).alias("partly"), "shard")


def _shards(plan: MixturePlan) -> int:
    """Output shards for the mixture, in proportion to its words."""
    words = plan.targets.agg(F.sum("target")).first()[0] or 0
    return max(LEAST_SHARDS, 1 << math.ceil(math.log2(max(words / SHARD_WORDS, 1))))


def _drawn(rows: DataFrame, plan: MixturePlan, shards: int) -> DataFrame:
    """``rows`` (``doc_id, source, text_key`` and others) with ``draws``: ``copy, shard`` of each time they are taken.

    Joins only the small tables of the plan, so that rows with texts stay where they are.
    """
    blocks = draw_blocks(plan.takes, shards).groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.struct("copy", "shard", "partly"))).alias("all")
    )
    blocks = materialize(blocks.select(F.col("source").alias("s"), F.col("block").alias("b"), "all"), "blocks")
    drawn = _in_blocks(rows, plan.targets).join(
        blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left"
    ).join(
        plan.partly, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")) & F.col("source").eqNullSafe(F.col("o")), "left"
    )
    mine = F.filter(F.coalesce("all", F.array().cast("array<struct<copy:bigint,shard:bigint,partly:boolean>>")), lambda x: ~x["partly"] | F.col("t").isNotNull())
    draws = F.transform(mine, lambda x: F.struct(x["copy"].alias("copy"), x["shard"].alias("shard")))
    return drawn.select(*[F.col(name) for name in rows.columns], draws.alias("draws"))


def taken_documents(documents: DataFrame, shards: int | None = None) -> DataFrame:
    """Per document ``doc_id, size, source_size, target, taken, shards``: the words the mixture takes of it.

    Sizes count words between white space, none for null. Whole documents are
    taken, at most three times each; a source's taken words fall short of its
    target by less than its smallest document left out of its last block, or by less
    than the copies of that document where its row is repeated.
    """
    plan = plan_mixture(documents)
    known = plan.targets.select(F.col("source").alias("k"), "source_size", "target")
    drawn = _drawn(plan.sizes, plan, shards or _shards(plan))
    return drawn.join(known, F.col("source").eqNullSafe(F.col("k"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("draws")).alias("taken"), F.col("draws.shard").alias("shards"),
    )


def mix_sources(documents: DataFrame, shards: int | None = None) -> DataFrame:
    """The mixture itself: the columns of ``documents``, then ``mix_copy, mix_shard``.

    A document that is taken twice has two rows. Rows of a shard lie together in
    a random order. Without ``shards``, there are as many as the mixture's words ask
    for. Columns of these names in the input are replaced.
    """
    plan = plan_mixture(documents)
    shards = shards or _shards(plan)
    here = documents.select("doc_id", "source", text_key().alias("text_key"), F.struct("*").alias("document"))
    rows = _drawn(here, plan, shards).select("doc_id", "text_key", "document", F.explode("draws").alias("draw"))
    names = [name for name in documents.columns if name not in ("mix_copy", "mix_shard")]
    shuffled = rows.repartitionById(shards, F.col("draw.shard").cast("int")).sortWithinPartitions(
        "draw.shard", F.xxhash64("doc_id", "text_key", "draw.copy", F.lit("order"))
    )
    return shuffled.select(
        *[F.col("document")[name].alias(name) for name in names],
        F.col("draw.copy").alias("mix_copy"), F.col("draw.shard").alias("mix_shard"),
    )
