"""Spelling variants: words one letter apart, grouped under their most frequent form.

The vocabulary is a trie held as a table of edges. Every word walks down the trie
beside its own letters, as a state (word, node, position, edits); one join a level
moves all states one edge on. A state that has used its one edit only goes on along
equal letters, and one that ends with its node and its word names a neighbour.

One edit leaves the first or the second half of a word whole. So there are two tries,
of the words and of the words read backwards, and a word enters each at the node of
its unchanged half: no node near a root is crossed by the whole vocabulary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import whole_text
from fundlake.sources.storage import materialize

LEAST_LETTERS, LEAST_TIMES = 5, 3
#: A form is at least so many times as frequent as its variant.
FORM_FACTOR = 2
#: Edges hold one letter down to this depth; below it, each level doubles the depth.
SINGLE_LETTERS = 32
#: First letter of the nodes of the trie of words read forwards, and of those read backwards.
_FORWARDS, _BACKWARDS = ">", "<"


def letter_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, word``: every run of letters of every text, A to Z in lower case.

    Letters are a to z and the accented ones of Latin-1. A null text has none.
    """
    lower = F.translate(whole_text(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select("doc_id", F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word"))
    return words.filter("word != ''")


def vocabulary(words: DataFrame, letters: int = LEAST_LETTERS, times: int = LEAST_TIMES) -> DataFrame:
    """``word, n``: the words of at least ``letters`` letters that occur at least ``times`` times."""
    counts = words.filter(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= times)


def _depths(longest: int) -> list[int]:
    """Depths of the levels of the trie, the last one at or below the longest word's end."""
    depths = list(range(min(longest, SINGLE_LETTERS) + 1))
    while depths[-1] < longest:
        depths.append(2 * depths[-1])
    return depths


def _edges(read: DataFrame, depths: list[int]) -> DataFrame:
    """``level, node, label, ends``: edges of the trie, and whether a word ends with them."""
    size = F.length("letters")
    levels = [
        F.when(size > depth, F.struct(
            F.lit(level).alias("level"),
            F.concat("side", F.substring("letters", 1, depth)).alias("node"),
            F.substring("letters", depth + 1, below - depth).alias("label"),
            (size <= below).alias("ends"),
        ))
        for level, (depth, below) in enumerate(zip(depths, depths[1:]))
    ]
    edges = read.select(F.explode(F.filter(F.array(*levels), lambda edge: edge.isNotNull())).alias("edge")).select("edge.*")
    return edges.groupBy("level", "node", "label").agg(F.max("ends").alias("ends"))


def _entries(read: DataFrame, depths: list[int]) -> DataFrame:
    """Every word at the deepest node that its first half reaches."""
    # A word of two letters may end where its half does, so it starts at the root.
    half = F.when(F.length("letters") > 2, F.floor(F.length("letters") / 2)).otherwise(0)
    level = reduce(lambda found, at: F.when(half >= at[1], at[0]).otherwise(found), enumerate(depths), F.lit(0))
    depth = F.element_at(F.array(*[F.lit(depth) for depth in depths]), F.col("level") + 1)
    return read.withColumn("level", level).select(
        "level", "letters", F.concat("side", F.substring("letters", F.lit(1), depth)).alias("node"),
        depth.alias("position"), F.lit(0).alias("edits"),
    )


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further.

    An edge equal to the next letters costs nothing. Other edges cost the edit: a letter
    replaced by a later one, or a letter of the word left out. The opposite edits are
    found from the other word of a pair.
    """
    size = F.length("label")
    ahead = [F.substring(F.col("letters"), F.col("position") + 1, size + more) for more in (0, 1)]
    same = F.col("label") == ahead[0]
    moves = states.join(edges, "node").select(
        "letters", "node", "label", "ends", "position", "edits", same.alias("same"),
        (~same & (F.col("edits") == 0) & (F.length(ahead[0]) == size) & (F.col("label") > ahead[0])
         & (F.levenshtein("label", ahead[0], 1) == 1)).alias("replaced"),
        (~same & (F.col("edits") == 0) & (F.length(ahead[1]) == size + 1)
         & (F.levenshtein("label", ahead[1], 1) == 1)).alias("shortened"),
    ).filter("same or replaced or shortened")
    taken = F.filter(
        F.array(F.when(F.col("same") | F.col("replaced"), 0), F.when(F.col("shortened"), 1)), lambda extra: extra.isNotNull()
    )
    return moves.withColumn("extra", F.explode(taken)).select(
        "letters", F.concat("node", "label").alias("node"), (F.col("position") + size + F.col("extra")).alias("position"),
        F.when(F.col("same"), F.col("edits")).otherwise(1).alias("edits"), "ends",
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of words that one inserted, deleted or replaced letter sets apart.

    ``words`` has distinct words in a column ``word``. Each pair comes in both orders.
    """
    longest = words.agg(F.max(F.length("word"))).first()[0]
    if not longest:
        return words.select("word", F.col("word").alias("near")).limit(0)
    both = words.select(F.explode(F.array(
        F.struct(F.lit(_FORWARDS).alias("side"), F.col("word").alias("letters")),
        F.struct(F.lit(_BACKWARDS).alias("side"), F.reverse("word").alias("letters")),
    )).alias("read")).select("read.*")
    depths = _depths(longest)
    edges = materialize(_edges(both, depths), "trie-edges", "level")
    entries = materialize(_entries(both, depths), "trie-entries", "level")
    walking, found = None, []
    for level in range(len(depths) - 1):
        states = entries.filter(F.col("level") == level).drop("level")
        if walking is not None:
            states = states.unionByName(walking)
        moved = materialize(_step(states, edges.filter(F.col("level") == level).drop("level")), "trie-states")
        # A last letter that is left over is the one edit.
        edits = F.col("edits") + F.length("letters") - F.col("position")
        found.append(moved.filter(F.col("ends") & (edits == 1)).select("letters", "node"))
        walking = moved.drop("ends")
    other = F.substring("node", 2, longest)
    pairs = reduce(DataFrame.union, found).select(F.explode(
        F.when(F.col("node").startswith(_FORWARDS), _both_ways(F.col("letters"), other))
        .otherwise(_both_ways(F.reverse("letters"), F.reverse(other)))
    ).alias("pair"))
    return pairs.select("pair.*").distinct()


def _both_ways(a: Column, b: Column) -> Column:
    return F.array(F.struct(a.alias("word"), b.alias("near")), F.struct(b.alias("word"), a.alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of a word lead in the end.

    ``forms`` has ``word, form``. Every round doubles the steps that a word has gone.
    """
    gone = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = gone.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = materialize(gone.join(further, "root", "left").select("word", "root", "next"), "roots")
        if ahead.filter("next is not null").isEmpty():
            return gone
        gone = ahead.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame) -> DataFrame:
    """Every word with its more frequent form, and the root that its forms lead to.

    ``words`` has distinct ``word`` and their frequency ``n``. Returns ``word, form,
    root, n, n_near, form_n``: ``form`` is the most frequent word one letter away
    (ties: first in code-point order) if it is at least twice as frequent, else null;
    ``n_near`` counts the words one letter away. A word without a form is its own root.
    No words give no rows.
    """
    words = materialize(words.select("word", "n"), "vocabulary")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    formed = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    judged = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.order")).alias("form_n"),
    ), "variants")
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
