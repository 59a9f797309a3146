"""Near-duplicate documents with Order MinHash sketches and banded alignment.

A text is read as its sequence of five-word shingles, each labelled with how
often it occurred before. Every hash function samples the lowest few labelled
shingles and hashes them in text order, so two texts share a bucket when they
share the same passages in the same order. The words of texts that meet in a
bucket are aligned within the band that the wanted similarity allows, and
connected pairs form one class.

Inside a bucket every text is compared with its most central text first, so
copies that each resemble one original, but not one another, meet it. Classes are
then drawn over all buckets. Where texts of several classes are left in a bucket,
each of them is compared with all those of other classes, so no two texts that share
a bucket go unjudged. Word counts rule out most of these pairs before the words are
aligned. Large buckets are dealt out in blocks, each pair of blocks on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import small_batches, text_key
from fundlake.llm.components import connected_components
from fundlake.sources.storage import materialize

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Sketch functions, and shingles that each one samples.
SKETCHES, SAMPLED = 16, 2
#: Numbers that sum up the shingles of a text, to find the centre of a bucket.
SUMMED = 16
#: Numbers that the words of a text are counted in, to rule out pairs with too few common words.
COUNTED = 64
#: Words of the texts in one block of a bucket, about; two blocks are in memory at once.
BLOCK_WORDS = 200_000

_NOT_WORD = re.compile(r"\W+")
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the occurrence-labelled shingles of a text, in text order.

    Words are runs of letters, digits and underscores, in lower case. A text of
    fewer than five words is one shingle; a text without words has none.
    """
    plain = _NOT_WORD.sub(" ", (text or "").lower()).strip()
    if not plain:
        return np.empty(0, dtype=np.uint64)
    letters = np.frombuffer(plain.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(letters == 32) + 1))
    lengths = np.diff(np.append(starts, len(letters) + 1))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)[: len(letters)]
    powers = np.cumprod(np.full(int(lengths.max()), _A, dtype=np.uint64))
    words = _mix(np.add.reduceat(letters.astype(np.uint64) * powers[place], starts))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    found = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        found = found * _A + words[i : i + count]
    found = _mix(found)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if first.all():
        return found
    runs = np.flatnonzero(first)
    times = np.arange(count) - np.repeat(runs, np.diff(np.append(runs, count)))
    found[order] = np.where(times > 0, _mix(ranked + times.astype(np.uint64) * _A), ranked)
    return found


def order_sketch(found: np.ndarray) -> np.ndarray:
    """One bucket per sketch function: the lowest shingles under it, hashed in text order."""
    if not len(found):
        return np.empty(0, dtype=np.int64)
    buckets = np.arange(1, SKETCHES + 1, dtype=np.uint64) * _A
    for number, multiplier in enumerate(_MULTIPLIERS):
        if len(found) > SAMPLED:
            lowest = np.sort(np.argpartition(found * multiplier, SAMPLED)[:SAMPLED])
        else:
            lowest = np.arange(len(found))
        for shingle in found[lowest]:
            buckets[number : number + 1] = _mix(buckets[number : number + 1] * _A + shingle)
    return buckets.view(np.int64)


def summary(found: np.ndarray) -> np.ndarray:
    """Signed counts of the shingles by hash; their distances follow the number of shingles that differ."""
    signs = 1.0 - 2.0 * ((found >> np.uint64(40)) & np.uint64(1)).astype(float)
    return np.bincount((found >> np.uint64(41)).astype(np.int64) % SUMMED, weights=signs, minlength=SUMMED).astype(np.int32)


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and underscores of a text, in lower case."""
    return _NOT_WORD.sub(" ", (text or "").lower()).split()


def places_of(words: list[str]) -> dict[str, int]:
    """For every word the set of its places, as the bits of a number."""
    places: dict[str, int] = {}
    for place, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << place
    return places


def aligned_similarity(places: dict[str, int], size: int, words: list[str], least: float = LEAST_SIMILARITY) -> float:
    """Words that align in order, as a share of all words of both texts.

    ``places`` are those of the ``size`` words of one text, ``words`` the other text.
    The longest common subsequence is counted a row at a time, all of a row's places
    at once. Only places within the band that ``least`` allows are aligned, so values
    below ``least`` may be too low.
    """
    total = size + len(words)
    if not size or not words:
        return float(total == 0)
    known = sum(map(places.__contains__, words))
    if known < least * (total - known):
        return 0.0
    reach = int(total * (1 - least) / (1 + least)) + 1
    band, all_places = (1 << 2 * reach + 1) - 1, (1 << size) - 1
    free = all_places
    for at, word in enumerate(words):
        here = free & places.get(word, 0) & (band << at - reach if at > reach else band >> reach - at)
        if here:
            free = ((free + here) | (free - here)) & all_places
    aligned = size - free.bit_count()
    return aligned / (total - aligned)


def _sketched(text: str) -> Column:
    small_batches()

    @F.pandas_udf("words int, buckets array<long>, summary array<int>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shingles(text) for text in texts]
            yield pd.DataFrame(
                {
                    "words": [len(words_of(text)) for text in texts], "buckets": [order_sketch(x) for x in found],
                    "summary": [summary(x) for x in found],
                }
            )

    return sketch(text)


def _similar(least: float):
    small_batches()

    @F.pandas_udf("boolean")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            last, places, size = None, {}, 0
            verdicts = []
            for a, b in zip(left, right):
                if a != last:
                    words = words_of(a)
                    last, places, size = a, places_of(words), len(words)
                verdicts.append(aligned_similarity(places, size, words_of(b), least) >= least)
            yield pd.Series(verdicts, dtype=bool)

    return judge


def _crowded(groups: DataFrame) -> DataFrame:
    """``groups`` less the buckets of one text, with ``off``, how far each text is from the bucket's centre."""
    sums = [F.sum(F.col("summary")[i]).alias(f"sum{i}") for i in range(SUMMED)]
    centres = groups.groupBy("bucket").agg(F.count("*").alias("crowd"), *sums).filter("crowd > 1")
    off = reduce(Column.__add__, [F.pow(F.col("summary")[i] - F.col(f"sum{i}") / F.col("crowd"), 2) for i in range(SUMMED)])
    return groups.join(centres, "bucket").select("bucket", "text_id", "words", off.alias("off"))


def _unjudged(crowded: DataFrame, heads: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts of buckets in which several classes are left, by the blocks to compare: ``low, high``.

    A text comes once for every pair of blocks that its own ``block`` is part of. Texts of
    the class of the bucket's head are not compared with one another, so their blocks only
    meet those of other texts. The head has met its whole bucket.
    """
    others = crowded.join(heads.select("bucket", "head"), "bucket").filter("text_id != head")
    of_head = classes.select(F.col("text_id").alias("head"), F.col("class").alias("main"))
    placed = others.join(classes, "text_id", "left").join(of_head, "head", "left").select(
        "bucket", "text_id", "words", F.coalesce("class", "text_id").alias("class"), F.coalesce("main", "head").alias("main"),
    )
    placed = materialize(placed, "placed-texts")
    apart = F.col("class") != F.col("main")
    sizes = placed.groupBy("bucket").agg(
        F.min("class").alias("least"), F.max("class").alias("most"),
        F.sum(F.when(apart, F.col("words")).otherwise(0)).alias("apart_words"), F.sum("words").alias("all_words"),
    ).filter("least != most")
    n_apart = F.ceil(F.col("apart_words") / BLOCK_WORDS)
    n_main = F.when(F.col("all_words") > BLOCK_WORDS, F.ceil((F.col("all_words") - F.col("apart_words")) / BLOCK_WORDS)).otherwise(0)
    spread = F.xxhash64("text_id", "bucket")
    counted = placed.join(sizes.select("bucket", n_apart.alias("n_apart"), n_main.alias("n_main")), "bucket")
    own = F.when(apart, F.pmod(spread, "n_apart")).when(F.col("n_main") > 0, F.col("n_apart") + F.pmod(spread, F.greatest("n_main", F.lit(1))))
    partners = F.when(apart, F.col("n_apart") + F.col("n_main")).otherwise(F.col("n_apart"))
    blocks = counted.select("bucket", "text_id", "class", F.coalesce(own, F.lit(0)).alias("block"), partners.alias("partners"))
    met = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
    return met.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "text_id", F.col("class").alias("of_class"))


def _links_between_classes(texts: list, least: float) -> list[tuple[str, str]]:
    """Links that join the classes of ``texts``, which share a bucket.

    Texts of two blocks are compared across the blocks only. Pairs that share the
    bucket of an earlier sketch function are judged there.
    """
    words = [words_of(text.text) for text in texts]
    sizes, numbers = np.array([len(x) for x in words]), {}
    counts = np.stack([np.bincount([numbers.setdefault(w, len(numbers)) % COUNTED for w in x], minlength=COUNTED) for x in words])
    classes = np.unique([text.of_class for text in texts], return_inverse=True)[1]
    blocks = np.array([text.block for text in texts])
    sketches = np.stack([text.buckets for text in texts])
    sketches = sketches[:, : np.flatnonzero(sketches[0] == texts[0].bucket)[0]]
    links = []
    for i in range(len(texts) - 1):
        wanted = classes[i + 1 :] != classes[i]
        if texts[i].low != texts[i].high:
            wanted &= blocks[i + 1 :] != blocks[i]
        others = np.flatnonzero(wanted) + i + 1
        # Each word that does not align is counted in one of the texts only.
        differ = np.abs(counts[others] - counts[i]).sum(axis=1)
        near = differ * (1 + least) <= (sizes[others] + sizes[i]) * (1 - least) + 1e-6
        others, differ = others[near], differ[near]
        new = ~(sketches[others] == sketches[i]).any(axis=1)
        others = others[new][np.argsort(differ[new], kind="stable")]
        places = places_of(words[i]) if len(others) else {}
        for j in others:
            if classes[j] != classes[i] and aligned_similarity(places, len(words[i]), words[j], least) >= least:
                links.append((min(texts[i].text_id, texts[j].text_id), max(texts[i].text_id, texts[j].text_id)))
                classes[classes == classes[j]] = classes[i]
    return links


def similar_texts(texts: DataFrame, documents: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Links ``a, b`` between different texts that are at least ``least`` similar.

    ``texts`` has ``text_id, words, buckets, summary``, one row per text;
    ``documents`` holds the texts. All texts that share a bucket and are as similar are in
    one class of linked texts; those of one class need not be linked directly.
    """
    crowded = materialize(_crowded(texts.select("text_id", "words", "summary", F.explode("buckets").alias("bucket"))), "crowded")
    heads = materialize(crowded.groupBy("bucket").agg(F.min(F.struct("off", "text_id", "words")).alias("head")).select(
        "bucket", F.col("head.text_id").alias("head"), F.col("head.words").alias("size"),
    ), "heads")
    possible = (F.col("text_id") != F.col("head")) & (F.least("size", "words") >= least * F.greatest("size", "words"))
    pairs = crowded.join(heads, "bucket").filter(possible).select(
        F.least("head", "text_id").alias("a"), F.greatest("head", "text_id").alias("b")
    ).distinct()
    whole = documents.select(text_key().alias("text_id"), "text").groupBy("text_id").agg(F.first("text").alias("text"))
    wanted = texts.select("text_id", "buckets").join(crowded.select("text_id").distinct(), "text_id", "left_semi")
    stored = materialize(whole.join(wanted, "text_id"), "texts")
    right = pairs.join(stored.select(F.col("text_id").alias("b"), F.col("text").alias("right")), "b")
    both = right.join(stored.select(F.col("text_id").alias("a"), F.col("text").alias("left")), "a")
    found = both.select("a", "b", _similar(least)("left", "right").alias("similar")).filter("similar").select("a", "b")
    found = materialize(found, "similar")
    classes = materialize(connected_components(found).select(F.col("node").alias("text_id"), F.col("component").alias("class")), "classes")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        links = [link for _, met in groupby(rows, lambda row: row[:3]) for link in _links_between_classes(list(met), least)]
        yield pd.DataFrame(links, columns=["a", "b"], dtype=object)

    blocks = ["bucket", "low", "high"]
    met = _unjudged(crowded, heads, classes).join(stored, "text_id").select(*blocks, "block", "text_id", "of_class", "text", "buckets")
    return found.union(met.repartition(*blocks).sortWithinPartitions(*blocks).mapInPandas(compare, "a string, b string"))


def duplicate_classes(documents: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per document: its class of exact and near copies.

    Returns ``doc_id, text_id, class_id`` (lowest doc_id of the class),
    ``class_size`` (documents), ``n_links`` (verified links of its text to other
    texts) and ``kept`` (true for the documents that stand for their class:
    lowest doc_id, then text_id; repeated rows of that document are all true).
    Null texts count as empty, and texts without words are copies only of equal
    texts. A class whose documents all lack a doc_id has a null ``class_id``.
    """
    rows = materialize(
        documents.select("doc_id", text_key().alias("text_id"), _sketched("text").alias("s")).select(
            "doc_id", "text_id", "s.words", "s.buckets", "s.summary"
        ),
        "sketches",
    )
    texts = rows.groupBy("text_id").agg(*[F.first(name).alias(name) for name in ("words", "buckets", "summary")])
    texts = materialize(texts, "distinct-texts")
    links = materialize(similar_texts(texts, documents, least), "links")
    components = connected_components(links).withColumnRenamed("node", "text_id")
    degrees = (
        links.select(F.col("a").alias("text_id")).union(links.select(F.col("b").alias("text_id")))
        .groupBy("text_id").agg(F.count("*").alias("n_links"))
    )
    # Fold the copies of each text first: a class may hold a third of all rows.
    per_text = rows.groupBy("text_id").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("documents"))
    placed = per_text.join(components, "text_id", "left").join(degrees, "text_id", "left").select(
        "text_id", "lowest", "documents", F.coalesce("component", "text_id").alias("component"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    placed = materialize(placed, "placed")
    first = F.struct(F.col("lowest").isNull().alias("missing"), "lowest", "text_id")
    classes = placed.groupBy("component").agg(F.min(first).alias("head"), F.sum("documents").alias("class_size"))
    named = placed.join(classes, "component").select(
        "text_id", F.col("head.lowest").alias("class_id"), "class_size", "n_links",
        (F.col("head.text_id") == F.col("text_id")).alias("stands"),
    )
    return rows.select("doc_id", "text_id").join(named, "text_id").select(
        "doc_id", "text_id", "class_id", "class_size", "n_links",
        (F.col("stands") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One document of each class, with the columns it came with."""
    classes = duplicate_classes(documents, least)
    copies = classes.groupBy("text_id", "doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    copies = materialize(copies.filter("not kept or times > 1"), "copies")
    here = documents.select(F.struct("*").alias("document"), text_key().alias("this_text"))
    same = (F.col("this_text") == F.col("text_id")) & F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
    left = here.join(copies, same, "left_anti").select("document")
    repeated = copies.filter("kept")
    if not repeated.isEmpty():
        again = here.join(repeated, same, "left_semi").groupBy("this_text", "document.doc_id")
        left = left.union(again.agg(F.first("document").alias("document")).select("document"))
    return left.select(*[F.col("document")[name].alias(name) for name in documents.columns])
