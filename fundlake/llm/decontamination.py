"""Removal of benchmark passages from training documents.

Benchmark items are cut into normalised windows of ten words; the windows form
one hash set, broadcast while it is small. Every window of every document is
looked up in it: the hash finds the bucket and the whole window text verifies
the hit. All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import let, text_key, whole_text

WINDOW_WORDS = 10
#: Characters between words: all of ASCII but digits and lower-case letters.
BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: The same for texts as they are written, with upper-case letters in words.
ANY_BETWEEN = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*"
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
#: Windows up to which the hash set is broadcast; beyond, Spark picks the join.
BROADCAST_WINDOWS = 2_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: str | Column) -> Column:
    """Words of a text with A to Z in lower case; an empty array for null."""
    return F.array_remove(F.split(F.translate(whole_text(text), _UPPER, _LOWER), BETWEEN), "")


def _windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Every window of ``lengths`` words of the arrays ``words``: all other columns, ``place, length, window``."""
    others = [c for c in texts.columns if c != "words"]
    places = texts.filter(F.size("words") >= min(lengths)).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - min(lengths))).alias("place")
    )

    def window(n: int) -> Column:
        words = F.concat_ws(" ", *[F.get("words", F.col("place") + i) for i in range(n)])
        return F.when(F.col("place") + n <= F.size("words"), words)

    if len(lengths) == 1:
        return places.select(*others, "place", F.lit(lengths[0]).alias("length"), window(lengths[0]).alias("window"))
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("length"), window(n).alias("window")) for n in lengths]))
    return places.select(*others, "place", each.alias("w")).select(*others, "place", "w.*").filter("window is not null")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct ``item_id, length, window`` of the benchmark.

    An item of fewer than ten words is one window; null and empty items have none.
    """
    words = benchmark.select("item_id", plain_words("text").alias("words")).filter(F.size("words") > 0)
    long = _windows(words, [WINDOW_WORDS]).select("item_id", "length", "window")
    short = words.filter(F.size("words") < WINDOW_WORDS).select(
        "item_id", F.size("words").alias("length"), F.array_join("words", " ").alias("window")
    )
    return long.union(short).distinct()


def find_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Verified hits per distinct text: ``text_key``, ``hits`` (ordered ``place, length``) and ``items``."""
    windows = benchmark_windows(benchmark).persist()
    by_length = windows.groupBy("length").count().collect()  # at most ten rows
    known = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    if sum(r["count"] for r in by_length) <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    lengths = sorted(r["length"] for r in by_length) or [WINDOW_WORDS]
    texts = documents.select(text_key().alias("text_key"), plain_words("text").alias("words"))
    return (
        _windows(texts, lengths)
        .join(known, "window")
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "length"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )


def covered_words(hits: Column) -> Column:
    """Words inside at least one of the ordered hits."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(state: Column, hit: Column) -> Column:
        end = hit["place"] + hit["length"]
        fresh = F.greatest(end - F.greatest(state["end"], hit["place"]), F.lit(0))
        return F.struct((state["words"] + fresh).alias("words"), F.greatest(state["end"], end).alias("end"))

    return F.aggregate(hits, start, add, lambda state: state["words"])


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit``, the sorted ``items`` found and ``contaminated``.

    A document word is hit when it lies inside an occurrence of a benchmark
    window. Null texts have no words; repeated documents each get their row;
    an empty benchmark hits nothing.
    """
    counted = documents.select("doc_id", text_key().alias("text_key"), F.size(plain_words("text")).cast("long").alias("n_words"))
    hits = find_hits(documents, benchmark).select("text_key", covered_words(F.col("hits")).alias("n_hit"), "items")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(hits, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.array_sort(F.coalesce(F.transform("items", lambda x: x.cast("string")), F.array().cast("array<string>"))).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def kept_ranges(hits: Column, words: Column) -> Column:
    """Ranges of word positions (``start, end``) outside the ordered hits, of ``words`` in all."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, hit: Column) -> Column:
        gap = F.array(F.struct(state["end"].alias("start"), hit["place"].alias("end")))
        ranges = F.when(hit["place"] > state["end"], F.concat(state["ranges"], gap)).otherwise(state["ranges"])
        return F.struct(ranges.alias("ranges"), F.greatest(state["end"], hit["place"] + hit["length"]).alias("end"))

    return F.aggregate(
        hits,
        F.struct(none.alias("ranges"), F.lit(0).alias("end")),
        add,
        lambda s: F.concat(s["ranges"], F.array(F.struct(s["end"].alias("start"), words.alias("end")))),
    )


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, most_hit: float = 0.5) -> DataFrame:
    """Documents without benchmark passages, with the columns they came with.

    Hit words are cut out with the characters after them and ``n_chars``, where
    there is such a column, is counted anew. A document of which more than
    ``most_hit`` of the words are hit is dropped. Clean texts stay as they are.
    """
    hits = find_hits(documents, benchmark)
    joined = documents.select(F.struct("*").alias("document"), text_key().alias("text_key")).join(hits, "text_key", "left")
    text, clean = F.col("document.text"), F.col("hits").isNull()
    # Each word with the characters up to the next one, after what precedes the first word.
    spaced = F.regexp_extract_all(text, F.lit(f"({WORD}{ANY_BETWEEN})"), F.lit(1))
    lead = F.regexp_extract(text, f"^({ANY_BETWEEN})", 1)
    rest = let(
        spaced,
        lambda words: F.flatten(
            F.transform(
                kept_ranges(F.col("hits"), F.size(words)),
                lambda r: F.slice(words, r["start"] + 1, r["end"] - r["start"]),
            )
        ),
    )
    kept = joined.filter(clean | (covered_words(F.col("hits")) <= most_hit * F.size(plain_words(text)))).select(
        "document", clean.alias("clean"), F.when(clean, text).otherwise(F.concat(lead, F.array_join(rest, ""))).alias("text")
    )
    columns = {name: F.col("document")[name] for name in documents.columns}
    columns["text"] = F.col("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("clean"), columns["n_chars"]).otherwise(F.length("text"))
    return kept.select(*[column.alias(name) for name, column in columns.items()])
