"""Quality rules as a short-circuit cascade.

A document is kept when no rule rejects it. Rules differ in what they cost and in
how many documents they reject, so both are measured on a small sample and the
rules run in the order of rejections per second; the first rejection ends the
work on a document. The order changes the cost, never the verdict. All steps are
built-in expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import WHITE_SPACE, bounded_sample, let, white_words, whole_text

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
SAMPLE_DOCUMENTS = 1_000
#: Times that a sampled row is judged to time a rule, and the shortest time told apart from none.
TIMES, LEAST_SECONDS = 8, 0.01


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words of an array inside windows that occur twice or more in it, the first one included."""
    none = F.array().cast("array<bigint>")
    last = F.size(words) - window
    hashes = F.when(
        last >= 1,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)])),
    ).otherwise(none)

    def covered(keys: Column) -> Column:
        # Equal windows are neighbours once sorted by hash and place.
        placed = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(
            placed,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            places,
            start,
            lambda s, i: F.struct(
                (s["words"] + i + window - F.greatest(i, s["end"])).alias("words"), (i + window).alias("end")
            ),
            lambda s: s["words"],
        )

    return let(hashes, lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    return let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with the struct ``stats``: what the base rules and the report need.

    Null texts count as empty: all figures are 0. A column ``stats`` is replaced.
    """
    documents = documents.drop("stats", "counted")
    text = whole_text("text")
    words = white_words("text")
    counted = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    return documents.select("*", counted.alias("counted")).select(
        *documents.columns,
        F.struct(
            F.col("counted.n_words").alias("n_words"),
            F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            F.col("counted.n_repeat_words").alias("n_repeat_words"),
        ).alias("stats"),
    )


def base_failed(stats: str = "stats") -> Column:
    """True for texts under 50 words, or with over half of their words in repeated windows."""
    n_words, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (n_words < 50) | (100 * repeated > 50 * n_words)


def default_rules() -> dict[str, Column]:
    """Conditions on ``text`` and ``stats`` that reject a document, by name."""
    text, words = whole_text("text"), F.greatest(F.col("stats.n_words"), F.lit(1))
    letters = F.greatest(F.col("stats.word_chars"), F.lit(1))
    return {
        # Markup remains, tables and symbol noise.
        "symbols": F.col("stats.n_symbols") > 0.25 * words,
        # The same lines again and again.
        "repeated lines": 2 * F.col("stats.n_dup_lines") > F.size(F.split(text, "\n")),
        # Shouted text.
        "upper case": F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")) > 0.4 * letters,
        # Numbers and punctuation in place of prose.
        "few letters": F.length(F.regexp_replace(text, "[^\\p{L}]+", "")) < 0.6 * letters,
        # Glued or cut words.
        "word length": ~(letters / words).between(2, 25),
    }


def order_rules(documents: DataFrame, rules: dict[str, Column], sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Rule names by rejections per second on about ``sample`` documents, the best first.

    Those of them count that the rules are for: the base keeps them. A rule's time
    is what it adds to a job over the same rows that has no rule to apply. Each row
    counts ``TIMES`` times, and the faster of two runs counts, so that the time of
    starting a job hardly matters.
    """
    some = bounded_sample(documents, F.col("doc_id"), sample).filter(~base_failed()).persist()
    again = some.select("*", F.explode(F.sequence(F.lit(1), F.lit(TIMES))).alias("_time"))

    def run(rejects: Column) -> tuple[float, int]:
        started = time.perf_counter()
        rejected = again.agg(F.count(F.when(rejects, 1)), F.sum(F.length("text") + F.col("_time"))).first()[0]
        return time.perf_counter() - started, rejected

    run(F.lit(False))
    idle = min(run(F.lit(False))[0] for _ in range(2))
    worth = {}
    for name, rejects in rules.items():
        runs = [run(rejects) for _ in range(2)]
        worth[name] = runs[0][1] / max(min(runs)[0] - idle, LEAST_SECONDS)
    some.unpersist()
    return sorted(rules, key=lambda name: (-worth[name], name))


def judge_quality(documents: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """``documents`` with ``stats``, ``base_failed`` and ``kept``.

    A rule that gives null does not reject. Without rules only the base decides.
    """
    rules = default_rules() if rules is None else rules
    measured = text_statistics(documents)
    cascade = F.lit(True)
    for name in reversed(order_rules(measured, rules) if rules else []):
        cascade = F.when(rules[name], False).otherwise(cascade)
    return measured.withColumn("base_failed", base_failed()).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(cascade)
    )
