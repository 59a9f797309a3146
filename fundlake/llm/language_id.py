"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks serves all languages: bit L of a slot is set when some
n-gram typical of language L hashes to that slot. The AND of an n-gram's slots
is the set of languages that contain it, so one lookup tests every language at
once. A document's language is the one with the most n-grams after the hits
expected from false positives are taken off.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import held_out, small_batches, text_key

UNDETERMINED = "und"
#: Languages per 64-bit mask word; the sign bit stays free.
LANGUAGES_PER_WORD = 63
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Odd multipliers that mix the characters of an n-gram into one hash.
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)
_PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced filters: ``slots[i, w]`` masks the languages of word ``w`` at slot ``i``."""

    languages: list[str]
    slots: np.ndarray
    false_positive: np.ndarray
    hashes: int
    ngram: int


def _letters(text: str | None, least: int) -> str:
    """Lower-case letters with one space around and between words; empty without letters.

    Very short texts are filled with spaces to ``least`` characters.
    """
    found = _NOT_LETTERS.sub(" ", text or "").strip().lower()
    return f" {found} ".ljust(least) if found else ""


def _ngram_hashes(letters: str, n: int) -> np.ndarray:
    """A 64-bit hash of every character n-gram, in text order."""
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if len(codes) < n:
        return np.empty(0, dtype=np.uint64)
    count = len(codes) - n + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        mixed = (mixed ^ codes[i : i + count]) * _MIX[0]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _slots_of(hashes: np.ndarray, number: int, size: int) -> np.ndarray:
    """Slot of each hash under hash function ``number``."""
    return ((hashes * _MIX[1 + number % 2] + np.uint64(number)) >> np.uint64(20)) % np.uint64(size)


def _pieces(letters: str, n: int) -> Iterator[str]:
    """Long texts in overlapping pieces, so memory does not follow text length."""
    for start in range(0, max(len(letters) - n + 1, 1), _PIECE):
        yield letters[start : start + _PIECE + n - 1]


def _sample_by_language(labelled: DataFrame, texts: int) -> DataFrame:
    """``text, lang`` of about ``texts`` distinct texts of each language at most, the same ones on every run."""
    keyed = labelled.select("text", "lang", text_key().alias("text_id"))
    totals = keyed.select("lang", "text_id").distinct().groupBy("lang").agg(F.count("*").alias("total"))
    spread = F.pmod(F.xxhash64("text_id", F.lit("sample")), F.lit(1_000_000))
    drawn = keyed.join(F.broadcast(totals), "lang").filter(spread * F.col("total") < texts * 1_000_000)
    return drawn.groupBy("lang", "text_id").agg(F.first("text").alias("text")).select("text", "lang")


def train_language_filters(
    labelled: DataFrame,
    sample_documents: int = 20_000,
    ngram: int = 4,
    slots: int = 1 << 20,
    hashes: int = 3,
    least_share: float = 0.25,
    least_count: int = 3,
) -> LanguageFilters:
    """Learn the filters from ``text`` and non-null ``lang`` of ``labelled``.

    About ``sample_documents`` distinct texts of each language are read at most,
    so a rare language is learned beside any number of others. An n-gram belongs to
    a language when it occurs there ``least_count`` times and its relative
    frequency is at least ``least_share`` of that in the language where it is
    most frequent. Only the slot table, of fixed size, comes to the driver.
    Without labelled rows the model knows no language.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("text", "lang")
    sample = _sample_by_language(labelled, sample_documents)

    def count_ngrams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                for piece in _pieces(_letters(text, ngram), ngram):
                    found, times = np.unique(_ngram_hashes(piece, ngram), return_counts=True)
                    seen.setdefault(lang, Counter()).update(dict(zip(found.tolist(), times.tolist())))
        for lang, counts in seen.items():
            grams = np.fromiter(counts.keys(), dtype=np.uint64, count=len(counts)).view(np.int64)
            yield pd.DataFrame({"lang": pd.Series([lang] * len(grams), dtype=object), "gram": grams, "times": list(counts.values())})

    counts = (
        sample.mapInPandas(count_ngrams, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .persist()
    )
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("times").alias("n")).collect()}
    languages = sorted(totals)
    words = max(1, -(-len(languages) // LANGUAGES_PER_WORD))
    table = np.zeros((slots, words), dtype=np.int64)
    if languages:
        known = counts.sparkSession.createDataFrame(
            [(lang, i, float(totals[lang])) for i, lang in enumerate(languages)],
            "lang string, number int, total double",
        )
        rated = counts.join(known, "lang").withColumn("rate", F.col("times") / F.col("total"))
        typical = (
            rated.groupBy("gram")
            .agg(F.max("rate").alias("top"), F.collect_list(F.struct("number", "rate", "times")).alias("each"))
            .select("gram", "top", F.inline("each"))
            .filter((F.col("times") >= least_count) & (F.col("rate") >= least_share * F.col("top")))
        )

        def to_slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                grams = frame["gram"].to_numpy(dtype=np.int64).view(np.uint64)
                number = frame["number"].to_numpy(dtype=np.int64)
                for i in range(hashes):
                    yield pd.DataFrame(
                        {
                            "slot": _slots_of(grams, i, slots).astype(np.int64),
                            "word": number // LANGUAGES_PER_WORD,
                            "mask": np.left_shift(np.int64(1), number % LANGUAGES_PER_WORD),
                        }
                    )

        filled = (
            typical.select("gram", "number")
            .mapInPandas(to_slots, "slot long, word long, mask long")
            .groupBy("slot", "word")
            .agg(F.bit_or("mask").alias("mask"))
            .toPandas()
        )
        table[filled["slot"].to_numpy(dtype=np.int64), filled["word"].to_numpy(dtype=np.int64)] = filled["mask"]
    counts.unpersist()
    fill = np.array([_has(table, i).mean() for i in range(len(languages))])
    return LanguageFilters(languages, table, fill**hashes, hashes, ngram)


def _has(masks: np.ndarray, number: int) -> np.ndarray:
    word, bit = divmod(number, LANGUAGES_PER_WORD)
    return (masks[:, word] >> np.int64(bit)) & np.int64(1)


def identify(text: str | None, model: LanguageFilters) -> tuple[str, float, float]:
    """Language, its share of all languages' corrected hits, and the share of n-grams it knows."""
    letters = _letters(text, model.ngram)
    if not letters or not model.languages:
        return UNDETERMINED, 0.0, 0.0
    total, hits = 0, np.zeros(len(model.languages))
    for piece in _pieces(letters, model.ngram):
        grams = _ngram_hashes(piece, model.ngram)
        if not len(grams):
            continue
        masks = model.slots[_slots_of(grams, 0, len(model.slots))]
        for i in range(1, model.hashes):
            masks = masks & model.slots[_slots_of(grams, i, len(model.slots))]
        total += len(grams)
        hits += [_has(masks, i).sum() for i in range(len(model.languages))]
    expected = total * model.false_positive
    real = np.clip((hits - expected) / np.maximum(1 - model.false_positive, 1e-9), 0, None)
    best = int(real.argmax())
    if total == 0 or real[best] <= 0:
        return model.languages[best], 0.0, 0.0
    return model.languages[best], float(real[best] / real.sum()), float(min(1.0, real[best] / total))


def language_of(text: str | Column, model: LanguageFilters) -> Column:
    """Struct ``language, score, coverage`` of a text column.

    ``language`` is ``und`` for null texts and texts without a letter; equal
    scores go to the first language by name.
    """
    small_batches()

    @F.pandas_udf("language string, score double, coverage double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([identify(t, model) for t in texts], columns=["language", "score", "coverage"])

    return judge(F.col(text) if isinstance(text, str) else text)


def learn_from(documents: DataFrame, **parameters) -> LanguageFilters:
    """Filters learned from the documents that are not held out."""
    return train_language_filters(documents.filter(~held_out()), **parameters)


def predict_languages(documents: DataFrame, model: LanguageFilters) -> DataFrame:
    """One row per document with ``doc_id, held_out, lang_pred, score, coverage``."""
    return documents.select("doc_id", held_out().alias("held_out"), language_of("text", model).alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.coverage").alias("coverage"),
    )


def keep_identified(documents: DataFrame, model: LanguageFilters, least_coverage: float = 0.2) -> DataFrame:
    """Documents whose language is known, with the columns they came with.

    A document is rejected when it has no letters, or when its best language
    knows under ``least_coverage`` of its n-grams. The kept ``lang`` column is
    unchanged.
    """
    names = documents.columns
    judged = documents.select(F.struct("*").alias("document"), language_of("text", model).alias("found"))
    kept = judged.filter(
        (F.col("found.language") != UNDETERMINED) & (F.col("found.coverage") >= least_coverage)
    )
    return kept.select(*[F.col("document")[name].alias(name) for name in names])
