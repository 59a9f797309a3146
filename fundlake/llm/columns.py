"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space and the control characters 9 to 13.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"

#: One document in this many is held out when a model is trained on labels.
FOLDS = 5


#: Texts that reach a Python worker at once; whole texts can be long.
BATCH_TEXTS = 500


def small_batches() -> None:
    """Bound the memory of Python workers: texts come to them in small Arrow batches.

    Lowers the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` where it
    is above ``BATCH_TEXTS``.
    """
    conf, name = SparkSession.active().conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_TEXTS:
        conf.set(name, str(BATCH_TEXTS))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda a plain column expression is evaluated again for every
    array element; binding it as a lambda variable first avoids that.
    """
    return F.transform(F.array(value), body)[0]


def whole_text(text: str | Column) -> Column:
    """The text, empty when it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def text_key(text: str | Column = "text") -> Column:
    """Fingerprint that exact copies of a text share; null counts as the empty text."""
    return F.md5(whole_text(text).cast("binary"))


def white_words(text: str | Column) -> Column:
    """Words between white space, in text order; an empty array for null."""
    return F.array_remove(F.split(whole_text(text), WHITE_SPACE), "")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of documents that no model learns labels from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    checksum = F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary"))
    return checksum % FOLDS == 0


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, the same ones on every run.

    Rows are taken by a hash of ``key``, so the sample needs no sort and its
    expected size does not grow with the table.
    """
    total = df.count()
    if total <= rows:
        return df
    spread = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000))
    return df.filter(spread < int(1_000_000 * rows / total))
