"""Personal data in texts: patterns, and terms that give a protected entity away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. They
are the protected entities. A word that keeps standing next to one entity reveals
it even when the entity itself is masked, so the corpus is asked how much: the
disclosure of an entity by a term is their pointwise mutual information as a share
of the entity's own information. Terms above one threshold are generalised, above
a higher one removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import small_batches, text_key
from fundlake.llm.near_duplicates import duplicate_classes
from fundlake.sources.storage import materialize

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<start:int,kind:int,end:int>>"

#: Words to each side of an entity that count as its neighbours.
NEIGHBOURS = 8
#: Independent documents that must show a term next to an entity.
LEAST_SUPPORT = 3.0
GENERALISE_FROM, REMOVE_FROM = 0.75, 0.9

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it would have started with the run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_entities(text: str | None) -> list[tuple[int, int, int]]:
    """Spans ``start, kind, end`` in code points, end exclusive, ordered by start and kind."""
    if not text:
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def entity_spans(text: str | Column = "text") -> Column:
    """The spans of ``find_entities`` as an array column; empty for null."""
    small_batches()

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "kind", "end"), x)) for x in find_entities(t)] for t in texts])

    return find(F.col(text) if isinstance(text, str) else text)


def _neighbourhoods(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each entity of each text with the terms around it and the key of the text."""
    for frame in frames:
        rows = []
        for key, text in zip(frame["text_id"], frame["text"]):
            entities = find_entities(text)
            terms = [(match.start(), match.end(), match[0].lower()) for match in _TERM.finditer(text)] if entities else []
            for start, _, end in entities:
                last = bisect_right(terms, start, key=itemgetter(1))
                next_one = bisect_left(terms, end, key=itemgetter(0))
                near = terms[max(0, last - NEIGHBOURS) : last] + terms[next_one : next_one + NEIGHBOURS]
                rows.append((text[start:end], key, sorted({word for _, _, word in near})))
        yield pd.DataFrame(rows, columns=["entity", "text_id", "terms"], dtype=object)


def _independent(documents: DataFrame, mentions: DataFrame, support: float) -> DataFrame:
    """``text_id, sign`` of the texts with an entity that ``support`` texts have; near copies share their sign."""
    shown = mentions.select("entity", "text_id").distinct()
    often = shown.groupBy("entity").agg(F.count("*").alias("texts")).filter(F.col("texts") >= support)
    wanted = materialize(shown.join(often, "entity", "left_semi").select("text_id").distinct(), "wanted")
    if wanted.isEmpty():
        return wanted.withColumn("sign", F.col("text_id"))
    texts = documents.select(text_key().alias("text_id"), "text").join(wanted, "text_id", "left_semi")
    texts = materialize(texts.groupBy(F.col("text_id").alias("doc_id")).agg(F.first("text").alias("text")), "shown")
    return materialize(duplicate_classes(texts).select("text_id", F.col("class_id").alias("sign")), "signs")


def revealing_terms(documents: DataFrame, support: float = LEAST_SUPPORT) -> DataFrame:
    """``term, disclosure`` of the terms that give some entity away.

    A pair of term and entity counts when it shows in ``support`` independent
    texts at least; a group of near copies adds one and takes nothing from the
    other texts. Disclosure is log(P(entity | term) / P(entity)) / -log P(entity),
    1 when the term stands only next to the entity.
    """
    keyed = documents.select(text_key().alias("text_id"), "text")
    mentions = materialize(keyed.mapInPandas(_neighbourhoods, "entity string, text_id string, terms array<string>"), "mentions")
    # Texts left out here have no entity with enough support.
    mentions = mentions.join(_independent(documents, mentions, support), "text_id")
    seen = F.sum("times").alias("texts"), F.count("*").alias("spread")
    entities = mentions.groupBy("entity", "sign").agg(F.count("*").alias("times")).groupBy("entity").agg(*seen)
    entities = entities.filter(F.col("spread") >= support).select("entity", F.col("texts").alias("entity_texts"))
    pairs = (
        mentions.join(entities, "entity")
        .select("entity", "entity_texts", "sign", F.explode("terms").alias("term"))
        .groupBy("entity", "entity_texts", "term", "sign").agg(F.count("*").alias("times"))
        .groupBy("entity", "entity_texts", "term").agg(*seen)
        .filter(F.col("spread") >= support)
    )
    pairs = materialize(pairs, "pairs")
    if pairs.isEmpty():
        return pairs.select("term", F.lit(0.0).alias("disclosure"))
    total = documents.count()
    counts = _text_terms(documents).groupBy("term").agg(F.count("*").alias("term_texts"))
    information = F.log(F.lit(float(total)) / F.least("entity_texts", F.lit(total)))
    missing = F.log(F.greatest(F.col("term_texts") / F.col("texts"), F.lit(1.0)))
    rated = pairs.join(counts, "term").withColumn(
        "disclosure", F.when(information > 0, (information - missing) / information).otherwise(0.0)
    )
    return rated.groupBy("term").agg(F.max("disclosure").alias("disclosure")).filter(F.col("disclosure") >= GENERALISE_FROM)


def _text_terms(documents: DataFrame) -> DataFrame:
    """``text_key, term``: the distinct terms of every document."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("(\\p{L}{3,})"), F.lit(1)))
    # The key is computed below the explode: once a text, not once a term.
    return documents.select(text_key().alias("text_key"), words.alias("words")).select("text_key", F.explode("words").alias("term"))


def revealed_in(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``text_key, rates``: disclosure by revealing term, for each distinct text that has any."""
    held = _text_terms(documents).join(terms, "term").groupBy("text_key")
    return held.agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("rates"))


def term_spans(text: Column, rates: Column) -> Column:
    """Spans of the terms in ``rates`` as an array column; empty for null."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series, known: pd.Series) -> pd.Series:
        found = []
        for text, rates in zip(texts, known):
            rates = dict(rates) if rates is not None else {}
            spans = ((m.start(), rates.get(m[0].lower()), m.end()) for m in _TERM.finditer(text)) if rates else ()
            found.append([{"start": s, "kind": 5 if r >= REMOVE_FROM else 4, "end": e} for s, r, e in spans if r is not None])
        return pd.Series(found)

    return find(text, rates)


def with_personal_spans(documents: DataFrame) -> DataFrame:
    """The documents as ``document`` (struct of all columns) with all their ``spans``, in order.

    Null texts have no spans; repeated rows each keep their row.
    """
    terms = materialize(revealing_terms(documents), "revealing")
    rows = documents.select(F.struct("*").alias("document"))
    text = F.col("document.text")
    if terms.isEmpty():
        return rows.select("document", entity_spans(text).alias("spans"))
    revealed = materialize(revealed_in(documents, terms), "revealed")
    return rows.join(revealed, text_key(text) == F.col("text_key"), "left").select(
        "document", F.array_sort(F.concat(entity_spans(text), term_spans(text, F.col("rates")))).alias("spans")
    )


def named_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def masked(text: str | None, spans: list) -> str | None:
    """The text with each entity replaced by its kind in brackets.

    Generalised terms become ``[term]`` and removed ones vanish. Where spans
    overlap, the first one stands for all of them.
    """
    if text is None or spans is None or not len(spans):
        return text
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            kind = KINDS[span["kind"]]
            parts += [text[end : span["start"]], {"generalise": "[term]", "remove": ""}.get(kind, f"[{kind}]")]
        end = max(end, span["end"])
    return "".join(parts) + text[end:]


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """All documents with personal data masked and ``n_chars``, where there is one, counted anew."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([masked(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = with_personal_spans(documents).withColumn("text", mask("document.text", "spans"))
    columns = {name: F.col("document")[name] for name in documents.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("spans") > 0, F.length("text")).otherwise(columns["n_chars"]).cast("long")
    columns["text"] = F.col("text")
    return found.select(*[column.alias(name) for name, column in columns.items()])
