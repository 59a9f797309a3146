"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings of words,
that stand out in toxic ones. It is kept as a trie. A Levenshtein automaton per
word walks the trie and finds the terms within one edit. What stands around a
hit counts too: marks of quotation soften it and further hits sharpen it. A small
logistic model, fitted on the same labelled documents, turns the evidence into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import bounded_sample, held_out, small_batches

SAMPLE_DOCUMENTS = 20_000
#: Terms of the lexicon at most, the most telling first.
LEXICON_TERMS = 5_000
#: Shortest words and beginnings that are terms, and shortest terms that match with an edit.
LEAST_LETTERS, LEAST_FUZZY = 4, 5
#: Words to each side of a hit that are its context.
WINDOW = 6
_WORD = re.compile(r"[^\W_]+")
_QUOTES = re.compile("[\"“”„«»]")
FEATURES = 6


@dataclass(eq=False)
class Node:
    """A trie node: children by letter, and the weight of the term that ends here."""

    children: dict[str, "Node"] = field(default_factory=dict)
    word: float = 0.0
    beginning: float = 0.0
    depth: int = 0


def build_trie(terms: list[tuple[str, float]]) -> Node:
    """A trie of ``term, weight``; a term that ends in ``*`` stands for all words it begins."""
    root = Node()
    for term, weight in terms:
        node = root
        for letter in term.rstrip("*"):
            node = node.children.setdefault(letter, Node(depth=node.depth + 1))
        if term.endswith("*"):
            node.beginning = max(node.beginning, weight)
        else:
            node.word = max(node.word, weight)
    return root


def match(word: str, trie: Node, edits: int = 1) -> tuple[float, int]:
    """Weight and number of edits of the closest, then heaviest term; ``(0, 0)`` for none.

    The states of the word's Levenshtein automaton, letters read and edits made,
    walk the trie together with its nodes; a state without a matching branch dies.
    """
    end = len(word)
    states = [(0, trie)]
    for made in range(edits + 1 if end >= LEAST_FUZZY else 1):
        best, edited = 0.0, []
        for at, node in states:
            while node is not None:
                if made == 0 or node.depth >= LEAST_FUZZY:
                    best = max(best, node.beginning, node.word if at == end else 0.0)
                if made < edits:
                    # One more edit: drop a letter of the word, or read another one from the trie.
                    if at < end:
                        edited.append((at + 1, node))
                    after, later = word[at : at + 1], word[at + 1 : at + 2]
                    for child in node.children.values():
                        # Without edits left, a state that can't read on is dead unless a term ends there.
                        alive = made + 1 < edits or child.beginning or child.word
                        if alive or after in child.children:
                            edited.append((at, child))
                        if after and (alive or later in child.children):
                            edited.append((at + 1, child))
                node = node.children.get(word[at]) if at < end else None
                at += 1
        if best:
            return best, made
        states = edited
    return 0.0, 0


@dataclass
class ToxicityModel:
    """The lexicon with its weights, and the logistic coefficients of the features."""

    terms: list[tuple[str, float]]
    coefficients: np.ndarray


class Matcher:
    """Looks words up in a trie and remembers recent answers."""

    def __init__(self, terms: list[tuple[str, float]]):
        self.trie, self.known = build_trie(terms), {}

    def __call__(self, word: str) -> tuple[float, int]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[word] = match(word, self.trie)
        return found


def features(text: str | None, matcher: Matcher) -> np.ndarray:
    """Evidence in a text: a constant, exact and misspelled hits, the strongest hit, dense and quoted hits."""
    text = text or ""
    lowered = text.lower()
    words = set(_WORD.findall(lowered))
    hits = {word: found for word in words if len(word) >= LEAST_LETTERS and (found := matcher(word))[0] > 0}
    out = np.zeros(FEATURES)
    out[0] = 1.0
    if not hits:
        return out
    exact = fuzzy = strongest = dense = quoted = 0.0
    spots = [(m.start(), m.end(), *hits[m[0]]) for m in _WORD.finditer(lowered) if m[0] in hits]
    reach = 8 * WINDOW  # characters of about WINDOW words
    for i, (start, end, weight, edits) in enumerate(spots):
        before, after = _QUOTES.search(lowered, max(0, start - reach), start), _QUOTES.search(lowered, end, end + reach)
        near = (i > 0 and start - spots[i - 1][1] <= reach) or (i + 1 < len(spots) and spots[i + 1][0] - end <= reach)
        if before and after:
            quoted += weight
        elif edits:
            fuzzy += weight
        else:
            exact += weight
            strongest = max(strongest, weight)
        dense += weight * near
    out[1:] = math.log1p(exact), math.log1p(fuzzy), strongest, math.log1p(dense), math.log1p(quoted)
    return out


def _terms(text: str) -> set[str]:
    """The words of a text, and the beginnings of its words with a ``*``."""
    words = {word for word in _WORD.findall(text.lower()) if len(word) >= LEAST_LETTERS}
    return words | {word[:n] + "*" for word in words for n in range(LEAST_LETTERS, min(len(word), 9))}


def _count_terms(texts: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """``term, texts``: in how many texts each term stands; only terms ``among`` these, if given."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter[str] = Counter()
            for text in frame["text"]:
                counts.update(_terms(text) if among is None else _terms(text) & among)
            yield pd.DataFrame({"term": pd.Series(list(counts), dtype=object), "texts": list(counts.values())})

    return texts.select("text").mapInPandas(count, "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))


def learn_lexicon(labelled: DataFrame, most_terms: int = LEXICON_TERMS) -> list[tuple[str, float]]:
    """``term, weight`` from the distinct texts of ``labelled`` (``text``, ``toxic``).

    The weight is the log-odds of a text with the term being toxic against other
    texts. Terms need three toxic texts, and one in a hundred of them, which
    tells a term from the wording of a few copied texts. Beginnings of words end
    in ``*`` and stand for all words they begin.
    """
    totals = {int(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    common = _count_terms(labelled.filter("toxic = 1")).filter(F.col("texts") >= max(3, toxic // 100))
    bad = {r["term"]: r["texts"] for r in common.orderBy(F.desc("texts"), "term").limit(10 * most_terms).collect()}
    good = {r["term"]: r["texts"] for r in _count_terms(labelled.filter("toxic = 0"), frozenset(bad)).collect()}
    weights = {
        term: math.log((n + 0.1) / (toxic + 0.2)) - math.log((good.get(term, 0) + 0.5) / (clean + 1.0))
        for term, n in bad.items()
        if n >= 10 * good.get(term, 0)
    }
    telling = sorted((-bad[term] * weight, term) for term, weight in weights.items() if weight >= 2.0)
    return [(term, weights[term]) for _, term in telling[:most_terms]]


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps until the coefficients settle."""
    beta = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge * math.sqrt(len(y))] * (x.shape[1] - 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-6 * np.eye(len(beta)), x.T @ (y - p) - penalty @ beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model learned from labelled documents that are not held out, about ``sample`` at most.

    Without toxic and clean examples every text scores 0.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    learnable = documents.filter(~held_out()).select("doc_id", "text").join(known, "doc_id").filter("text is not null")
    chosen = bounded_sample(learnable, F.col("doc_id"), sample).groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    terms = learn_lexicon(chosen)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(terms)
        for frame in frames:
            x = np.stack([features(t, matcher) for t in frame["text"]]) if len(frame) else np.zeros((0, FEATURES))
            yield pd.DataFrame(x, columns=[f"x{i}" for i in range(FEATURES)]).assign(toxic=frame["toxic"].to_numpy())

    columns = ", ".join(f"x{i} double" for i in range(FEATURES))
    measured = chosen.mapInPandas(measure, f"{columns}, toxic int").toPandas()  # a few numbers per sampled text
    chosen.unpersist()
    if not terms:
        return ToxicityModel([], np.array([-30.0] + [0.0] * (FEATURES - 1)))
    return ToxicityModel(terms, _fit(measured.iloc[:, :FEATURES].to_numpy(), measured["toxic"].to_numpy(dtype=float)))


def toxicity_of(text: str | Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null counts as the empty text."""
    small_batches()

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(model.terms)
        for texts in batches:
            sums = np.array([features(t, matcher) @ model.coefficients for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(F.col(text) if isinstance(text, str) else text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; repeated rows each get their row."""
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
