"""Main text of web pages as the maximum-scoring run of their words and tags.

A page is a sequence of tokens. Words score positive and tags negative; how much
depends on the element they stand in, with weights learned from pages whose main
text is labelled by an ``article`` or ``main`` element. One linear scan finds the
contiguous run with the highest sum. Elements that never hold main text, such as
scripts, menus, forms or reader comments, are left out of the result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import bounded_sample, small_batches

SAMPLE_PAGES = 2_000
#: Elements whose content is never shown as text.
_RAW = frozenset({"script", "style", "noscript", "template", "textarea", "iframe", "svg"})
#: Elements that hold no main text wherever they stand.
_ASIDE = frozenset({"nav", "footer", "header", "aside", "form", "button", "select", "dialog", "menu", "head"})
#: Words that mark such content in the class, id or role of other elements.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored banner sidebar navbar navigation nav breadcrumb breadcrumbs footer"
    " comments disqus cookie cookies consent popup newsletter".split()
)
#: Words that do so only where no other words stand beside them than those for a box of some kind.
_MAYBE_ASIDE = frozenset("ad promo sponsor menu header comment replies notice modal subscribe share social related".split())
_BOX_WORDS = frozenset(
    "area bar block box button buttons card container content form group icons inner item items left links list main media new"
    " page post posts right section site top bottom bar widget wrap wrapper".split()
)
_PARTS = re.compile(r"[\s_-]+")
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr ins del".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LABELS = frozenset({"article", "main"})
#: Elements that a sibling start tag ends: paragraphs and list items are often left open.
_CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)",
    re.DOTALL,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


def _is_aside(tag: str, attributes: str, inside_label: bool) -> bool:
    if tag in _ASIDE:
        return not (tag == "header" and inside_label)
    if not attributes or tag in ("html", "body") or tag in _LABELS:
        return False
    for values in _MARKS.findall(attributes):
        parts = set(_PARTS.split("".join(values).lower())) - {""}
        if parts & _ASIDE_WORDS or parts & _MAYBE_ASIDE and parts <= _MAYBE_ASIDE | _BOX_WORDS:
            return True
    return False


def tokens(page: str | None) -> Iterator[tuple[str, str, str, bool, bool]]:
    """Tokens ``kind, element, text, aside, labelled`` of a page in order.

    ``kind`` is ``text``, ``block`` (a tag that ends a block) or ``inline``.
    ``element`` names the tag, or the element around a text. ``aside`` marks
    what can't be main text and ``labelled`` what stands in an article.
    """
    page, at = page or "", 0
    open_: list[tuple[str, bool, bool]] = []
    while at < len(page):
        match = _TOKEN.search(page, at)
        end = match.start() if match else len(page)
        name, aside, labelled = open_[-1] if open_ else ("", False, False)
        if end > at:
            yield "text", name, page[at:end], aside, labelled
        if not match:
            return
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        kind = "inline" if tag in _INLINE else "block"
        if match[1]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if depth is not None:
                del open_[depth:]
            yield kind, "/" + tag, "", aside, labelled
        elif tag in _RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            yield kind, tag, "", True, labelled
        else:
            while open_ and open_[-1][0] in _CLOSES.get(tag, ()):
                open_.pop()
            _, aside, labelled = open_[-1] if open_ else ("", False, False)
            aside = aside or _is_aside(tag, match[3], labelled)
            labelled = labelled or tag in _LABELS
            yield kind, tag, "", aside, labelled
            if tag not in _VOID:
                open_.append((tag, aside, labelled))


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Weights of words and tags from about ``sample_pages`` labelled pages at most.

    A word's weight is the share of words in its element that are main text,
    from -1 (none) to 1 (all); a tag's weight is minus the share of such tags
    outside main text. Elements that were never seen have the default weights.
    """
    labelled = pages.filter(F.lower("html").rlike("<(article|main)\\b")).select("html")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, total = Counter(), Counter()
        for frame in frames:
            for page in frame["html"]:
                for kind, element, text, aside, label in tokens(page):
                    if aside:  # known without weights; its lists say nothing about lists elsewhere
                        continue
                    key, n = (f"word {element}", len(text.split())) if kind == "text" else (f"tag {element}", 1)
                    total[key] += n
                    inside[key] += n * label
        yield pd.DataFrame({"key": pd.Series(list(total), dtype=object), "inside": [inside[k] for k in total], "total": list(total.values())})

    sample = bounded_sample(labelled, F.col("html"), sample_pages)
    # Names that pages make up are rare and keep the default; so the sample bounds the rows here.
    counts = (
        sample.mapInPandas(count, "key string, inside long, total long").groupBy("key")
        .agg(F.sum("inside").alias("inside"), F.sum("total").alias("total")).filter("total >= 20")
        .collect()
    )
    return {
        row["key"]: 2 * row["inside"] / row["total"] - 1 if row["key"].startswith("word") else row["inside"] / row["total"] - 1
        for row in counts
    }


def scores(found: list[tuple[str, str, str, bool, bool]], weights: dict[str, float]) -> list[float]:
    """What each token adds to a region.

    Words of main text count up, other words and tags down. Where a page labels its
    articles, only what they hold counts up, and nothing between them counts down: the
    best region then spans all articles.
    """
    labelled = any(label and not aside and kind == "text" and text.strip() for kind, _, text, aside, label in found)
    result = []
    for kind, element, text, aside, label in found:
        words = len(text.split())
        if labelled:
            result.append(float(words) if label and not aside else 0.0)
        elif kind != "text":
            result.append(0.0 if aside else min(weights.get(f"tag {element}", -0.5), 0.0) - 0.01)
        else:
            result.append(-float(words) if aside else words * max(weights.get(f"word {element}", 1.0), 0.1))
    return result


def best_region(values: list[float]) -> tuple[int, int]:
    """Start and end of the consecutive values with the greatest sum above 0, by one scan."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for at, value in enumerate(values):
        if total <= 0:
            total, start = 0.0, at
        total += value
        if total > best:
            best, found = total, (start, at + 1)
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best region: its blocks in page order, joined by one space."""
    found = list(tokens(page))
    values = scores(found, weights)
    labelled = any(value > 0 and label for value, (*_, label) in zip(values, found))
    parts = []
    for kind, _, text, aside, label in found[slice(*best_region(values))]:
        if kind == "text" and not aside and (label or not labelled):
            parts.append(text)
        elif kind == "block":
            parts.append(" ")
    return _SPACE.sub(" ", html.unescape("".join(parts))).strip()


def extracted(page: str | Column, weights: dict[str, float]) -> Column:
    """The main text of an html column; empty for null and for pages without any."""
    small_batches()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(F.col(page) if isinstance(page, str) else page)


def extract_pages(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; repeated pages each get their row."""
    weights = learn_weights(pages) if weights is None else weights
    texts = pages.select("page_id", "url", extracted("html", weights).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
