"""Builders for small document tables."""

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, lang=None, source=None):
    """Documents numbered from 0 in the order of ``texts``."""
    rows = [
        (i, t, (lang or {}).get(i), (source or {}).get(i, "s"), None if t is None else len(t)) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed: int, words: int) -> str:
    """Made-up words; equal seeds give equal texts."""
    import random

    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfglmnrst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(words))
