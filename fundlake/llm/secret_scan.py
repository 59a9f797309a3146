"""Secrets in texts: known forms, and tokens that are too random to be words.

Assignments, access keys and long hexadecimal runs are found by pattern. Other
tokens take a battery of tests against the alphabet of their likely encoding:
chi-squared uniformity, runs above and below its middle, and serial correlation.
A token that passes for random is still reported only if ordinary words of its
length would hardly have such letters. The letter frequencies of European languages
give that probability, so it does not depend on the documents at hand; the share of
false discoveries is controlled over all tokens. All steps are built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundlake.llm.columns import let, whole_text
from fundlake.sources.storage import materialize

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = "(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/-_="
#: Letters of a hundred in English, French, German and Spanish text, on average.
LETTERS = {
    "a": 8.5, "b": 1.5, "c": 3.2, "d": 4.4, "e": 14.2, "f": 1.5, "g": 2.0, "h": 3.2, "i": 7.2, "j": 0.3, "k": 0.7, "l": 4.6, "m": 2.7,
    "n": 7.8, "o": 6.0, "p": 2.3, "q": 0.6, "r": 6.7, "s": 7.1, "t": 7.2, "u": 4.7, "v": 1.2, "w": 1.2, "x": 0.2, "y": 0.9, "z": 0.6,
}
#: Letters of words stick together, so sums over a word vary by more than independent draws.
SPREAD = 1.5
#: Letters of a word that differ in case from the one before or stand beside a digit, at most.
CHANGES = 0.15
_CHANGE = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
#: A random token exceeds this sum of three squared normal scores once in a thousand times.
PASSES = 16.3
#: Share of false discoveries among the random tokens reported.
FALSE_DISCOVERIES = 0.01
#: Probabilities are counted in steps of a power of e ** (1 / STEPS), down to e ** -MOST.
STEPS, MOST = 4, 60
#: Matches of a text that are walked through at once.
CHUNK = 256
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _span(start: Column, kind: int, match: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(match)).alias("end"), match.alias("match"))


def located(text: Column, pattern: str, kind: int, fits=None) -> Column:
    """Matches of ``pattern`` as structs ``start, kind, end, match`` in code points, in order.

    The pieces between matches give the places. ``fits`` can drop matches by
    their second group.
    """
    whole = F.lit(f"({pattern})")
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")

    def place(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
        steps = F.arrays_zip(found.alias("match"), between.alias("gap"))
        groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if fits else None
        steps = F.filter(steps, lambda s: s["match"].isNotNull())

        def walk(chunk: Column) -> Column:
            return F.aggregate(
                F.slice(steps, chunk * CHUNK + 1, CHUNK),
                F.struct(none.alias("spans"), F.lit(0).alias("at")),
                lambda state, s: F.struct(
                    F.concat(state["spans"], F.array(_span(state["at"] + s["gap"], kind, s["match"]))).alias("spans"),
                    (state["at"] + s["gap"] + F.length(s["match"])).alias("at"),
                ),
            )

        # Adding to a long list copies it; so chunks are walked apart and then moved to their places.
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / CHUNK).cast("int")), walk)
        walked = let(chunks, lambda parts: F.flatten(F.transform(parts, lambda part, i: let(
            F.aggregate(F.slice(parts, 1, i), F.lit(0), lambda total, p: total + p["at"]),
            lambda before: F.transform(part["spans"], lambda s: _span(s["start"] + before, kind, s["match"])),
        ))))
        if fits is None:
            return walked
        return let(groups, lambda g: F.filter(walked, lambda s, i: fits(F.get(g, i))))

    return let(F.regexp_extract_all(text, whole, F.lit(1)), lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none))


def battery(token: Column) -> Column:
    """How far a token is from random letters of its encoding: near 3 for random ones, high for words.

    The sum of the squared normal scores of the three tests; only an excess of
    repeated letters counts against uniformity.
    """
    n = F.length(token).cast("double")
    one_case = token.rlike("^([a-z]+|[A-Z]+)$")
    size = (
        F.when(one_case, 26).when(token.rlike("^[0-9a-f]+$") | token.rlike("^[0-9A-F]+$"), 16)
        .when(token.rlike("^[0-9a-z]+$") | token.rlike("^[0-9A-Z]+$"), 36)
        .otherwise(64)
    )
    letters = F.split(token, "")
    squares = F.aggregate(
        F.filter(F.array_distinct(letters), lambda c: c != ""),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), 2),
    )

    uniform = let(size.cast("double"), lambda a: F.greatest((squares * a / n - n - (a - 1)) / F.sqrt(2 * (a - 1)), F.lit(0.0)))
    digits = F.when(one_case, 10).otherwise(0)
    # Upper-case encodings use the letters after the 36th place of the alphabet.
    values = F.transform(F.filter(letters, lambda c: c != ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    scaled = let(
        size.cast("double"),
        lambda a: F.transform(
            values, lambda v: (F.when((v >= 36) & (a < 64), v - 26).otherwise(v) - digits + 0.5) / a - 0.5
        ),
    )

    def order_tests(u: Column) -> Column:
        steps = F.aggregate(
            u,
            F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("products")),
            lambda s, x: F.struct(
                x.alias("last"),
                (s["turns"] + F.when((s["last"] < 0) != (x < 0), 1.0).otherwise(0.0)).alias("turns"),
                (s["products"] + F.coalesce(s["last"] * x, F.lit(0.0))).alias("products"),
            ),
        )
        return let(
            steps,
            lambda s: F.pow((s["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2), 2) + F.pow(12 * s["products"] / F.sqrt(n - 1), 2),
        )

    return F.pow(uniform, 2) + let(scaled, order_tests)


def log_chance(token: Column) -> Column:
    """Logarithm of the chance that an ordinary word as long as ``token`` looks as random.

    The least likely of three things counts: letters as rare as these, as many changes
    between capitals, small letters and digits, and, where all letters are hexadecimal
    digits, no other letter among them.
    """
    total = sum(LETTERS.values())
    rarity = {letter: -math.log(share / total) for letter, share in LETTERS.items()}
    mean = sum(share / total * rarity[letter] for letter, share in LETTERS.items())
    sd = math.sqrt(sum(share / total * (rarity[letter] - mean) ** 2 for letter, share in LETTERS.items()))
    table = F.array(*[F.lit(rarity[letter] - mean) for letter in LETTERS])
    letters = F.filter(F.split(F.lower(token), ""), lambda c: c.rlike("[a-z]"))
    excess = F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ + table[F.ascii(c) - ord("a")])
    number = F.greatest(F.size(letters), F.lit(1))
    score = F.greatest(excess / (F.sqrt(number.cast("double")) * sd * SPREAD), F.lit(0.0))
    # The upper tail of the normal distribution, to within a few hundredths.
    tail = math.log(0.5) - 0.717 * score - 0.416 * score * score
    hexadecimal = math.log(sum(LETTERS[letter] for letter in "abcdef") / total)
    few = F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.size(letters) * hexadecimal).otherwise(0.0)
    steps = (F.length(token) - 1).cast("double")
    share = F.least((F.size(F.split(token, _CHANGE)) - 1) / steps, F.lit(0.999))
    # Chernoff's bound on so many changes.
    more = share * F.log(share / CHANGES) + (1 - share) * F.log((1 - share) / (1 - CHANGES))
    changes = F.when(share > CHANGES, -steps * more).otherwise(0.0)
    return F.least(tail, few, changes) + math.log(3)


def _tested(spans: Column) -> Column:
    """Tokens with the step of their chance to be words, 0 for those that do not pass for random."""

    def test(s: Column) -> Column:
        step = F.least(F.floor(-log_chance(s["match"]) * STEPS), F.lit(MOST * STEPS))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            F.when(battery(s["match"]) <= PASSES, F.greatest(step, F.lit(0))).otherwise(0).cast("int").alias("step"),
        )

    # Numbers alone are no secrets.
    return F.transform(F.filter(spans, lambda s: s["match"].rlike("[A-Za-z]")), test)


def discovery_limit(steps: DataFrame, share: float = FALSE_DISCOVERIES) -> int:
    """The lowest ``step`` that is still reported, by Benjamini and Hochberg.

    ``steps`` has one row per token. At most ``MOST`` times ``STEPS`` counts are ranked.
    """
    counts = steps.groupBy("step").agg(F.count("*").alias("tokens"))
    rank = F.sum("tokens").over(Window.orderBy(F.desc("step")))
    ranked = counts.select("step", rank.alias("rank"), F.sum("tokens").over(Window.partitionBy()).alias("all"))
    chance = F.exp(-F.col("step") / STEPS)
    found = ranked.filter(chance <= share * F.col("rank") / F.col("all")).agg(F.min("step")).first()[0]
    return MOST * STEPS + 1 if found is None else found


def scan_secrets(documents: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """``doc_id, spans`` of every document; spans are ``start, kind, end`` in order.

    Null texts have none. Random tokens that overlap a known form are not
    reported again. Repeated rows each get their row.
    """
    text = whole_text("text")
    known = F.concat(
        located(text, ASSIGN, 0, fits=lambda value: F.length(value) >= 6), located(text, ACCESS, 1), located(text, HEX, 2)
    )
    slim = F.array_sort(F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    scanned = materialize(
        documents.select("doc_id", slim.alias("known"), _tested(located(text, TOKEN, 3)).alias("tokens")), "secrets"
    )
    limit = discovery_limit(scanned.select(F.explode("tokens.step").alias("step")), share)
    fresh = F.filter(
        "tokens",
        lambda t: (t["step"] >= limit) & ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])),
    )
    more = F.transform(fresh, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return scanned.select("doc_id", F.array_sort(F.concat("known", more)).cast(_SPANS).alias("spans"))


def named_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
