import re

import pytest
from pyspark.sql import functions as F

from fundlake.llm import personal_data as pd_
from tests.llm.helpers import documents, prose

# Made-up addresses, card and phone numbers for the test.
TEXTS = [
    None, "", "mail a.b+c@mail.example.com, x@y", "a@b@c.example.org..", "1.2.3.4.5 300.1.1.1 01.002.3.4", "9" * 40,
    "card 4539 1488 0343 6467 and 4539148803436468", "+1 (555) 010-9999) +12 +123456789012345678", "\U0001f600 a@b.example.net é+4 12 345 67 89",
    "@@ a@ @b.c x@-.-", "4111-1111-1111-1111@example.com", "1 2 3", "+",
]
PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        total += int(d) if i % 2 == 0 else (int(d) * 2 - 9 if int(d) > 4 else int(d) * 2)
    return total % 10 == 0


@pytest.mark.parametrize("text", TEXTS)
def test_entities_match_the_plain_patterns(text):
    plain = sorted(
        (m.start(), kind, m.end()) for kind, (pattern, fits) in enumerate(PATTERNS) for m in re.finditer(pattern, text or "") if fits(m[0])
    )
    assert pd_.find_entities(text) == plain


def test_masking_leaves_clean_texts_alone(spark):
    docs = documents(spark, TEXTS + [prose(1, 50)])
    rows = {r.doc_id: r.text for r in pd_.mask_personal_data(docs).collect()}
    assert rows[len(TEXTS)] == prose(1, 50) and rows[0] is None and rows[1] == ""
    assert rows[2] == "mail [email], x@y"
    assert not any(pd_.find_entities(text) for text in rows.values())


def test_a_term_that_stands_only_next_to_an_entity_is_found(spark):
    around = [prose(i, 40) for i in range(40)]
    told = [f"{text} heron boss@example.com {prose(1000 + i, 40)}" for i, text in enumerate(around[:8])]
    rest = [f"{text} common {prose(2000 + i, 30)}" for i, text in enumerate(around[8:])]
    found = pd_.revealing_terms(documents(spark, told + rest)).filter(F.col("disclosure") >= pd_.REMOVE_FROM).collect()
    assert "heron" in {r.term for r in found} and "common" not in {r.term for r in found}
    masked = pd_.mask_personal_data(documents(spark, told + rest)).collect()
    assert not any("heron" in r.text or "@" in r.text for r in masked)


def test_repeated_and_null_texts_keep_their_rows_beside_revealing_terms(spark):
    told = [f"{prose(i, 40)} heron boss@example.com {prose(1000 + i, 40)}" for i in range(8)]
    rest = [prose(2000 + i, 40) for i in range(32)]
    found = pd_.with_personal_spans(documents(spark, told + told[:1] + rest + [None, ""])).collect()
    assert len(found) == 8 + 1 + 32 + 2
    heron = pd_.KINDS.index("remove")
    for row in found:
        text = row.document.text or ""
        at = [s["start"] for s in row.spans if s["kind"] == heron and text[s["start"] : s["end"]] == "heron"]
        assert at == ([text.index("heron")] if "heron" in text else [])


def test_copies_of_one_text_do_not_hide_independent_texts(spark):
    told = [f"{prose(i, 40)} heron boss@example.com {prose(1000 + i, 40)}" for i in range(10)]
    rest = [prose(2000 + i, 40) for i in range(200)]
    found = pd_.revealing_terms(documents(spark, told + told[:1] * 100 + rest)).collect()
    assert "heron" in {r.term for r in found}
    copies = pd_.revealing_terms(documents(spark, told[:1] * 100 + rest)).collect()
    assert not copies


def test_a_long_term_in_short_independent_texts_is_found(spark):
    # Made-up name and address for the test.
    told = [f"{prose(i, 6)} Featherstonehaughington boss@example.com {prose(1000 + i, 6)}" for i in range(8)]
    found = pd_.revealing_terms(documents(spark, told + [prose(2000 + i, 40) for i in range(100)])).collect()
    assert "featherstonehaughington" in {r.term for r in found}


def test_near_copies_of_one_text_are_not_independent(spark):
    words = f"{prose(1, 100)} heron boss@example.com {prose(2, 100)}".split()
    # Made-up copies: each has another word changed.
    copies = [" ".join([*words[:i], f"changed{i}", *words[i + 1 :]]) for i in range(0, 80, 4)]
    assert not pd_.revealing_terms(documents(spark, copies + [prose(2000 + i, 40) for i in range(100)])).collect()
