import random
import re

from fundlake.llm import secret_scan
from tests.llm.helpers import documents, prose

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_forms_match_the_plain_patterns(spark):
    # Made-up credentials for the test.
    texts = [
        None, "", 'é \U0001f600 Token = "abcdef123"', "token=token:abcdefg", "password: abc", "API_KEY='x' apikey:zzzzzz secret==123456",
        "AKIA" + "Q" * 16, "AKIA" + "Q" * 15 + " AKIAAKIA" + "7" * 20, "0" * 23, "f" * 24 + "g" + "a1" * 20, prose(1, 100), "token=abcdef" * 3,
    ]
    rows = secret_scan.scan_secrets(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.start, s.kind, s.end) for s in row.spans if s.kind < 3] == expected(texts[row.doc_id]), row.doc_id


def test_random_tokens_stand_out_from_long_words(spark):
    draw = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    # Made-up random keys among made-up long words.
    keys = ["".join(draw.choice(letters) for _ in range(36)) for _ in range(20)]
    long_words = ["".join(prose(i * 100 + j, 20).split())[:36] for i in range(100) for j in range(40)]
    texts = [f"{prose(i, 5)} {key} {prose(i + 50, 5)}" for i, key in enumerate(keys)]
    texts += [" ".join(long_words[i : i + 40]) for i in range(0, 4000, 40)]
    rows = {r.doc_id: r.spans for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    assert sum(any(s.kind == 3 for s in rows[i]) for i in range(20)) >= 18
    assert not any(rows[i] for i in range(20, len(texts)))


def test_a_random_key_is_found_in_a_single_document(spark):
    # Made-up keys of several alphabets.
    draw, lower = random.Random(8), "abcdefghijklmnopqrstuvwxyz"
    for alphabet, length in [(lower, 32), (lower.upper(), 40), (lower + lower.upper(), 32), (lower + lower.upper() + "0123456789", 32), ("0123456789ABCDEF", 32)]:
        key = "".join(draw.choice(alphabet) for _ in range(length))
        text = f"{prose(1, 50)} {key} {prose(2, 50)}"
        row = secret_scan.scan_secrets(documents(spark, [text])).first()
        assert [text[s.start : s.end] for s in row.spans] == [key]


def test_long_ordinary_tokens_are_left_alone(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft Rechtsschutzversicherungsgesellschaften", "anticonstitutionnellement internationalization",
        "state-of-the-art-and-then-some /usr/share/documentation/readme-first", "2024-10-01-report-final-version-2", "-" * 80, "x" * 60,
        "12345678901234567890123", "electroencefalografista_desproporcionadamente",
    ]
    assert not any(row.spans for row in secret_scan.scan_secrets(documents(spark, texts)).collect())


def test_places_stay_right_over_many_matches(spark):
    # Made-up hexadecimal runs.
    text = " é".join("0123456789abcdef" * 2 for _ in range(1500))
    row = secret_scan.scan_secrets(documents(spark, [text])).first()
    assert [(s.start, s.kind, s.end) for s in row.spans] == expected(text)


def test_an_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["password=abcdefg"]).selectExpr("*", "'x' as tokens", "1 as known")
    assert secret_scan.scan_secrets(docs.limit(0)).collect() == []
    assert [len(row.spans) for row in secret_scan.scan_secrets(docs.union(docs)).collect()] == [1, 1]
