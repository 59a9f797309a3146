import random

import pytest
import tiktoken

from fundlake.llm import byte_pairs
from tests.llm.helpers import documents

PARTS = ["a", "b", "e", "'", "re", "s", " ", "  ", "\n", "\t", "é", "ß", "1", "23", "!", "...", "日本", "😀", "the", "ing", "\x1c", " "]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_pairs.PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def other(encoder):
    return tiktoken.Encoding("same", pat_str=byte_pairs.PIECES, mergeable_ranks=encoder.ranks, special_tokens={})


def made_up(draw: random.Random, parts: int) -> str:
    return "".join(draw.choice(PARTS) for _ in range(draw.randint(0, parts)))


def test_ids_match_merging_pair_by_pair(encoder, other):
    draw = random.Random(1)
    texts = [made_up(draw, 60) for _ in range(1000)] + ["", "x" * 5000, "ab" * 3000, " " * 3000, "<|endoftext|>"]
    texts += ["".join(chr(draw.choice([draw.randrange(0xD7FF), draw.randrange(0xE000, 0x110000)])) for _ in range(20)) for _ in range(300)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == other.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
        assert encoder.ids_from(encoder.prefixes(text)) == ids


def test_every_prefix_of_a_piece_is_encoded(encoder, other):
    piece = "unbelievablenesses"
    last = encoder.last_tokens(piece.encode())
    for end in range(1, len(piece) + 1):
        assert encoder.ids_from(last[:end]) == other.encode_ordinary(piece[:end])


def test_edits_leave_what_encoding_anew_gives(encoder):
    draw = random.Random(2)
    for _ in range(2000):
        text, new = made_up(draw, 40), made_up(draw, 4)
        start = draw.randint(0, len(text))
        end = draw.choice([start, len(text), min(len(text), start + 3)])
        edited, last = encoder.replace(text, encoder.prefixes(text), start, end, new)
        assert edited == text[:start] + new + text[end:]
        assert last.tolist() == encoder.prefixes(edited).tolist()


def test_documents_round_trip(spark, ranks, other):
    texts = ["Hello there, it's  fine.\n\n", None, "", "same", "same", "日本語 é" * 9000]
    docs = documents(spark, texts).withColumn("ids", byte_pairs.token_ids("text", ranks))
    rows = docs.select("doc_id", "ids", byte_pairs.token_bytes("ids", ranks).alias("bytes")).orderBy("doc_id").collect()
    assert [row.ids for row in rows] == [other.encode_ordinary(text or "") for text in texts]
    assert [bytes(row.bytes) for row in rows] == [(text or "").encode() for text in texts]
    assert docs.limit(0).collect() == []


def test_indexed_texts_follow_their_edits(spark, ranks, encoder):
    indexed = byte_pairs.index_texts(documents(spark, ["one two three", None, "left alone"]), ranks)
    edits = spark.createDataFrame([(0, 4, 7, "2"), (0, 13, 13, "s"), (1, 0, 0, "new"), (9, 0, 1, "no text")], "doc_id long, start int, end int, new string")
    rows = {row.doc_id: row for row in byte_pairs.edit_texts(indexed, edits, ranks).collect()}
    assert {i: row.text for i, row in rows.items()} == {0: "one 2 threes", 1: "new", 2: "left alone"}
    assert all(row["last"] == encoder.prefixes(row.text).tolist() for row in rows.values())


def test_a_byte_without_a_token_is_an_error(encoder):
    small = byte_pairs.PrefixEncoder(b"YQ== 0\nYg== 1\nYWI= 2\n")
    assert small.encode("abba") == [2, 1, 0]
    with pytest.raises(ValueError, match="no token"):
        small.encode("c")
