"""Byte-level BPE that keeps the last token of every prefix of a text.

The merge order of a byte-pair vocabulary gives each byte string one encoding, and
every token of an encoding ends the encoding of some prefix. So one number a byte, the
last token of the prefix that ends there, holds the encodings of all prefixes at once.
A token may end a prefix if it and the last token before it would not have merged in
another way, and exactly one token does.

The encoding of a text is read off these numbers from its end. Text added at the end
leaves them as they are, and after an edit only those near it are computed anew.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import small_batches, whole_text

#: Pieces that are encoded apart: English endings, letters, digits, other signs and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters beyond its end that can decide where a piece ends.
LOOKAHEAD = 2
#: Encoded pieces, and pairs of tokens, that a worker remembers.
REMEMBERED = 500_000


def read_ranks(path: str | None = None) -> bytes:
    """A rank file: one base64 token and its rank a line.

    Without a path, the many-language vocabulary in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()
#: First bytes of a piece whose last tokens are remembered: other pieces go on from there.
HEAD = 6


class PrefixEncoder:
    """Encodes texts by the ranks of a vocabulary; holds no state of a text."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._endings = {token[at:] for token in self.ranks for at in range(len(token))}
        self._pieces = regex.compile(PIECES)
        self._splits: dict[bytes, tuple[bytes, bytes]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}
        self._heads: dict[bytes, list[int]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens that merge last into ``token``, of two or more bytes."""
        if token not in self._splits:
            parts = [token[at : at + 1] for at in range(len(token))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, len(self.ranks)), at) for at, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._splits[token] = (parts[0], parts[1])
        return self._splits[token]

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether an encoding can hold ``right`` after ``left``.

        Goes back through the merges of both, last one first. The two must not have had
        parts side by side that merge before the next merge on either side.
        """
        rank, unranked = self.ranks.get, len(self.ranks)
        # Ranks of the merges that took the parts in; a tie goes to the merge further left.
        left_next = right_next = unranked
        while True:
            across = rank(left + right, unranked)
            if across < left_next and across <= right_next and across < unranked:
                return False
            if len(left) > 1 and (len(right) == 1 or rank(left) > rank(right)):
                left_next, left = rank(left), self._halves(left)[1]
            elif len(right) > 1:
                right_next, right = rank(right), self._halves(right)[0]
            else:
                return True

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of a piece; ``known`` holds those of its first prefixes."""
        last, ranks, endings, fits = list(known or []), self.ranks, self._endings, self._fits
        for end in range(len(last) + 1, len(piece) + 1):
            start = end - 1
            while start >= 0 and (part := piece[start:end]) in endings:
                token = ranks.get(part)
                if token is not None:
                    if start == 0:
                        break
                    pair = (last[start - 1], token)
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) >= REMEMBERED:
                            fits.clear()
                        fit = fits[pair] = self._follows(self.tokens[pair[0]], part)
                    if fit:
                        break
                start -= 1
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")
            last.append(token)
        return last

    def ids_from(self, last: list[int]) -> list[int]:
        """The encoding of a text, from the last tokens of its prefixes."""
        ids: list[int] = []
        end = len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """The token ids of a text."""
        known, ids = self._known, []
        for piece in self._pieces.findall(text):
            found = known.get(piece)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                data = piece.encode("utf-8")
                head = data[:HEAD]
                if head not in self._heads:
                    if len(self._heads) >= REMEMBERED:
                        self._heads.clear()
                    self._heads[head] = self.last_tokens(head)
                found = known[piece] = tuple(self.ids_from(self.last_tokens(data, self._heads[head])))
            ids.extend(found)
        return ids

    def decode(self, ids) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def prefixes(self, text: str) -> np.ndarray:
        """The last token of every prefix of a whole text, piece by piece."""
        found = [self.last_tokens(piece.encode("utf-8")) for piece in self._pieces.findall(text)]
        return np.array([token for piece in found for token in piece], dtype=np.int32)

    def replace(self, text: str, last: np.ndarray, start: int, end: int, new: str) -> tuple[str, np.ndarray]:
        """``text`` with ``new`` for its characters ``start`` to ``end``, and its last tokens.

        ``last`` are those of ``text``. Pieces that end well before the change keep
        theirs, and so do all pieces after the first one that starts where an old one
        did; in a changed piece, the prefixes before the change do.
        """
        edited = text[:start] + new + text[end:]
        shift = len(edited) - len(text)
        at = _boundary(self._pieces, text, start)
        ahead = self._pieces.finditer(text, at)
        old = next(ahead, None)
        kept = len(text[:at].encode("utf-8"))
        done, byte = [last[:kept]], kept
        for piece in self._pieces.finditer(edited, at):
            begin = piece.start()
            while old is not None and old.start() + shift < begin:
                old = next(ahead, None)
            if begin >= start + len(new) and old is not None and old.start() + shift == begin:
                done.append(last[len(last) - len(edited[begin:].encode("utf-8")) :])
                break
            data = piece.group().encode("utf-8")
            # A piece that starts before the change begins as an old piece did.
            same = len(edited[begin : max(begin, min(start, piece.end()))].encode("utf-8"))
            here = old is not None and begin < start and old.start() == begin
            same = min(same, len(old.group().encode("utf-8"))) if here else 0
            done.append(np.array(self.last_tokens(data, last[byte : byte + same].tolist()), dtype=np.int32))
            byte += len(data)
        return edited, np.concatenate(done)


def _boundary(pieces: regex.Pattern, text: str, start: int) -> int:
    """Where the first piece starts that a change at ``start`` can touch."""
    at = 0
    for piece in pieces.finditer(text, 0, start):
        if piece.end() + LOOKAHEAD > start:
            break
        at = piece.end()
    return at


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> PrefixEncoder:
    """One encoder a worker and vocabulary, shared by its tasks."""
    return PrefixEncoder(ranks)


def token_ids(text: str | Column, ranks: bytes) -> Column:
    """The token ids of a text as ``array<int>``; null has none.

    ``ranks`` is the content of a rank file, sent to the tasks with the code.
    """
    small_batches()

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks)
        for texts in batches:
            yield pd.Series([np.array(encoder.encode(text or ""), dtype=np.int32) for text in texts], dtype=object)

    return encode(text)


def token_bytes(ids: str | Column, ranks: bytes) -> Column:
    """The bytes that an array of token ids stands for."""
    small_batches()

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks)
        for arrays in batches:
            yield pd.Series([encoder.decode(array.tolist()) for array in arrays], dtype=object)

    return decode(ids)


def index_texts(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, text, last``: texts (null: empty) with the last token of every prefix."""
    small_batches()

    @F.pandas_udf("array<int>")
    def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks)
        for texts in batches:
            yield pd.Series([encoder.prefixes(text) for text in texts], dtype=object)

    return documents.select("doc_id", whole_text("text").alias("text")).withColumn("last", prefixes("text"))


def edit_texts(indexed: DataFrame, edits: DataFrame, ranks: bytes) -> DataFrame:
    """The texts of ``index_texts`` after ``edits``, encoded anew only near these.

    ``edits`` has ``doc_id, start, end, new``: characters ``start`` to ``end`` of the
    indexed text become ``new``. ``start`` and ``end`` at the text's length append to it.
    The edits of a text must not overlap; of several at one place, the last by ``new``
    ends up first. Texts without edits stay, and edits without a text are ignored.
    """
    changes = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "new")), asc=False).alias("edits"))
    small_batches()

    @F.pandas_udf("text string, last array<int>")
    def edit(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks)
        for texts, lasts, lists in batches:
            rows = []
            for text, last, planned in zip(texts, lasts, lists):
                # From the end, so that earlier places stay where they are.
                for change in planned if planned is not None else ():
                    text, last = encoder.replace(text, last, change["start"], change["end"], change["new"])
                rows.append((text, last))
            yield pd.DataFrame(rows, columns=["text", "last"])

    return indexed.join(changes, "doc_id", "left").select("doc_id", edit("text", "last", "edits").alias("edited")).select("doc_id", "edited.*")
