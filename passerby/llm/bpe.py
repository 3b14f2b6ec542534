"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding.
``PrefixEncoder`` keeps those last tokens: following them back from the end
gives the encoding, appending bytes only extends the list, and after an edit
only the prefixes near it change.  A token may follow another when encoding
the two together gives these two again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.functions import arrow_udf, pandas_udf

# How texts are split before encoding; \s means Unicode white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for texts of ASCII characters only, where Python's faster expressions will do.
ASCII_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""

# Stands for the token before the first one.
FIRST = -1

# Stands for the rank of two parts that are no token together.
NO_TOKEN = 1 << 60

# Texts whose ids are sent on together; few, as a worker holds them all at once.
TEXTS_AT_ONCE = 256


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token ranks from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """Tokens by bytes and by id, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 300_000):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.remembered, self.known, self.halves_of = remembered, {}, {}
        # Finds every token that ends at a place; bytes stand in it as the characters 0 to 255.
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()

    def merged(self, data: bytes, parts_left: int = 1) -> list[int]:
        """Encoding by definition: merge the lowest-ranked pair until none is left, or no more than ``parts_left`` parts."""
        rank_of, parts = self.ranks.get, [data[i:i + 1] for i in range(len(data))]
        pairs = [rank_of(a + b, NO_TOKEN) for a, b in zip(parts, parts[1:])]
        while len(parts) > parts_left and (lowest := min(pairs)) != NO_TOKEN:
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            for j in range(max(0, i - 1), min(i + 1, len(pairs))):
                pairs[j] = rank_of(parts[j] + parts[j + 1], NO_TOKEN)
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens merged last into ``token``; a byte is its own halves, and a token that merging never gives has none."""
        found = self.halves_of.get(token, False)
        if found is False:
            data = self.bytes_of[token]
            found = (token, token) if len(data) == 1 else None
            if self.merged(data) == [token] and len(data) > 1:
                found = tuple(self.merged(data, 2))
            self.halves_of[token] = found
        return found

    def unmerged(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their bytes are encoded together.

        They don't if a part that ends ``left`` and one that begins ``right``
        would have merged with each other before merging within their tokens.
        """
        ranks, bytes_of, earlier = self.ranks, self.bytes_of, NO_TOKEN
        while ranks.get(bytes_of[left] + bytes_of[right], NO_TOKEN) >= earlier:
            # Undo the later merge of the two; of equal ones the left came first.
            inner_left, inner_right = self.halves(left)[1], self.halves(right)[0]
            if inner_left != left and (left > right or inner_right == right):
                earlier, left = left, inner_left
            elif inner_right != right:
                earlier, right = right + 1, inner_right
            else:
                return True
        return False

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` may come after ``before``, or at the start when that is ``FIRST``."""
        if len(self.known) >= self.remembered:
            self.known.clear()
        fits = self.known[before << 24 | token] = self.halves(token) is not None and (
            before == FIRST or self.unmerged(before, token))
        return fits


class PrefixEncoder:
    """The encoding of one byte string, kept up to date under appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        v, last, done = self.vocabulary, self.last, len(self.data)
        self.data += more
        last.extend([None] * len(more))
        known, follows, begin = v.known.get, v.follows, max(0, done + 1 - v.longest)
        for at, (token, size) in v.endings.iter(self.data[begin:].decode("latin-1")):
            end = begin + at
            if last[end] is None:
                before = last[end - size] if end >= size else FIRST
                fits = known(before << 24 | token)
                if fits or fits is None and follows(before, token):
                    last[end] = token

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``.

        Last tokens after the edit are worked out again until as many in a row
        as the longest token has bytes are what they were; the rest can't differ.
        """
        old, tail, step = self.last[end:], self.data[end:], self.vocabulary.longest
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new)
        for i in range(0, len(tail), step):
            self.append(tail[i:i + step])
            if self.last[-step:] == old[i:i + step]:
                self.data += tail[i + step:]
                self.last += old[i + step:]
                break

    def tokens(self) -> list[int]:
        out, end, last, bytes_of = [], len(self.data), self.last, self.vocabulary.bytes_of
        while end:
            token = last[end - 1]
            out.append(token)
            end -= len(bytes_of[token])
        return out[::-1]


class KnownPieces(dict):
    """The ids of pieces as bytes of 32-bit integers, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary, remembered: int):
        super().__init__()
        self.vocabulary, self.remembered, self.older = vocabulary, remembered, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(PrefixEncoder(self.vocabulary, piece.encode()).tokens(), np.int32).tobytes()
        if len(piece) <= 64:
            if 2 * len(self) >= self.remembered:  # pieces not used again until the next time go
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes whole texts piece by piece, remembering the pieces seen last."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 500_000):
        self.vocabulary, self.known = vocabulary, KnownPieces(vocabulary, remembered)
        self.ascii_pieces = re.compile(ASCII_SPLIT_PATTERN, re.ASCII).findall
        self.pieces = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(
            r"\S", r"\P{White_Space}")).findall

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        pieces = self.ascii_pieces(text) if text.isascii() else self.pieces(text)
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)


class TextDecoder:
    """Turns token ids back into bytes; needs no more than the tokens by id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: np.ndarray | None) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, () if ids is None else ids.tolist()))


@lru_cache(maxsize=1)
def _coders(lines: tuple[str, ...]) -> tuple[TextEncoder, TextDecoder]:
    """Kept by a worker for its next tasks, with the pieces it knows."""
    vocabulary = Vocabulary(read_ranks(list(lines)))
    return TextEncoder(vocabulary), TextDecoder(vocabulary.ranks)


def coded_parts(texts: pa.Array, encoder: TextEncoder, decoder: TextDecoder | None = None) -> Iterator[pa.StructArray]:
    """The ids of ``texts``, and the bytes they stand for if there is a ``decoder``, some texts at a time."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        ids = [encoder.encode(t) for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        fields = {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))}
        if decoder:
            fields["bytes"] = pa.array([decoder.decode(i) for i in ids], pa.binary())
        yield pa.StructArray.from_arrays(list(fields.values()), list(fields))


def shared_ranks(spark: SparkSession, ranks_path: str) -> Broadcast[tuple[str, ...]]:
    """The lines of a rank file, a few megabytes.  Only the driver needs to have the file."""
    with open(ranks_path) as lines:
        return spark.sparkContext.broadcast(tuple(lines))


def encode_texts(docs: DataFrame, ranks_path: str, tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """``docs`` (needs ``text``) with an array column of token ids; it replaces a column of that name.

    ``decoded`` names a further column for the bytes that the ids stand for,
    decoded by the same task, for checking that nothing is lost.  Null and
    empty texts have no ids, and these decode to no bytes.
    """
    lines = shared_ranks(docs.sparkSession, ranks_path)

    @arrow_udf("ids array<int>, bytes binary" if decoded else "ids array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _coders(lines.value)
        for batch in texts:
            yield from coded_parts(batch, encoder, decoder if decoded else None)

    coded = encode(F.col("text"))
    names = {tokens: "ids"} | ({decoded: "bytes"} if decoded else {})
    others = [c for c in docs.columns if c not in names]
    return docs.select(*[F.col(f"`{c}`") for c in others], coded.alias("coded")).select(
        *[F.col(f"`{c}`") for c in others], *[F.col(f"coded.{field}").alias(name) for name, field in names.items()])


def decode_texts(encoded: DataFrame, ranks_path: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column of the bytes that its token ids stand for; it replaces a column of that name."""
    lines = shared_ranks(encoded.sparkSession, ranks_path)

    @pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = TextDecoder(read_ranks(list(lines.value)))
        for batch in ids:
            yield pd.Series([decoder.decode(i) for i in batch])

    return encoded.withColumn(decoded, decode(F.col(tokens)))


def ids_digest(tokens: Column) -> Column:
    """SHA-256 of the decimal ids joined by single spaces."""
    return F.sha2(F.array_join(tokens.cast("array<string>"), " "), 256)
