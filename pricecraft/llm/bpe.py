"""Byte-level BPE encoding and decoding by prefix tables."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace

# How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 250_000  # encodings that a worker remembers
KNOWN_PAIRS = 200_000  # pairs of tokens that a worker remembers
CHARS_AT_ONCE = 1 << 20  # so many characters are held as pieces, or one text if longer
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Vocabulary:
    """Token ranks and what decides whether two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves = {t: h for t in ranks if len(t) > 1 and (h := self._halves(t))}
        self.fits: dict[tuple[int, int], bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one, or None if merging its
        bytes never gets there."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= self.ranks[token]:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Finds the tokens that end at each byte, with their ranks and lengths.
        Tokens that merging never reaches are left out."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) == 1 or token in self.halves:
                found.add_word(token.decode("latin-1"), (rank, len(token)))
        found.make_automaton()
        return found

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What has stood at one end of the token while it was merged, each with
        the rank of the merge that ended it."""
        edge = [(token, NEVER)]
        while halves := self.halves.get(token):
            edge.append((halves[side], self.ranks[token]))
            token = halves[side]
        return edge

    def adjacent(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens as they are when they meet: no merge
        across the border comes before those that use up its two sides. Of equal
        merges the left one comes first."""
        if len(self.fits) > KNOWN_PAIRS:
            self.fits.clear()
        fit, right_edge = True, self._edge(self.tokens[right], 0)
        for a, left_end in self._edge(self.tokens[left], 1):
            for b, right_end in right_edge:
                rank = self.ranks.get(a + b, NEVER)
                if rank < left_end and rank <= right_end and rank < NEVER:
                    fit = False
        self.fits[left, right] = fit
        return fit


class PrefixTable:
    """The encoding of every prefix of some bytes, as the last token of each.

    A prefix has just one valid last token: the one that may follow the encoding
    of what stands before it. So bytes can be appended, or cut off and replaced,
    and only the entries from there on are worked out anew.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        last, solved = self.last, len(self.data)
        self.data += data
        fits, adjacent = self.vocabulary.fits, self.vocabulary.adjacent
        seen = max(0, solved - self.vocabulary.longest)
        for end, (token, length) in self.vocabulary.endings.iter(self.data[seen:].decode("latin-1")):
            begin = seen + end + 1 - length
            if begin + length <= solved:
                continue
            if begin:
                left = last[begin - 1]
                fit = fits.get((left, token))
                if not (adjacent(left, token) if fit is None else fit):
                    continue
            last.append(token)
            solved += 1
        if len(last) < len(self.data):
            raise ValueError("the vocabulary lacks single bytes")

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``end``."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self.last[start:]
        self.append(data + rest)

    def ids(self) -> list[int]:
        out, end, tokens = [], len(self.data), self.vocabulary.tokens
        while end:
            out.append(token := self.last[end - 1])
            end -= len(tokens[token])
        return out[::-1]


class PieceEncoder:
    """Encodings of the pieces met so far, packed as 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed. New pieces are taken in order, so that
        each one keeps the prefix table as far as it agrees with the one before."""
        pieces = [self.split(t) for t in texts]
        used = set().union(*pieces)
        if len(self.known) > KNOWN_PIECES:
            self.known = {piece: self.known[piece] for piece in used & self.known.keys()}
        table = PrefixTable(self.vocabulary)
        for piece in sorted(used - self.known.keys()):
            data = piece.encode()
            rank = self.vocabulary.ranks.get(data)
            if rank is None:
                same = next((i for i, (a, b) in enumerate(zip(data, table.data, strict=False)) if a != b), min(len(data), len(table.data)))
                table.replace(same, len(table.data), data[same:])
            self.known[piece] = np.array(table.ids() if rank is None else [rank], dtype=np.int32).tobytes()
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


def with_token_ids(docs: DataFrame, text: str, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column as ``array<int>``.

    Pieces are split by ``SPLIT_PATTERN`` and encoded one by one, without special
    tokens. Null counts as empty and gives no ids. The whole text is encoded,
    however long. A column named ``ids`` is replaced.
    """
    Workspace(docs.sparkSession, "tokens")
    vocabulary = Vocabulary(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(vocabulary)
        for batch in batches:
            packed, part, size = [], [], 0
            for text in batch:
                part.append(text.as_py())
                size += len(part[-1])
                if size >= CHARS_AT_ONCE:
                    packed += encoder.encode(part)
                    part, size = [], 0
            packed += encoder.encode(part)
            ends = np.cumsum([0, *map(len, packed)]) // 4
            values = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return docs.withColumn(ids, encode(F.coalesce(F.col(text), F.lit(""))))


def with_decoded_bytes(docs: DataFrame, ids: str, ranks: dict[bytes, int], data: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for. Null gives no bytes;
    an id that the vocabulary lacks is an error."""
    codes = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        codes[rank] = token.hex()
    table = F.split(F.lit(" ".join(codes)), " ")  # a constant for the planner, read by position

    def code(i: Column) -> Column:
        return F.coalesce(F.nullif(F.get(table, i), F.lit("")), F.raise_error(F.concat(F.lit("no token has the id "), i)))

    return docs.withColumn(data, F.coalesce(F.unhex(F.array_join(F.transform(ids, code), "")), F.lit(b"")))
