"""Document fingerprints from locally consistent parsing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace

SLOTS = 64
EMPTY = 0xFFFF
BYTES_AT_ONCE = 1 << 21
FIRST_LEVEL = 2  # phrases of this level on are compared; they span about ten bytes
BYTE_NAMES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _tossed(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of deterministic coin tossing: the lowest bit in which a label
    differs from the one before it, and the value of that bit. Neighbours that
    differ still differ; the range shrinks to its logarithm. 0 stands for no change."""
    before = np.concatenate([labels[:1], labels[:-1]])
    before[first] = ~labels[first]
    change = labels ^ before
    lowest = change & (~change + labels.dtype.type(1))
    place = np.bitwise_count(lowest - labels.dtype.type(1)).astype(np.uint8)
    coins = 2 * place + ((labels & lowest) != 0) + 1
    coins[change == 0] = 0
    return coins.astype(np.uint8)


def parse_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences of names into phrases and name each by its content.

    ``first`` marks where sequences start. Where a phrase starts depends on a few
    names around the place alone, so equal stretches are cut alike inside, wherever
    they stand. A run of one name stays in one phrase.
    """
    labels = names
    for _ in range(4):
        labels = _tossed(labels, first)
    left = np.concatenate([[0], labels[:-1]])
    right = np.concatenate([labels[1:], [0]])
    right[np.flatnonzero(first[1:])] = 0
    starts = (labels > left) & (labels > right)
    starts[np.flatnonzero(first[:-1]) + 1] = False  # no phrase of a single name at the start
    starts |= first
    begin = np.flatnonzero(starts)
    lengths = np.diff(np.append(begin, len(names)))
    offset = (np.arange(len(names)) - np.repeat(begin, lengths)).astype(np.uint64)
    whole = np.add.reduceat(_mixed(names + offset * np.uint64(0x9E3779B97F4A7C15)), begin)
    return _mixed(whole + lengths.astype(np.uint64)), first[begin]


def sketches(texts: list[bytes]) -> np.ndarray:
    """One row of 64 slots for each text: in each slot the least hash of the phrase
    names that fall into it. A text too short for higher phrases counts by its last."""
    out = np.full((len(texts), SLOTS), 1 << 62, dtype=np.int64)
    owner = np.flatnonzero([len(t) > 0 for t in texts])
    if not len(owner):
        return np.full((len(texts), SLOTS), EMPTY, dtype=np.uint16)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    first = np.zeros(len(data), dtype=bool)
    first[np.cumsum([0, *(len(texts[i]) for i in owner[:-1])])] = True
    names, level = BYTE_NAMES[data], 0
    while len(names):
        names, first = parse_level(names, first)
        level += 1
        belongs = np.cumsum(first) - 1
        alone = np.bincount(belongs, minlength=len(owner)) == 1
        counted = alone[belongs] if level < FIRST_LEVEL else np.ones(len(names), dtype=bool)
        hashed = _mixed(names[counted])
        slot = (hashed % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(out, (owner[belongs[counted]], slot), (hashed >> np.uint64(8)).astype(np.int64))
        going_on = ~alone[belongs]
        names, first, owner = names[going_on], first[going_on], owner[~alone]
    return np.where(out == 1 << 62, EMPTY, out % EMPTY).astype(np.uint16)


def with_phrase_fingerprint(docs: DataFrame, text: str, fingerprint: str = "fingerprint") -> DataFrame:
    """Add a fingerprint of the whole text: 64 slots of four hex digits.

    Phrases are built level by level from the bytes of the text. Texts that share
    long stretches share the phrases inside them, whatever stands before. Equal texts
    have equal fingerprints; null counts as empty, whose slots are all ``ffff``.
    A column named ``fingerprint`` is replaced.
    """
    Workspace(docs.sparkSession, "phrases")

    @F.pandas_udf("string")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows, part, size = [], [], 0
            for text in batch:
                part.append(text)
                size += len(text)
                if size >= BYTES_AT_ONCE:
                    rows.append(sketches(part))
                    part, size = [], 0
            rows.append(sketches(part))
            yield pd.Series([row.astype(">u2").tobytes().hex() for rows_ in rows for row in rows_])

    return docs.withColumn(fingerprint, parsed(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def with_likeness(docs: DataFrame, left: str, right: str, likeness: str) -> DataFrame:
    """Add the share of phrases that two fingerprints have in common, 0 to 1: the
    equal slots among those that either one fills. Two empty texts are alike."""

    @F.pandas_udf("double")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(bytes.fromhex("".join(s)), dtype=">u2").reshape(-1, SLOTS) for s in (a, b))
        filled = ((x != EMPTY) | (y != EMPTY)).sum(axis=1)
        same = ((x == y) & (x != EMPTY)).sum(axis=1)
        return pd.Series(np.where(filled == 0, 1.0, same / np.maximum(filled, 1)))

    return docs.withColumn(likeness, shared(left, right))
