"""Selecting documents by an ordinal regression on graded ratings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace, other_columns, restored

FEATURES = 1 << 18
KNOWN_TOKENS = 500_000  # hashed tokens that a worker remembers
SHAPES = 1 << 12
STEM_LETTERS = 4
DAMPING = 0.25  # long texts have more features, so their sum counts for less
LEAST_TEXTS = 3  # rarer features say nothing
LETTERS = re.compile(r"\w+")


class TokenHashes(dict):
    """Each token's hashed word, stem and shape, in one number."""

    def __missing__(self, token: str) -> int:
        word = token.lower().strip(".,;:!?*#%&$|\"'()")
        shape = LETTERS.sub("A" if token.isupper() and len(word) > 1 else "a", token)
        if len(self) > KNOWN_TOKENS:
            self.clear()
        code = (_hash(word, FEATURES) * FEATURES + _hash(word[:STEM_LETTERS] + "-", FEATURES)) * SHAPES + _hash(shape, SHAPES)
        self[token] = code
        return code


def _hash(text: str, size: int) -> int:
    return xxhash.xxh64_intdigest(text.encode()) % size


def hashed_features(text: str, known: TokenHashes) -> np.ndarray:
    """The features that a text has: its words and their stems; for each shape of
    token, how common it is, in steps of a factor of two; and so for repeats."""
    tokens = text.split()
    if not tokens:
        return np.zeros(0, dtype=np.int32)
    codes = np.fromiter(map(known.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    shapes = np.bincount(codes % SHAPES)
    shapes = np.append(shapes, np.count_nonzero(codes[1:] == codes[:-1]))
    present = np.flatnonzero(shapes)
    level = np.log2(len(tokens) / shapes[present]).astype(np.int64)
    common = (present * 64 + level) * 2654435761 % FEATURES
    codes = np.unique(codes // SHAPES)
    return np.unique(np.concatenate([codes // FEATURES, codes % FEATURES, common])).astype(np.int32)


@dataclass
class OrdinalModel:
    """One weight for each hashed feature, shared by all grades, and the ordered
    thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """The probability of reaching each grade from 1 on, a column for each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))

    def score(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / (len(features) + 1) ** DAMPING)


def fit(examples: list[np.ndarray], grades: np.ndarray, steps: int = 300, rate: float = 0.1, ridge: float = 1e-5) -> OrdinalModel:
    """Fit a cumulative-link (logit) model to graded examples by gradient steps.

    Without two different grades, everything is expected to get the one grade.
    """
    top = int(max(grades, default=0))
    thresholds = np.linspace(-1.0, 1.0, top) if top > 1 else np.zeros(top)
    weights = np.zeros(FEATURES)
    if len(set(grades)) < 2:
        return OrdinalModel(weights, np.full(top, -50.0))
    common = np.bincount(np.concatenate(examples), minlength=FEATURES) >= LEAST_TEXTS
    scale = np.array([len(x) + 1.0 for x in examples]) ** -DAMPING
    examples = [x[common[x]] for x in examples]
    lengths = np.array([len(x) for x in examples])
    flat, owner = np.concatenate(examples), np.repeat(np.arange(len(examples)), lengths)
    reached = grades[:, None] > np.arange(top)[None, :]
    moments = [np.zeros(FEATURES + top), np.zeros(FEATURES + top)]
    for step in range(1, steps + 1):
        scores = np.bincount(owner, weights[flat], minlength=len(examples)) * scale
        # a grade lies between two thresholds: its likelihood is the difference of two tails
        tails = np.hstack([np.ones((len(grades), 1)), OrdinalModel(weights, thresholds).at_least(scores), np.zeros((len(grades), 1))])
        rows = np.arange(len(grades))
        upper, lower = tails[rows, grades], tails[rows, grades + 1]
        like = np.maximum(upper - lower, 1e-9)
        upper_slope, lower_slope = upper * (1 - upper) / like, lower * (1 - lower) / like
        push = (upper_slope - lower_slope) * scale
        slope = np.concatenate([ridge * weights - np.bincount(flat, push[owner], minlength=FEATURES) / len(grades), np.zeros(top)])
        for t in range(top):
            slope[FEATURES + t] = (upper_slope[grades == t + 1].sum() - lower_slope[grades == t].sum()) / len(grades)
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        change = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= change[:FEATURES]
        thresholds = np.sort(thresholds - change[FEATURES:])
    return OrdinalModel(weights, thresholds)


def graded_examples(docs: DataFrame, ratings: DataFrame, id_column: str, text: str, grade: str, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of at most ``most`` rated documents, picked by the hash
    of their id. A document with several ratings counts with its lowest."""
    rated = ratings.where(F.col(grade).isNotNull() & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("rated"))
    picked = rated.agg(F.min(grade).alias("grade")).orderBy(F.xxhash64("rated"), "rated").limit(most)

    @F.pandas_udf("binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = TokenHashes()
        for batch in batches:
            yield pd.Series([hashed_features(t, known).tobytes() for t in batch])

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # at most ``most`` short rows are sent out
    rows = texts.join(F.broadcast(picked), F.col("id") == F.col("rated")).select(features("text").alias("x"), "grade").collect()
    return [np.frombuffer(r["x"], dtype=np.int32) for r in rows], np.array([r["grade"] for r in rows], dtype=np.int64)


def train(docs: DataFrame, ratings: DataFrame, id_column: str, text: str, grade: str, most: int = 12_000) -> OrdinalModel:
    """Fit the model to ``ratings``, whose ``grade`` is a whole number from 0 up.

    The fit reads ``most`` documents at most; that bounds what reaches the driver.
    """
    Workspace(docs.sparkSession, "quality")
    return fit(*graded_examples(docs, ratings, id_column, text, grade, most))


def select_graded(docs: DataFrame, text: str, model: OrdinalModel, wanted: int, least: float = 0.5) -> DataFrame:
    """The documents that reach the grade ``wanted`` with a probability of at
    least ``least``, each with its ``expected_grade`` and this ``probability``.

    Null counts as an empty text, which has no features, so the thresholds alone
    grade it. Repeated rows stay repeated. Columns of the two names are replaced. Where
    no rating reached ``wanted``, the model can't tell who does: all documents stay, with
    a null probability.
    """
    if wanted > len(model.thresholds):
        least = 0.0

    @F.pandas_udf("struct<expected: double, reached: double>")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = TokenHashes()
        for batch in batches:
            tails = model.at_least(np.array([model.score(hashed_features(t, known)) for t in batch], dtype=float))
            reached = tails[:, wanted - 1] if 0 < wanted <= tails.shape[1] else np.full(len(batch), 1.0 if wanted <= 0 else None)
            yield pd.DataFrame({"expected": tails.sum(axis=1), "reached": reached})

    rest = other_columns(docs, text)
    found = docs.select(rest.alias("_row"), F.col(text).alias("_text"), grade(F.coalesce(F.col(text), F.lit(""))).alias("_grade"))
    columns = [c for c in docs.columns if c not in ("expected_grade", "probability")]
    return found.where(F.coalesce("_grade.reached", F.lit(0.0)) >= least).select(
        *restored(found, columns, "_row", **{text: "_text"}),
        F.col("_grade.expected").alias("expected_grade"),
        F.col("_grade.reached").alias("probability"),
    )
