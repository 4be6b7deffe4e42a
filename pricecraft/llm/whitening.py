"""Whitening of embeddings by an incremental eigendecomposition of their covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace, other_columns, restored

TINY = np.finfo(float).eps
CHUNK_ROWS = 8192  # vectors that one task adds one after the other
FAN_IN = 16  # partial results that one task combines
MOST_PASSES = 100


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The differences between each pole (row) and each root (column) of
    ``1 + sum(squares / (poles - x))``, for rising poles and positive squares.

    One root lies right of each pole. All are found at once: each step puts a curve
    with the two poles around a root through the present point, and halves the bracket
    where that curve leads out of it. A root is held as its distance from the nearer
    pole, so the differences stay exact to the last digits.
    """
    n = len(poles)
    ends = np.append(poles[1:], poles[-1] + squares.sum())
    middle = (poles + ends) / 2
    right = 1 + (squares / (poles - middle[:, None])).sum(axis=1) < 0
    right[-1] = False
    near = np.where(right, ends, poles)
    apart = poles - near[:, None]  # a row for each root until the end
    low, high = np.where(right, middle - near, 0.0), np.where(right, 0.0, middle - near)
    high[-1] = ends[-1] - poles[-1]
    root = (low + high) / 2
    left_side = np.tri(n, dtype=bool)
    for _ in range(80):
        gaps = apart - root[:, None]
        parts = squares / gaps
        value = 1 + parts.sum(axis=1)
        found = np.abs(value) <= 4 * TINY * n * (1 + np.abs(parts).sum(axis=1))
        if found.all():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        slopes = parts / gaps
        left = (slopes * left_side).sum(axis=1)
        slope = slopes.sum(axis=1)
        a, b = poles - near - root, ends - near - root
        c = value - a * left - b * (slope - left)
        half = (a + b) * value - a * b * slope
        turn = np.sqrt(np.maximum(half * half - 4 * a * b * value * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(half > 0, 2 * a * b * value / (half + turn), (half - turn) / (2 * c))
        moved = root + step
        inside = (moved > low) & (moved < high)
        root = np.where(found, root, np.where(inside, moved, (low + high) / 2))
    return (apart - root[:, None]).T


def rank_one(values: np.ndarray, basis: np.ndarray, along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns of ``basis``) after adding the outer
    product of ``along`` with itself.

    What ``basis`` does not reach becomes a new column. Eigenvectors that ``along``
    barely touches stay as they are. Of equal eigenvalues, whose eigenvectors are free
    to turn, all but one are turned out of its way. The rest follow from the roots.
    """
    inside = basis.T @ along
    outside = along - basis @ inside
    again = basis.T @ outside
    inside, outside = inside + again, outside - basis @ again
    length = np.linalg.norm(along)
    if np.linalg.norm(outside) > 1e-12 * length and basis.shape[1] < len(along):
        basis = np.column_stack([outside / np.linalg.norm(outside), basis])
        values, inside = np.append(0.0, values), np.append(np.linalg.norm(outside), inside)
    order = np.argsort(values, kind="stable")
    values, basis, inside = values[order], basis[:, order], inside[order]
    scale = TINY * 8 * max(values[-1] if len(values) else 0.0, length * length)
    touched = np.flatnonzero(np.abs(inside) * length > scale)
    if not len(touched):
        return values, basis
    for same in np.split(touched, np.flatnonzero(np.diff(values[touched]) > scale) + 1):
        if len(same) > 1:  # a reflection that leaves only the last one touched
            mirror = inside[same].copy()
            mirror[-1] += np.copysign(np.linalg.norm(mirror), mirror[-1])
            mirror /= np.linalg.norm(mirror)
            basis[:, same] -= 2 * np.outer(basis[:, same] @ mirror, mirror)
            inside[same] -= 2 * mirror * (mirror @ inside[same])
            inside[same[:-1]] = 0.0
            touched = np.setdiff1d(touched, same[:-1])
    poles = values[touched]
    gaps = secular_roots(poles, inside[touched] ** 2)
    # the squares that have exactly these roots keep the eigenvectors at right angles
    between = poles[None, :] - poles[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(-gaps / between, axis=1)))
    turned = np.copysign(exact, inside[touched])[:, None] / gaps
    turned /= np.linalg.norm(turned, axis=0)
    values, basis = values.copy(), basis.copy()
    values[touched] = poles - np.diag(gaps)
    basis[:, touched] = basis[:, touched] @ turned
    return values, basis


@dataclass
class Spectrum:
    """Number, sums and scatter of some vectors, the scatter as its leading
    eigenvalues and eigenvectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension, dtype=np.int64), np.zeros(0), np.zeros((dimension, 0)))

    def include(self, n: int, sums: np.ndarray, rank: int) -> None:
        """Count ``n`` vectors with these sums, whose scatter around their own mean is
        added separately."""
        if self.n:
            apart = (self.n * sums - n * self.sums) / (self.n * n)
            self.grow(apart * np.sqrt(self.n * n / (self.n + n)), rank)
        self.n, self.sums = self.n + n, self.sums + sums

    def grow(self, along: np.ndarray, rank: int) -> None:
        if along.any():
            self.values, self.basis = rank_one(self.values, self.basis, along)
            if len(self.values) > rank:
                order = np.argsort(self.values)[-rank:]
                self.values, self.basis = self.values[order], self.basis[:, order]

    def merge(self, other: Spectrum, rank: int) -> None:
        self.include(other.n, other.sums, rank)
        for value, column in zip(other.values, other.basis.T, strict=True):
            self.grow(np.sqrt(max(value, 0.0)) * column, rank)


@dataclass
class Whitening:
    """Means (as ``sums`` over ``n``), unit eigenvectors as columns of ``components``,
    their eigenvalues, and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    total: float

    def deviations(self, vectors: pd.Series) -> np.ndarray:
        """``n`` times each vector's distance from the mean, in whole numbers."""
        return np.stack(vectors.to_numpy()).astype(np.int64) * self.n - self.sums


def whole_numbers(vector: Column, steps: int) -> Column:
    """Vectors in steps of 1/``steps``, rounded down; what is not finite becomes null."""
    entry = lambda c: c.cast("double")
    finite = lambda c: ~F.isnan(entry(c)) & (F.abs(entry(c)) < float("inf"))
    return F.transform(vector, lambda c: F.when(finite(c), F.floor(entry(c) * steps)))


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has no null entry and the length that most vectors have."""
    whole = vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull()) & (F.size(vector) > 0))
    lengths = whole.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return whole.where(F.size(vector) == (lengths["length"] if lengths else 0))


def folded(parts: DataFrame, combine: Callable[[pd.DataFrame], pd.DataFrame]) -> dict | None:
    """Combine rows numbered by ``part`` into one, a few in each task."""
    last = parts.agg(F.max("part")).first()[0]
    while last:
        last //= FAN_IN
        groups = parts.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy("part")
        parts = groups.applyInPandas(combine, parts.schema)
    row = parts.first()
    return row.asDict() if row else None


def spectrum_of(vectors: DataFrame, vector: str, rank: int, work: Workspace) -> Spectrum | None:
    """Each partition adds its vectors one by one; then their spectra are merged."""

    def row(part: int, s: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [s.n], "sums": [s.sums], "values": [s.values], "basis": [s.basis.ravel()]})

    def spectrum(r) -> Spectrum:
        return Spectrum(int(r["n"]), np.array(r["sums"]), np.array(r["values"]), np.array(r["basis"]).reshape(len(r["sums"]), -1))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = None
        for batch in batches:
            for x in batch[vector]:
                seen = seen or Spectrum.empty(len(x))
                seen.include(1, np.asarray(x, dtype=np.int64), rank)
        if seen:
            yield row(TaskContext.get().partitionId(), seen)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        all_spectra = [spectrum(r) for _, r in rows.sort_values("n", ascending=False).iterrows()]
        for other in all_spectra[1:]:
            all_spectra[0].merge(other, rank)
        return row(rows["part"].iloc[0], all_spectra[0])

    schema = "part int, n long, sums array<long>, values array<double>, basis array<double>"
    found = folded(work.store(vectors.select(vector).mapInPandas(add, schema)), merge)
    return spectrum(found) if found else None


def covariance_times(vectors: DataFrame, vector: str, centre: Whitening, basis: np.ndarray, work: Workspace) -> tuple[float, np.ndarray]:
    """The total variance, and the covariance of all vectors times ``basis``."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, product = 0.0, np.zeros_like(basis)
        for batch in batches:
            if len(batch):
                apart = centre.deviations(batch[vector]) / centre.n
                total += float((apart * apart).sum())
                product += apart.T @ (apart @ basis)
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "total": [total], "product": [product.ravel()]})

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("total")
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "total": [rows["total"].sum()], "product": [np.sum(list(rows["product"]), axis=0)]})

    sums = work.store(vectors.select(vector).mapInPandas(add, "part int, total double, product array<double>"))
    found = folded(sums, combine)
    return found["total"] / centre.n, np.array(found["product"]).reshape(basis.shape) / centre.n


def fit(vectors: DataFrame, vector: str, components: int, rank: int, work: Workspace) -> Whitening | None:
    """The leading ``components`` of the covariance of all ``vectors``.

    The incremental decomposition follows ``rank`` dimensions. The covariance, taken over
    all vectors once more, is then diagonalised within them. With ``rank`` at least the
    vectors' length, that is exact; else it is repeated until the components stand still.
    """
    seen = spectrum_of(vectors, vector, rank, work)
    if seen is None:
        return None
    found = Whitening(seen.n, seen.sums, seen.basis, seen.values, 0.0)
    moved = seen.basis
    for _ in range(MOST_PASSES):
        basis = np.linalg.qr(moved)[0]
        found.total, moved = covariance_times(vectors, vector, found, basis, work)
        inner = basis.T @ moved
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        lead = np.argsort(-values)
        lead = lead[: min(components, int((values > 1e-12 * values.max(initial=0.0)).sum()))]
        found.components, found.values = basis @ turn[:, lead], values[lead]
        off = moved @ turn[:, lead] - found.components * found.values
        if not len(lead) or np.abs(off).max() <= 1e-13 * found.values[0] * len(basis):
            break
    return found


def whiten(vectors: DataFrame, vector: str, components: int = 32, rank: int = 128) -> DataFrame:
    """Project vectors on their principal components and scale each to variance 1.

    ``vector`` holds whole numbers (see ``whole_numbers``), so that means and deviations
    are exact in whatever order the tasks finish. Rows whose vector is null, empty, holds
    a null or has another length than most are left out. The covariance is that of all
    other rows, with their number as divisor.

    Returns these rows with their columns and ``n`` (their number), ``deviation`` (sum of
    squares of ``n`` times the vector less the sum of all vectors), ``whitened`` (array, by
    falling eigenvalue), ``explained`` (array: each component's share of the variance) and
    ``identity_error`` (largest absolute difference between the covariance of ``whitened``
    and the identity); columns of these names are replaced. Components without variance are
    left out, so equal vectors give empty arrays. Repeated rows count as often as they occur.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    rows = vectors.select(other_columns(vectors, vector).alias("row"), F.col(vector).cast("array<long>").alias("x"))
    rows = work.store(usable_vectors(rows, "x"))
    dealt = work.store(rows.select("x").repartition(1 + rows.count() // CHUNK_ROWS))
    model = fit(dealt, "x", components, rank, work)
    error = 0.0
    if model and len(model.values):
        scaled = model.components / np.sqrt(model.values)
        error = float(np.abs(scaled.T @ covariance_times(dealt, "x", model, scaled, work)[1] - np.eye(len(model.values))).max())
    explained = [float(v / model.total) for v in model.values] if model else []

    @F.pandas_udf("struct<deviation: long, whitened: array<double>>")
    def project(batch: pd.Series) -> pd.DataFrame:
        apart = model.deviations(batch)
        whitened = (apart / model.n) @ model.components / np.sqrt(model.values)
        return pd.DataFrame({"deviation": (apart * apart).sum(axis=1), "whitened": list(whitened)})

    added = ("n", "deviation", "whitened", "explained", "identity_error")
    columns = [c for c in vectors.columns if c not in added]
    done = rows.select("row", "x", project("x").alias("done"))
    return done.select(
        *restored(done, columns, "row", **{vector: "x"}),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("done.deviation").alias("deviation"),
        F.col("done.whitened").alias("whitened"),
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
