"""Nearest vectors by cosine, searched over one-bit codes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace

BOUNDED = "query_id long, vec_id long, low double, high double"


@lru_cache(maxsize=8)
def rotation(dimension: int, bits: int, seed: int = 7) -> np.ndarray:
    """Turns vectors into ``bits`` components at random, the same wherever it is made.

    Its rows are orthonormal, so inner products stay as they are. It is what a random
    rotation does to vectors that were filled up with zeros.
    """
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((max(bits, dimension), dimension)))
    return (q * np.sign(np.diag(r))).T


def encode(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of turned unit vectors, and the inner product of each
    vector with the corner of the cube that its bits name."""
    turned = vectors @ rotation(vectors.shape[1], bits)
    corner = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), corner


def signs_of(codes: np.ndarray, dimension: int, bits: int) -> np.ndarray:
    """The corners of the cube that codes name, as unit vectors."""
    width = max(bits, dimension)
    return (np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(width))


def estimate(query: np.ndarray, signs: np.ndarray, corner: np.ndarray, confidence: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of turned queries with encoded vectors, and error bounds.

    The product with the corner, over the vector's own product with it, has the
    right mean. Its error shrinks with the root of the number of bits; ``confidence``
    says how many of its standard deviations the bound covers.
    """
    spread = np.sqrt(np.maximum(0, 1 - corner**2) / max(1, signs.shape[1] - 1)) / corner
    return query.astype(np.float32) @ signs.T / corner, confidence * spread


def inner_product(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def usable_vectors(vectors: DataFrame, id_column: str, vector: str, is_query: str) -> DataFrame:
    """``id``, ``v`` (double), ``norm``, ``length`` and ``asked`` of all vectors that have
    a direction: not null or zero, and without null or non-finite components."""
    component = F.transform(F.col(vector), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), component.alias("v"), F.expr(is_query).alias("asked"))
    usable = rows.where(
        "id is not null and v is not null and size(v) > 0 and exists(v, x -> x <> 0)"
        " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    return usable.withColumns({"length": F.size("v"), "norm": F.sqrt(inner_product("v", "v"))})


def without_surplus_copies(usable: DataFrame, k: int) -> DataFrame:
    """Equal vectors are equally near to everything, so of each group of them only the
    k + 1 smallest ids can be among anybody's ``k`` nearest. The others go before anything
    is compared, however large the group."""
    same = Window.partitionBy("v").orderBy("id")
    return usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")


def with_code(usable: DataFrame, bits: int) -> DataFrame:
    """``id``, ``length``, the packed code and its correction scalar of each vector."""

    @F.pandas_udf("struct<code: binary, corner: double>")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": [b""] * len(vectors), "corner": 0.0})
        for _, same in vectors.groupby(vectors.map(len)):
            codes, corner = encode(_unit(np.stack(same.to_numpy())), bits)
            out.loc[same.index, "code"] = pd.Series([c.tobytes() for c in codes], index=same.index, dtype=object)
            out.loc[same.index, "corner"] = corner
        return out

    return usable.select("id", "length", coded("v").alias("c")).select("id", "length", "c.code", "c.corner")


def candidates(usable: DataFrame, work: Workspace, k: int, bits: int, confidence: float, block_rows: int) -> DataFrame:
    """Pairs (``query_id``, ``vec_id``) that may be among the ``k`` nearest.

    Queries and codes are dealt into blocks, and each pair of blocks is one small task.
    A vector stays while its upper bound reaches the lower bound of the query's ``k``-th
    best, first within its block and then over all blocks.
    """
    count = usable.agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).first()
    blocks, query_blocks = 1 + count["n"] // block_rows, 1 + count["asked"] // block_rows

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        return rows.withColumns({own: number, other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))})

    asked = dealt(usable.where("asked").select("id", "length", "v"), "query_block", query_blocks, "block", blocks)
    known = dealt(work.store(with_code(without_surplus_copies(usable, k), bits)), "block", blocks, "query_block", query_blocks)

    def bounded(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return search_block(queries, rows, k, bits, confidence)

    keys = ["length", "block", "query_block"]
    found = asked.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInPandas(bounded, BOUNDED)
    query = Window.partitionBy("query_id")
    placed = found.withColumn("place", F.row_number().over(query.orderBy(F.desc("low"))))
    least = F.max(F.when(F.col("place") == k, F.col("low"))).over(query)
    return placed.withColumn("least", least).where("least is null or high >= least").select("query_id", "vec_id")


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, bits: int, confidence: float) -> pd.DataFrame:
    """What one block of codes may add to the nearest of each query, with bounds."""
    out = [pd.DataFrame({"query_id": [], "vec_id": [], "low": [], "high": []})]
    if len(queries) and len(rows):
        ids, query_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
        asked = _unit(np.stack(queries["v"].to_numpy()))
        dimension = asked.shape[1]
        codes = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(ids), -1)
        signs, corner = signs_of(codes, dimension, bits), rows["corner"].to_numpy()
        for start in range(0, len(asked), 256):
            part = slice(start, start + 256)
            guess, error = estimate(asked[part] @ rotation(dimension, bits), signs, corner, confidence)
            guess[query_ids[part][:, None] == ids[None, :]] = -np.inf
            low = guess - error
            kth = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
            query, row = np.nonzero((guess + error >= kth[:, None]) & np.isfinite(guess))
            out.append(pd.DataFrame({"query_id": query_ids[part][query], "vec_id": ids[row], "low": low[query, row], "high": (guess + error)[query, row]}))
    return pd.concat(out, ignore_index=True)


def nearest(
    vectors: DataFrame, id_column: str, vector: str, is_query: str, k: int = 5, bits: int = 1024, confidence: float = 2.5, block_rows: int = 8192
) -> DataFrame:
    """The ``k`` vectors of largest cosine for each row that satisfies the SQL
    condition ``is_query``, among all other rows.

    Every vector is held as the sign bits that a random rotation gives it, with one
    correction scalar. The estimates and their error bounds decide which vectors can
    still be among the nearest. Only those, a few in a hundred at most, are fetched and
    compared exactly, in double precision. A bound fails about once in 160 vectors at the
    default ``confidence``, but rarely where it matters, so nearly all true neighbours are
    found. ``bits`` is at least the length of the vectors.

    Null vectors, zero vectors and those with null or non-finite components take no part;
    vectors are compared with others of their length. Ties go to the smaller id. Ids must
    tell rows apart. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    fewer than ``k`` rows where there are fewer vectors.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    usable = work.store(usable_vectors(vectors, id_column, vector, is_query))
    pairs = candidates(usable, work, k, bits, confidence, block_rows)
    asked = usable.select(F.col("id").alias("query_id"), F.col("v").alias("q"), F.col("norm").alias("query_norm"))
    known = usable.select(F.col("id").alias("vec_id"), "v", "norm")
    # summed in the same order for each pair, so that equal vectors have equal scores
    score = inner_product("v", "q") / (F.col("norm") * F.col("query_norm"))
    scored = pairs.join(asked, "query_id").join(known, "vec_id").select("query_id", "vec_id", score.alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
