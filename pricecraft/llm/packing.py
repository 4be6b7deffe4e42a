"""Training batches with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace, numbered, other_columns, restored

STEPS = 512  # lengths told apart between one power of two and the next


def optimal_bounds(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets that need least padding.

    ``longest`` and ``counts`` are a histogram in ascending order. Padding costs
    what a bucket's rows are short of its bound, so for fixed rows the padded
    total is to be least. ``best[i]`` is that total for the first i cells. The best
    last cut never moves back as i grows, so halves of a range share the search.
    """
    cells = len(counts)
    if not cells:
        return []
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    best = np.concatenate([[0.0], np.full(cells, np.inf)])
    cuts = []
    for _ in range(min(buckets, cells)):
        following, cut = np.full(cells + 1, np.inf), np.zeros(cells + 1, dtype=np.int64)
        following[0] = 0.0
        ranges = [(1, cells, 0, cells - 1)]
        while ranges:
            low, high, first, last = ranges.pop()
            if low > high:
                continue
            middle = (low + high) // 2
            starts = np.arange(first, min(last, middle - 1) + 1)
            totals = best[starts] + (before[middle] - before[starts]) * longest[middle - 1]
            k = int(np.argmin(totals))
            following[middle], cut[middle] = totals[k], starts[k]
            ranges += [(low, middle - 1, first, starts[k]), (middle + 1, high, starts[k], last)]
        best = following
        cuts.append(cut)
    bounds, end = [], cells
    for cut in reversed(cuts):
        if end:
            bounds.append(int(longest[end - 1]))
            end = int(cut[end])
    return bounds[::-1]


def pack(rows: DataFrame, key: str, length: str, budget: int = 1 << 17, buckets: int = 16) -> DataFrame:
    """Deal rows into batches of one length bucket each, at most ``budget`` tokens.

    The bucket bounds minimise the padding over the histogram of all lengths.
    Lengths are exact up to 512 and told apart to a part in 512 beyond, so the
    histogram stays short for any table; each bound is the greatest length that
    occurs in its cell. A batch holds as many rows as fit when each is padded to
    the bucket's bound. A row longer than the budget is a batch of its own; none is
    cut. The last batch of a bucket may be smaller.

    A null or negative length counts as 0. Repeated rows are packed each. The
    result has the columns of ``rows``, then ``bucket`` (int), ``padded_length``
    (long), ``batch`` (long, from 0 in each bucket) and ``place`` (long, from 0 in
    each batch); columns of these names in ``rows`` are replaced.
    """
    Workspace(rows.sparkSession, "packing")
    columns = [c for c in rows.columns if c not in ("bucket", "padded_length", "batch", "place")]
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("long")
    rows = rows.select(other_columns(rows, key).alias("row"), F.col(key).alias("key"), size.alias("size"))
    size = F.col("size")
    power = F.greatest(F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double"))) - int(np.log2(STEPS)), F.lit(0))
    cell = F.struct(power.alias("power"), F.call_function("shiftright", size, power.cast("int")).alias("step"))
    histogram = rows.groupBy(cell.alias("cell")).agg(F.max(size).alias("longest"), F.count("*").alias("n")).collect()
    histogram.sort(key=lambda c: c["longest"])
    longest, counts = (np.array([c[x] for c in histogram], dtype=np.int64) for x in ("longest", "n"))
    bounds = F.array(*[F.lit(b).cast("long") for b in optimal_bounds(longest, counts, buckets)]).cast("array<long>")
    placed = rows.select("row", "key", F.size(F.filter(bounds, lambda b: b < size)).alias("bucket"))
    placed = numbered(placed, ["bucket"], "key", int(counts.sum()), "place").withColumn("padded_length", F.get(bounds, F.col("bucket")))
    fits = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return placed.select(
        *restored(placed, columns, "row", **{key: "key"}),
        "bucket",
        "padded_length",
        F.floor(F.col("place") / fits).alias("batch"),
        (F.col("place") % fits).alias("place"),
    )
