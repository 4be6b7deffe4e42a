"""Shards of nearly equal size that never split a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace, numbered, other_columns, restored

# Sizes of the atoms in order, as an array column ``sizes``, are cut into at
# most ``shards`` contiguous shards. ``fill`` is the greedy check: it fills one
# shard after the other up to a capacity and notes where each new one starts.
FILL = """aggregate(
    sizes,
    named_struct('load', 0L, 'cuts', cast(array() as array<int>), 'next', 0),
    (s, size) -> named_struct(
        'load', if(s.load + size > {capacity}, size, s.load + size),
        'cuts', if(s.load + size > {capacity}, array_append(s.cuts, s.next), s.cuts),
        'next', s.next + 1))"""

# Halve the range of capacities until the smallest feasible one is left. No
# capacity below the mean or the largest atom can do; their sum always does.
SEARCH = """aggregate(
    sequence(1, 63),
    named_struct('low', greatest(largest, cast(ceil(total / {shards}) as bigint)),
                 'high', largest + cast(ceil(total / {shards}) as bigint)),
    (r, step) -> if(r.low >= r.high, r,
        if(size({fill}.cuts) < {shards},
            named_struct('low', r.low, 'high', (r.low + r.high) div 2),
            named_struct('low', (r.low + r.high) div 2 + 1, 'high', r.high)))).high"""


def minimax_shards(rows: DataFrame, key: str, size: str, group: str, shards: int = 16, atoms: int = 1 << 16) -> DataFrame:
    """Put rows into contiguous shards whose largest is as small as possible.

    Rows that are equal in ``group`` always share a shard. Groups are ordered by
    their hash, and its leading bits join them to at most ``atoms`` atoms, so the
    list of sizes stays short for any number of rows. The smallest capacity that
    still needs at most ``shards`` shards is found by binary search with a greedy
    check, and the atoms are cut there. The largest shard exceeds the mean by
    less than the largest atom.

    ``size`` counts as 0 where null; null groups are one group. An empty table
    gives an empty result; a shard stays empty when there are too few groups.
    The result has the columns of ``rows``, then ``shard`` (int, from 0) and
    ``slot`` (long, gapless from 0 in each shard, in an order that depends on
    ``key`` alone). Columns of these names in ``rows`` are replaced.
    """
    work = Workspace(rows.sparkSession, "shards")
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    weight = F.coalesce(F.col(size), F.lit(0)).cast("long")
    atom = F.floor((F.xxhash64(group) / F.lit(2.0**64) + 0.5) * atoms).cast("int")
    placed = work.store(rows.select(other_columns(rows, key).alias("row"), F.col(key).alias("key"), atom.alias("atom"), weight.alias("weight")))
    sizes = placed.groupBy("atom").agg(F.sum("weight").alias("size"), F.count("*").alias("n"))
    # one row: at most ``atoms`` sizes in order; stored, so that it is not sorted anew for each step
    ordered = work.store(
        sizes.agg(
            F.sort_array(F.collect_list(F.struct("atom", "size"))).alias("atoms"),
            F.sum("size").alias("total"),
            F.max("size").alias("largest"),
            F.sum("n").alias("n"),
        ).withColumn("sizes", F.col("atoms.size"))
    )
    # a lambda holds the capacity, so that it is searched for only once
    fill = FILL.format(capacity="capacity")
    first = F.expr(f"transform(array({_search(shards)}), capacity -> {fill}.cuts)[0]")
    cuts = ordered.select("n", F.transform(first, lambda i: F.col("atoms")[i]["atom"]).alias("cuts")).first()
    starts = F.array(*[F.lit(c) for c in cuts["cuts"] or []]).cast("array<int>")
    shard = F.size(F.filter(starts, lambda c: c <= F.col("atom")))
    slots = numbered(placed.select("row", "key", shard.alias("shard")), ["shard"], "key", cuts["n"] or 0, "slot")
    return slots.select(*restored(slots, columns, "row", **{key: "key"}), "shard", "slot")


def _search(shards: int) -> str:
    return SEARCH.format(shards=shards, fill=FILL.format(capacity="(r.low + r.high) div 2"))
