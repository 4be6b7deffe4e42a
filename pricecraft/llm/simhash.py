"""Near copies of documents by the bits of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.llm.workspace import Workspace, connected, other_columns, restored

BITS = 64
HASH_SEED = 42
BLOCK = 1024  # fingerprints compared at once


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: each bit is set if it is set in over half of
    the hashes of the word shingles. ASCII letters count as lower case and only
    ASCII white space parts words. A shorter text is one shingle; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, 1 << 16):
        part = words[start : min(start + (1 << 16), total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, 64 bits as a long. A null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64)
            yield pd.Series(bits.view(np.int64))

    return docs.withColumn("fingerprint", simhash(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def near_groups(docs: DataFrame, id_column: str, text: str, max_distance: int = 3, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, also over others between.

    Two fingerprints are linked if they differ in at most ``max_distance`` bits.
    Returns ``id_column``, ``fingerprint`` (long) and ``component_id``, the smallest
    id in the group, for every row of ``docs``. Null and empty texts have the
    fingerprint 0 and are linked like any other; repeated rows stay repeated.
    """
    work = Workspace(docs.sparkSession, "simhash")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    bits = work.store(with_fingerprint(rows, "text", shingle_words).select("id", "fingerprint"))
    groups = least_of_groups(bits.groupBy("fingerprint").agg(F.min("id").alias("first")), max_distance, work)
    return bits.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", F.col("least").alias("component_id"))


def least_of_groups(firsts: DataFrame, max_distance: int, work: Workspace) -> DataFrame:
    """For each ``fingerprint``, the ``least`` value of ``first`` in its group."""
    distinct = work.store(firsts)
    roots = connected(fingerprint_links(distinct, max_distance, work), work)
    grouped = work.store(
        distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("group_root")
        )
    )
    smallest = work.store(grouped.groupBy("group_root").agg(F.min("first").alias("least")))
    groups = work.store(grouped.join(smallest, "group_root").select("fingerprint", "least"))
    work.drop(distinct, roots, grouped, smallest)
    return groups


def keep_one_of_each_group(docs: DataFrame, id_column: str, text: str, max_distance: int = 3, shingle_words: int = 3) -> DataFrame:
    """The documents without near copies: of each group, the smallest id stays.

    Documents are told apart by id and text, so those without an id, or with one that
    others have too, go only if they are copies. Columns are kept.
    """
    work = Workspace(docs.sparkSession, "simhash")
    own = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))
    bits = with_fingerprint(docs.select(own.alias("own"), F.col(text).alias("text")), "text", shingle_words)
    groups = least_of_groups(bits.groupBy("fingerprint").agg(F.min("own").alias("first")), max_distance, work)
    kept = groups.select(F.col("least.id").alias("kept"), F.col("least.text_hash").alias("kept_hash")).distinct()
    rows = docs.select(other_columns(docs, id_column, text).alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    joined = rows.join(kept, F.col("id").eqNullSafe(F.col("kept")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
    order = Window.partitionBy("id", "text_hash").orderBy("text_hash")
    single = joined.withColumn("copy", F.row_number().over(order)).where("copy = 1")
    return single.select(*restored(single, docs.columns, "row", **{id_column: "id", text: "text"}))


def fingerprint_links(distinct: DataFrame, max_distance: int, work: Workspace) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all distinct fingerprints within reach.

    A fingerprint is cut into the fewest segments of which one must differ by at
    most one bit. Each segment is indexed once for each of its bits, with that bit
    deleted. So two fingerprints within reach share a key, and only those that do
    are compared. Rows of a key are compared in blocks, each of which returns a
    spanning forest, never all of its pairs.
    """
    segments = max_distance // 2 + 1
    width = -(-BITS // segments)
    keys = []
    for number in range(segments):
        low = number * width
        size = min(width, BITS - low)
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(_signed((1 << size) - 1)))
        for bit in range(size):
            without = segment.bitwiseAND(F.lit(_signed(~(1 << bit))))
            keys.append(F.struct(F.lit(low + bit).cast("short").alias("bit"), without.alias("rest")))
    index = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.bit", "key.rest")
    inside = Window.partitionBy("bit", "rest").orderBy("fingerprint")
    shared = (
        index.withColumn("place", F.row_number().over(inside))
        .withColumn("next", F.lead("fingerprint").over(inside))
        .where("place > 1 or next is not null")
    )
    blocks = work.store(
        shared.groupBy("bit", "rest", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(
            F.collect_list("fingerprint").alias("members")
        )
    )
    later = blocks.where("block > 0").select("bit", "rest", F.col("block").alias("later"), F.col("members").alias("others"))
    across = blocks.join(later, ["bit", "rest"]).where("block < later").select("members", "others")
    within = blocks.select("members", F.col("members").alias("others"))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def linked(members: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([_forest(x, y, max_distance) for x, y in zip(members, others, strict=True)])

    pairs = within.unionByName(across).select(F.explode(linked("members", "others")).alias("link"))
    links = work.store(pairs.select("link.a", "link.b").distinct())
    work.drop(blocks)
    return links


def _forest(members: np.ndarray, others: np.ndarray, max_distance: int) -> list[dict[str, int]]:
    """Links that connect whatever lies within reach across two blocks."""
    # unsigned, as bitwise_count takes the absolute value of a negative number
    rows, columns = (np.asarray(x, dtype=np.int64).view(np.uint64) for x in (members, others))
    near = np.bitwise_count(rows[:, None] ^ columns[None, :]) <= max_distance
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    links = []
    for i, j in zip(*np.nonzero(near), strict=True):
        a, b = int(members[i]), int(others[j])
        if (x := top(a)) != (y := top(b)):
            parent[max(x, y)] = min(x, y)
            links.append({"a": a, "b": b})
    return links


def _signed(bits: int) -> int:
    bits &= (1 << 64) - 1
    return bits - (1 << 64) if bits >> 63 else bits
