"""What the corpus operators share: stored intermediates, gapless numbering
and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecraft.session import fresh_path, path_exists

# Arrow batches stay small however long the texts are.
ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """The intermediate tables of one operator run, in the cluster's shared folder.

    A stored table cuts the lineage: when an executor is lost, only the work
    since the last stored table runs again. The shuffle files behind a table are
    given back as soon as it is written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = fresh_path(spark, name)
        self.tables = 0
        for key, value in ARROW_BATCH_CONF.items():
            spark.conf.set(key, value)

    def store(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored._workspace_path = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete tables of this run that nothing reads any more."""
        for df in stored:
            path = df._workspace_path
            if path.startswith(self.folder) and path_exists(self.spark, path):
                hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def other_columns(df: DataFrame, *used: str) -> Column:
    """The columns that an operator only carries along, packed into one struct,
    so that their names never meet its own."""
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return F.struct(*rest) if rest else F.struct(F.lit(None).cast("string").alias("none"))


def restored(df: DataFrame, columns: list[str], carried: str, **own: str) -> list[Column]:
    """Undo ``other_columns``: the original columns in their order, where
    ``own`` names those that now come from a column of ``df``."""
    return [(F.col(own[c]) if c in own else F.col(f"{carried}.`{c}`")).alias(c) for c in columns]


def numbered(rows: DataFrame, groups: list[str], key: str, total: int, number: str, cell_rows: int = 100_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group may hold most of the table, so no task sorts a whole group: rows go
    to cells of about ``cell_rows`` by the hash of ``key``, each cell is numbered
    by itself, and the sizes of the cells before it are added. ``total`` is the
    number of rows. Rows with one and the same key share a cell.
    """
    cells = 1 + total // cell_rows
    placed = rows.withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(cells)))
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*groups, "_cell").agg(F.count("*").alias("_n"))
    starts = sizes.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_cell").alias("_c"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(*groups, "_cell").orderBy(key)
    ranked = placed.withColumn("_rank", F.row_number().over(inside) - 1)
    same = F.col("_cell") == F.col("_c")
    for i, g in enumerate(groups):
        same = same & (F.col(g) == F.col(f"_g{i}"))
    return (
        ranked.join(starts, same)
        .withColumn(number, (F.col("_start") + F.col("_rank")).cast("long"))
        .drop("_cell", "_rank", "_c", "_start", *[f"_g{i}" for i in range(len(groups))])
    )


def connected(links: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``. The result has one row (``node``,
    ``root``) for each node that is not its own root. Large and small stars
    alternate: each node hands its neighbours on to the smallest one it knows,
    until only stars are left. This takes a few rounds, even for long chains.
    """
    edges = work.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = _star(both, F.col("root") > F.col("node"), work)
        small = _star(large, F.lit(True), work, own=True)
        work.drop(edges, large)
        edges = small
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return edges
        state = now


def _star(edges: DataFrame, sent: Column, work: Workspace, own: bool = False) -> DataFrame:
    least = work.store(edges.groupBy("node").agg(F.min("root").alias("seen")))
    centre = F.least("seen", "node").alias("root")
    moved = edges.join(least, "node").where(sent).select(F.col("root").alias("node"), centre)
    if own:
        moved = moved.unionByName(least.select("node", centre))
    stars = work.store(moved.where("node <> root").distinct())
    work.drop(least)
    return stars
