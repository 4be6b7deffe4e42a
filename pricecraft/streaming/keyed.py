"""A keyed table kept up to date by a streaming query.

Each micro-batch writes only its own rows, reduced to one for each key, into
``v=<batch id>``. Reading puts the batches together and reduces them again.
Every so many batches, everything up to there is also written as one full copy
(``full=<batch id>``), so that reads stay short. A folder counts once its
``_SUCCESS`` marker exists. When a query restarts, Spark replays the uncommitted
batch with the same id, which replaces its folder: no row is lost or counted
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricecraft.session import list_folder, path_exists

BATCH_PREFIX = "v="
FULL_PREFIX = "full="


class KeyedStreamTable:
    """``reduce`` leaves one row for each key. It keeps the columns, and reducing
    parts first gives the same rows as reducing everything at once."""

    def __init__(self, spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame], full_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.reduce = reduce
        self.full_every = full_every

    def _folder(self, prefix: str, batch_id: int) -> str:
        return f"{self.path}/{prefix}{batch_id:012d}"

    def _committed(self, prefix: str) -> list[int]:
        names = [n for n in list_folder(self.spark, self.path) if n.startswith(prefix)]
        return sorted(int(n[len(prefix) :]) for n in names if path_exists(self.spark, f"{self.path}/{n}/_SUCCESS"))

    def read(self, full_before: int | None = None) -> DataFrame | None:
        """The table after its last batch, or None before the first one.
        ``full_before`` leaves out full copies from that batch on."""
        full = [i for i in self._committed(FULL_PREFIX) if full_before is None or i < full_before][-1:]
        folders = [self._folder(FULL_PREFIX, i) for i in full]
        folders += [self._folder(BATCH_PREFIX, i) for i in self._committed(BATCH_PREFIX) if not full or i > full[0]]
        return self.reduce(self.spark.read.parquet(*folders)) if folders else None

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.reduce(rows).write.mode("overwrite").parquet(self._folder(BATCH_PREFIX, batch_id))
        if (batch_id + 1) % self.full_every == 0:
            self.read(full_before=batch_id).write.mode("overwrite").parquet(self._folder(FULL_PREFIX, batch_id))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single
    file as a one-file glob, so its parent folder is the base path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"
