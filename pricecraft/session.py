"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (a join side is broadcast only when its measured size is under
# the threshold, otherwise it stays a sort-merge join), splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Files hold these tables in a twentieth of the memory that their rows take, or less:
# keys and flags repeat. Spark compares file sizes with the broadcast threshold, so
# without this factor it would send tables of hundreds of MB through the driver.
ROWS_TO_FILE_SIZE = 20
# Shuffles start with at least so many partitions. Adaptive execution joins small ones, but
# can't split large ones in general, so with few a task's share would grow with the tables.
LEAST_PARTITIONS = 400
# Every table that a join broadcasts passes through the driver's memory, and the features take
# dozens of joins. With these sizes at most, their sum stays small however large the tables are.
MOST_BROADCAST = 1 << 20
# Rows take many times their compressed size once a task sorts them, so a task gets no more
# than this from files or a shuffle. Larger tables make more tasks, not larger ones.
MOST_READ_PER_TASK = 8 << 20
# The JVM never compiles a longer method, but interprets it for every row. Plans over the wide
# feature rows would have such methods, so Spark splits them by operator instead.
MOST_METHOD_BYTES = 8000


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pricecraft", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Session settings every job relies on: time zone, dynamic overwrite, generated code that
    the JVM compiles, and what keeps the memory of the driver and of a task bounded as tables grow."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.sources.fileCompressionFactor", str(ROWS_TO_FILE_SIZE))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), LEAST_PARTITIONS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    session = spark._jsparkSession.sessionState().conf()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(min(session.autoBroadcastJoinThreshold(), MOST_BROADCAST)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(min(session.filesMaxPartitionBytes(), MOST_READ_PER_TASK)))
    advised = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(min(advised, MOST_READ_PER_TASK)))
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(min(session.hugeMethodLimit(), MOST_METHOD_BYTES)))
    # rows dealt by style stay where they are for joins by style and country
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder of this cluster, as named by ``spark.checkpoint.dir``.

    Jobs write their stores and cut lineage there. A local session without the
    setting gets a fresh folder of its own, which is also registered as the
    checkpoint directory; a cluster session without it is an error, because a
    machine-local folder is not visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            folder = jdir.get()
    if folder:
        folder = folder.rstrip("/")
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(folder)
        return folder
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pricing jobs")
    folder = tempfile.mkdtemp(prefix="pricecraft-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder nobody has used yet, for one run's output."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system. Names that start
    with a dot, such as those of unfinished writes, are left out."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return [n for n in names if not n.startswith(".")]
