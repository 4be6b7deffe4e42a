"""Daily units per style and country, kept up to date from a stream of
order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import RunConfig
from pricecraft.operators import extracts as ex
from pricecraft.streaming.keyed import KeyedStreamTable, stream_source_path

KEY = ["order_date", "country_code", "style"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEY).agg(F.sum("quantity").cast("long").alias("quantity"))


def run_daily_sales_stream(
    spark: SparkSession,
    source: str,
    headers: DataFrame,
    articles: DataFrame,
    cfg: RunConfig,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count every item file available under ``source`` into the keyed daily
    table and return it. Identical item rows count once across batches: the
    stream de-duplicates them in its state store (RocksDB, so the state
    spills to disk instead of living on the heap)."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    items = reader.parquet(stream_source_path(spark, source)).dropDuplicates()
    table = KeyedStreamTable(spark, f"{root}/table", summed)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(ex.daily_style_sales(headers, batch, articles, cfg), batch_id)

    query = (
        items.writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = table.read()
    if result is None:
        empty = spark.read.schema(schema).parquet(source).limit(0)
        return ex.daily_style_sales(headers, empty, articles, cfg)
    return result.select(*KEY, "quantity")
