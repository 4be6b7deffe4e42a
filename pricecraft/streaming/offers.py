"""Latest offer per product link, kept up to date from a stream of scraped
offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecraft.config import RunConfig
from pricecraft.operators import competitors as comp
from pricecraft.operators import extracts as ex
from pricecraft.streaming.keyed import KeyedStreamTable, stream_source_path


def run_latest_offers_stream(
    spark: SparkSession,
    source: str,
    rates: DataFrame,
    cfg: RunConfig,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every offer file available under ``source`` and return the
    keyed table. An older late row never replaces a newer one. Rerunning with the same ``root`` resumes from its checkpoint."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, source))
    table = KeyedStreamTable(spark, f"{root}/table", comp.latest_offers)

    def in_eur(batch: DataFrame) -> DataFrame:
        return comp.offers_in_eur(ex.competitor_offers(batch, cfg), cfg.countries, rates, cfg.offers_in_row_currency)

    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: table.write_batch(in_eur(batch), batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = table.read()
    if result is None:
        return comp.latest_offers(in_eur(spark.read.schema(schema).parquet(source).limit(0)))
    return result
