"""Session settings that keep memory bounded and generated code compiled."""

from pyspark.sql import functions as F

from pricecraft.operators.joins import is_broadcast_size
from pricecraft.session import apply_job_conf, fresh_path


def test_a_small_file_of_many_rows_is_not_broadcast(spark):
    apply_job_conf(spark)
    path = fresh_path(spark, "flags")
    style = F.format_string("xx%08d-100", F.pmod(F.xxhash64("id"), F.lit(100_000_000)))
    spark.range(1_000_000).select(style.alias("style"), F.lit(1).alias("flag")).write.parquet(path)
    assert not is_broadcast_size(spark.read.parquet(path))


def test_shuffles_start_with_many_partitions(spark):
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    apply_job_conf(spark)
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        dealt = spark.range(500_000).repartition("id").select(F.spark_partition_id().alias("task")).distinct()
        assert dealt.count() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for name in sizes:
            spark.conf.unset(name)


def test_joins_broadcast_no_table_of_several_megabytes(spark):
    apply_job_conf(spark)
    styles = spark.range(100_000).select(F.format_string("xx%08d-100", "id").alias("style"))
    found = styles.join(styles.withColumn("flag", F.lit(1)), "style").agg(F.sum("flag"))
    assert found.collect()[0][0] == 100_000
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_rows_dealt_by_style_are_not_dealt_again_by_style_and_country(spark):
    apply_job_conf(spark)
    rows = spark.range(200_000).select(F.format_string("xx%08d-100", "id").alias("style"), F.lit("DE").alias("country_code"))
    flags = rows.select("style").withColumn("flag", F.lit(1))
    prices = rows.withColumn("price", F.lit(9.5))
    joined = rows.join(flags, "style").join(prices, ["style", "country_code"])
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_a_large_file_is_read_by_several_tasks(spark):
    apply_job_conf(spark)
    path = fresh_path(spark, "hashes")
    spark.range(0, 3_000_000, 1, 1).select(F.xxhash64("id").alias("hash")).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_generated_methods_stay_short_enough_for_the_jvm_to_compile(spark):
    apply_job_conf(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
