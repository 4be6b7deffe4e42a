"""External file and database sources: relational queries over JDBC,
settings sheets exported as CSV, central-bank exchange rates as XML, and the
manual price list as semicolon CSV.

Each reader returns a DataFrame in the layout the jobs already consume, so a
deployment can feed the jobs from these sources instead of Parquet tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.functions import last_by
from pricecraft.functions.text import blank_to_null, norm, strip_ws

SETTINGS_CELL_SCHEMA = "sheet string, row_no bigint, column_name string, cell string"
DAY_RATES = "array<struct<day: string, currency: string, rate: string>>"
POSITIVE_NUMBER = r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Digits, then perhaps one comma or point and more digits.
PLAIN_PRICE = "^[0-9]+([.,][0-9]+)?$"
# One field of a semicolon-separated line that starts with a semicolon. A quoted
# field may hold semicolons and doubled quotes.
FIELD = ';("(?:[^"]++|"")*+"|[^;]*+)'


def read_sql_source(
    spark: SparkSession,
    url: str,
    query: str,
    styles: DataFrame | Iterable[str] | None = None,
    style_column: str = "style",
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 64,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows of a relational query, optionally limited to a set of styles.

    The query runs as a sub-select, so a numeric ``partition_column`` with
    ``bounds`` splits the read into ``num_partitions`` parallel range queries
    instead of one connection pulling the whole result. ``styles`` is a
    DataFrame with a ``style`` column or a list; an empty or missing set
    means no filter. The style limit is a left semi join on the normalised
    key, so a large style set stays a distributed join rather than an
    ``IN`` list sent to the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) src")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    if styles is None:
        return df
    if not isinstance(styles, DataFrame):
        values = [s for s in styles if s is not None]
        if not values:
            return df
        styles = spark.createDataFrame([(s,) for s in values], "style string")
    keys = styles.select(norm("style").alias("__style_key")).distinct()
    return (
        df.withColumn("__style_key", norm(style_column))
        .join(keys, "__style_key", "left_semi")
        .drop("__style_key")
    )


def read_settings_table(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """One settings sheet exported as CSV, as (sheet, row_no, column_name,
    cell) text cells.

    The first line is the header; every cell is read as text. ``row_no``
    keeps the file order (it increases with the position in the file, which
    is what "later rows win" rules need). Cells are stripped and blanks
    become null here as well, so the result also reads well on its own; a
    file without data rows gives an empty table of the same layout.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    columns = [c for c in raw.columns if not c.startswith("_c")]
    if not columns:
        return spark.createDataFrame([], SETTINGS_CELL_SCHEMA)
    numbered = raw.select(*columns).withColumn("row_no", F.monotonically_increasing_id())
    long = numbered.unpivot("row_no", columns, "column_name", "cell")
    return long.select(
        F.lit(sheet).alias("sheet"),
        F.col("row_no").cast("bigint").alias("row_no"),
        F.col("column_name"),
        blank_to_null(F.col("cell").cast("string")).alias("cell"),
    )


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file of ``path`` as one row: ``file_name``, ``received_at`` (when it was
    last written) and its whole text as ``content``."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("content")
    )


def read_fx_rates(spark: SparkSession, path: str) -> DataFrame:
    """Daily reference rates from the XML files of ``path``; see ``fx_rates``."""
    return fx_rates(whole_files(spark, path), "content")


def read_manual_prices(spark: SparkSession, path: str) -> DataFrame:
    """Manual list prices from the CSV files of ``path``; see ``manual_prices``."""
    return manual_prices(whole_files(spark, path), "content")


def rates_of_document(document: str | None) -> list[dict[str, str | None]]:
    """All rates of a reference-rate file as text. The outer cube holds a cube for
    each day, and that one a cube for each currency. A file that isn't well-formed
    has none, even where its start is readable."""
    try:
        root = ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return []
    return [
        {"day": day.get("time"), "currency": rate.get("currency"), "rate": rate.get("rate")}
        for day in root.iterfind(".//{*}Cube/{*}Cube[@time]")
        for rate in day.findall("{*}Cube")
    ]


def fx_rates(files: DataFrame, document: str = "document") -> DataFrame:
    """Units of each currency per EUR on each day that the central bank's files hold.

    ``files`` has one file per row: ``file_name``, ``received_at`` and the XML text.
    Rates that aren't positive numbers are left out. Where a rate repeats, the file
    received last decides, then the greater file name, then the later place in the
    file; a correction so replaces only the rates that it holds. EUR is 1 on every
    day with a rate.
    """

    @F.pandas_udf(DAY_RATES)
    def parsed(documents: pd.Series) -> pd.Series:
        return documents.map(rates_of_document)

    found = files.select("received_at", "file_name", F.posexplode(parsed(document)).alias("place", "r"))
    day, rate = F.trim("r.day"), F.trim("r.rate")
    rates = found.select(
        "received_at",
        "file_name",
        "place",
        F.upper(strip_ws("r.currency")).alias("currency"),
        F.when(day.rlike(PLAIN_DATE), day.try_cast("date")).alias("rate_date"),
        F.when(rate.rlike(POSITIVE_NUMBER), rate.try_cast("double")).alias("rate"),
    ).where((F.col("rate") > 0) & (F.col("rate") < float("inf")) & F.col("rate_date").isNotNull() & (F.col("currency") != ""))
    own = F.struct("currency", F.when(F.col("currency") == "EUR", 1.0).otherwise(F.col("rate")).alias("rate"))
    euro = F.struct(F.lit("EUR").alias("currency"), F.lit(1.0).alias("rate"))
    with_euro = rates.select("received_at", "file_name", "place", "rate_date", F.inline(F.array(own, euro)))
    return last_by(with_euro, ["currency", "rate_date"], ["received_at", "file_name", "place"]).select("currency", "rate", "rate_date")


def csv_fields(line: Column) -> Column:
    """The fields of a semicolon-separated line, quotes taken off."""
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.rlike('(?s)^".*"$') & (F.length(f) > 1), inner(f)).otherwise(f))


def manual_prices(files: DataFrame, content: str = "content") -> DataFrame:
    """Manual EUR list price per material number from semicolon CSV files.

    ``files`` has one file per row: ``file_name``, ``received_at`` and the text. Its
    columns are found by the names in the first line, in any order. Lines without a
    material number or a readable price (decimal comma or point) are left out. Where a
    number repeats, the file received last decides, then the greater file name, then
    the later line; an unreadable price so never hides an earlier good one.
    """
    lines = F.filter(F.split(F.col(content), "\r?\n"), lambda line: F.trim(line) != "")
    header = F.transform(csv_fields(F.regexp_replace(F.get(lines, F.lit(0)), "^\ufeff", "")), strip_ws)
    place = lambda name: F.array_position(header, name).cast("int")
    table = F.struct(lines.alias("lines"), place("material_number").alias("sku_at"), place("list_price_eur").alias("price_at"))
    # as a generated row, so that the header is read once per file and not once per line
    tables = files.select("received_at", "file_name", F.inline(F.array(table))).where("sku_at > 0 and price_at > 0")
    each = tables.select("received_at", "file_name", "sku_at", "price_at", F.posexplode("lines").alias("place", "line")).where("place > 0")
    fields = each.withColumn("fields", csv_fields(F.col("line")))
    price = strip_ws(F.get("fields", F.col("price_at") - 1))
    rows = fields.select(
        "received_at",
        "file_name",
        "place",
        strip_ws(F.get("fields", F.col("sku_at") - 1)).alias("material_number"),
        F.when(price.rlike(PLAIN_PRICE), F.replace(price, F.lit(","), F.lit(".")).try_cast("double")).alias("list_price_eur"),
    ).where((F.col("material_number") != "") & F.col("list_price_eur").isNotNull())
    return last_by(rows, ["material_number"], ["received_at", "file_name", "place"]).select("material_number", "list_price_eur")
