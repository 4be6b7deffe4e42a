"""File and database sources: each reader gives the layout the jobs consume.

The files and the database rows here are small inputs made up for the test.
"""

import os
import tempfile

from pricecraft.sources.files import (
    fx_rates,
    manual_prices,
    read_fx_rates,
    read_manual_prices,
    read_settings_table,
    read_sql_source,
)
from pricecraft.sources.settings import read_settings_sheet, sheet_rows


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


FX_XML = """<?xml version="1.0" encoding="UTF-8"?>
<gesmes:Envelope xmlns:gesmes="http://www.gesmes.org/xml/2002-08-01" xmlns="http://www.ecb.int/vocabulary/2002-08-01/eurofxref">
  <gesmes:subject>Reference rates</gesmes:subject>
  <Cube>
    <Cube time="2026-11-27">
      <Cube currency="USD" rate="1.0412"/>
      <Cube currency="CHF" rate="0.9321"/>
      <Cube currency="GBP" rate="0.8345"/>
    </Cube>
  </Cube>
</gesmes:Envelope>
"""


def test_read_fx_rates_adds_eur(spark):
    folder = tempfile.mkdtemp(prefix="fx-")
    path = _write(folder, "eurofxref-daily.xml", FX_XML)
    rows = {r["currency"]: (r["rate"], str(r["rate_date"])) for r in read_fx_rates(spark, path).collect()}
    assert rows == {
        "USD": (1.0412, "2026-11-27"),
        "CHF": (0.9321, "2026-11-27"),
        "GBP": (0.8345, "2026-11-27"),
        "EUR": (1.0, "2026-11-27"),
    }


def test_read_manual_prices_decimal_comma_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="manual-")
    path = _write(
        folder,
        "manual.csv",
        "material_number;list_price_eur\n ABC-1 ;279,5\nABC-2;\n;10\nABC-3;n/a\nABC-4;99\n",
    )
    rows = sorted(tuple(r) for r in read_manual_prices(spark, path).collect())
    assert rows == [("ABC-1", 279.5), ("ABC-4", 99.0)]


def test_read_settings_table_feeds_sheet_rows(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    path = _write(folder, "margins.csv", "country,margin,active\nDE , 0.3 ,1\nAT,,0\nCH,\t,\n")
    cells = read_settings_table(spark, path, "margins")
    assert cells.columns == ["sheet", "row_no", "column_name", "cell"]
    assert cells.count() == 9
    clean = read_settings_sheet(cells)
    rows = sheet_rows(clean, "margins", ["country", "margin", "active"]).orderBy("row_no").collect()
    assert [(r["country"], r["margin"], r["active"]) for r in rows] == [("DE", "0.3", "1"), ("AT", None, "0"), ("CH", None, None)]


def test_read_settings_table_without_rows_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    path = _write(folder, "empty.csv", "country,margin\n")
    assert read_settings_table(spark, path, "margins").count() == 0


def test_read_sql_source_with_style_limit(spark):
    # An in-memory embedded database inside the Spark driver's JVM: no server
    # and no port.
    url = "jdbc:derby:memory:pricing_src;create=true"
    rows = [(1, " Air-Max ", 3), (2, "air-max", 4), (3, "Gel-5", 1), (4, "zoom", 7)]
    spark.createDataFrame(rows, "id int, style string, qty int").write.mode("overwrite").jdbc(url, "ORDERS_SRC")
    query = 'SELECT "id", "style", "qty" FROM ORDERS_SRC'
    everything = read_sql_source(spark, url, query, partition_column="id", bounds=(1, 4), num_partitions=2)
    assert everything.count() == 4
    assert read_sql_source(spark, url, query, styles=[]).count() == 4
    limited = read_sql_source(spark, url, query, styles=["AIR-MAX", "zoom "])
    assert sorted(r["id"] for r in limited.collect()) == [1, 2, 4]
    keys = spark.createDataFrame([("gel-5",)], "style string")
    assert [r["id"] for r in read_sql_source(spark, url, query, styles=keys).collect()] == [3]


CLOSED = "</Cube></Cube></gesmes:Envelope>"
OPENED = FX_XML[: FX_XML.index("<Cube>")] + "<Cube>"


def _day(day, *rates):
    return f"<Cube time='{day}'>" + "".join(f"<Cube currency='{c}' rate='{r}'/>" for c, r in rates)


def test_fx_corrections_replace_only_the_rates_they_hold(spark):
    files = [
        ("b.xml", 1, OPENED + _day("2026-11-26", ("USD", "1.1"), ("GBP", "0.8")) + "</Cube>" + _day("2026-11-27", ("USD", "1.2"), (" gbp ", "0.9"), ("EUR", "7")) + CLOSED),
        ("c.xml", 2, OPENED + _day("2026-11-27", ("USD", "1.3"), ("GBP", "N/A"), ("CHF", "-1"), ("SEK", "0"), ("NOK", "Infinity")) + CLOSED),
        ("a.xml", 2, OPENED + _day("2026-11-27", ("USD", "1.4")) + CLOSED),  # same time, smaller name
        ("d.xml", 3, OPENED + _day("2026-11-27", ("USD", "9.9")) + "</Cube>"),  # cut off
        ("e.xml", 3, OPENED + _day("2026-11-27", ("USD", "9.9")) + CLOSED + "<more"),
        ("f.xml", 3, OPENED + _day("soon", ("USD", "9.9")) + CLOSED),
        ("g.xml", 3, ""),
        ("h.xml", 4, OPENED + _day("2026-11-25", ("PLN", "x")) + CLOSED),  # a day without any rate
    ]
    df = spark.createDataFrame(files, "file_name string, received_at int, document string")
    rows = {(str(r["rate_date"]), r["currency"]): r["rate"] for r in fx_rates(df).collect()}
    assert rows == {
        ("2026-11-26", "USD"): 1.1, ("2026-11-26", "GBP"): 0.8, ("2026-11-26", "EUR"): 1.0,
        ("2026-11-27", "USD"): 1.3, ("2026-11-27", "GBP"): 0.9, ("2026-11-27", "EUR"): 1.0,
    }


def test_manual_prices_with_quotes_line_ends_and_unreadable_later_prices(spark):
    files = [
        ("a.csv", 1, 'note;list_price_eur;material_number\r\n"a; ""b"" ;c";10,5; K-1 \r\n\r\n;20;K-2\r\n"";30;"K;3"'),
        ("b.csv", 2, "material_number;list_price_eur\nK-1;on request\nK-2;21\nK-2;22.5\nk-2;1\n;5\nK-4;1.000,5\nK-5;-3\n"),
        ("c.csv", 2, "list_price_eur;material_number\n99"),  # a line without its second field
        ("d.csv", 3, "sku;price\nK-1;1"),
        ("e.csv", 3, ""),
    ]
    df = spark.createDataFrame(files, "file_name string, received_at int, content string")
    rows = {r["material_number"]: r["list_price_eur"] for r in manual_prices(df).collect()}
    assert rows == {"K-1": 10.5, "K-2": 22.5, "K;3": 30.0, "k-2": 1.0}
