"""The exported script, run by another database against the master, must give the merged master."""

import os

import duckdb

from tablesync.plans import products
from tests.expected import normalized, spark_rows


def test_script_round_trip(spark, odd):
    script = products.products_script_export(spark, odd).orderBy("seq", "feed_id").select("statement").collect()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(
        "CREATE TABLE products (plu BIGINT PRIMARY KEY, product_name VARCHAR, category VARCHAR, unit VARCHAR, "
        "list_price DECIMAL(12,2), barcode VARCHAR, is_weighted BOOLEAN, updated_at TIMESTAMP)"
    )
    path = os.path.join(odd, "products.parquet")
    con.execute(
        "INSERT INTO products SELECT plu, product_name, category, unit, list_price, barcode, is_weighted, "
        f"CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) FROM read_parquet('{path}')"
    )
    for (statement,) in script:
        con.execute(statement)
    table = con.sql("SELECT * FROM products").to_arrow_table()
    cols, expected = spark_rows(products.products_cdc_merge(spark, odd))
    assert normalized(cols, table.to_pylist()) == normalized(cols, expected)
