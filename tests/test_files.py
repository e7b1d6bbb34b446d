"""Raw files written by hand: headers of their own, quoted text, nulls and reruns. All records are made up."""

import datetime as dt
import json
import os

import pytest

from lakeledger.plans import lake, orders
from lakeledger.sources import read_csv_text

HEADER = "order_id,customer_id,order_date,product_id,quantity,unit_price\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        file.write(text)


def test_each_order_file_binds_by_its_own_header(spark, scratch):
    landing, lake_dir = f"{scratch}/landing", f"{scratch}/lake"
    write(landing, "a +[b]é.csv", HEADER + 'o1,c1,2024-01-05,"p,""1""\nx",2,3.50\n o2 ,É c,2024-01-05 10:00:00.25,p2,1,1.00\n')
    write(landing, "b.csv", "﻿UNIT_PRICE, Quantity ,product_id,order_date,customer_id,order_id,note\n9.99,3,p3,2024-01-06,c3,o3,more\n1.00,zero,p,2024-01-06,c,o4,\n")
    write(landing, "empty.csv", "")
    loaded = {r.order_id: r for r in orders.load_order_files(spark, landing, lake_dir).collect()}
    assert set(loaded) == {"o1", " o2 ", "o3"}
    assert loaded["o1"].product_id == 'p,"1"\nx' and loaded[" o2 "].customer_id == "É c"
    assert (loaded["o3"].quantity, str(loaded["o3"].unit_price), loaded["o3"].order_date) == (3, "9.99", dt.datetime(2024, 1, 6))
    errors = [json.loads(r.raw_data) for r in spark.read.parquet(f"{lake_dir}/etl_error_log").collect()]
    assert [(e["order_id"], e["quantity"], e["landed_file"]) for e in errors] == [("o4", "zero", "b.csv")]
    assert orders.load_order_files(spark, landing, lake_dir).count() == 3
    assert {r.source_name for r in read_csv_text(spark, landing).collect()} == {"a +[b]é.csv", "b.csv"}


def test_order_file_without_a_column_stops_the_load(spark, scratch):
    write(scratch, "a.csv", HEADER + "o1,c1,2024-01-05,p,2,3.50\n")
    write(scratch, "b.csv", "order_id,customer_id,order_date,product_id,unit_price\no2,c1,2024-01-05,p,3.50\n")
    with pytest.raises(ValueError, match="quantity in .*b.csv"):
        orders.load_order_files(spark, scratch, f"{scratch}/lake")
    assert not os.path.exists(f"{scratch}/lake/orders_cleansed")
    write(f"{scratch}/twice", "c.csv", HEADER.replace("quantity", "order_id"))
    with pytest.raises(ValueError, match="collide"):
        read_csv_text(spark, f"{scratch}/twice")


def test_no_order_files(spark, scratch):
    write(scratch, "empty.csv", "")
    assert orders.load_order_files(spark, scratch, f"{scratch}/lake").count() == 0


SALES_HEADER = "transaction_id,store_id,product_id,customer_id,quantity,unit_price,transaction_date,region,landed_at\n"


def test_sales_files_keep_every_value(spark, scratch):
    source, lake_dir = f"{scratch}/raw", f"{scratch}/lake"
    line = 't1, s1 ,"p,""é""\n",,-1,0.1,2024-01-05T10:00:00.123456Z,"",2024-01-05T12:00:00.000001+01:00\n'
    write(f"{source}/csv", "a.csv", SALES_HEADER + line + line)
    record = {"transaction_id": None, "store_id": "", "quantity": 0, "unit_price": 1e-7, "landed_at": "2024-01-05T10:00:00.000000Z", "region": " north"}
    write(f"{source}/json", "a.json", json.dumps(record) + "\n")
    rows = lake.ingest_sales_files(spark, source, lake_dir).drop("bronze_loaded_at").collect()
    landed = dt.datetime(2024, 1, 5, 11, 0, 0, 1)
    csv_row = ("t1", " s1 ", 'p,"é"\n', None, -1, 0.1, dt.datetime(2024, 1, 5, 10, 0, 0, 123456), "", landed)
    json_row = (None, "", None, None, 0, 1e-7, None, " north", dt.datetime(2024, 1, 5, 10))
    assert sorted(map(tuple, rows), key=str) == sorted([csv_row, csv_row, json_row], key=str)
    assert lake.ingest_sales_files(spark, source, lake_dir).count() == 3
    write(f"{source}/csv", "b.csv", SALES_HEADER + line)
    assert lake.ingest_sales_files(spark, source, lake_dir).count() == 4


def test_sales_file_that_does_not_fit_stops_the_ingest(spark, scratch):
    write(f"{scratch}/json", "a.json", "")
    write(f"{scratch}/csv", "a.csv", SALES_HEADER + "t1,s1,p,c,many,1.0,2024-01-05T10:00:00.000000Z,r,2024-01-05T10:00:00.000000Z\n")
    with pytest.raises(Exception, match="(?i)malformed|STREAM_FAILED"):
        lake.ingest_sales_files(spark, scratch, f"{scratch}/lake")
