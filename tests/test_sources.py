"""Declared-schema readers: Parquet and CSV give the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from tillstar.session import run_folder
from tillstar.sources.files import read_master, read_transactions, table_path


# How the CSV copies are written: microseconds kept, text untrimmed, NULL marked.
CSV_OUT = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
}


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_feed_equals_parquet(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    feed = read_transactions(spark, table_path(root, "transaction_feed"))
    out = f"{run_folder(spark, 'test-csv')}/feed"
    feed.write.options(**CSV_OUT).csv(out)
    assert bag(read_transactions(spark, out, fmt="csv", nullValue="\\N")) == bag(feed)


def test_csv_master_equals_parquet(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    master = read_master(spark, table_path(root, "product_master"))
    out = f"{run_folder(spark, 'test-csv-master')}/master"
    master.write.options(**CSV_OUT).csv(out)
    assert bag(read_master(spark, out, fmt="csv", nullValue="\\N")) == bag(master)


def test_csv_field_that_does_not_fit_becomes_null(spark):
    out = f"{run_folder(spark, 'test-csv-bad')}/feed.csv"
    os.makedirs(out)
    # Made-up feed rows; the second has a quantity that is not an integer.
    with open(os.path.join(out, "part.csv"), "w") as fh:
        fh.write("order_id,order_date,product_id,customer_id,customer_name,gender,quantity,received_at\n")
        fh.write("1,2020-01-01,5,9,Ann,Female,2,2020-01-01T10:00:00Z\n")
        fh.write("2,2020-01-01,5,9,Ann,Female,two,2020-01-01T10:00:00Z\n")
    got = read_transactions(spark, out, fmt="csv").orderBy("order_id").collect()
    assert [(r.order_id, r.quantity) for r in got] == [(1, 2), (2, None)]
    assert read_transactions(spark, out, fmt="csv").where(F.col("customer_name") == "Ann").count() == 2


def test_csv_of_another_program(spark, tmp_path):
    """Doubled quotes, commas and line breaks in names, and columns in another order."""
    file = tmp_path / "feed.csv"
    file.write_text(
        'customer_id,order_id,product_id,order_date,customer_name,gender,quantity,received_at\n'
        '5,1,7,2020-01-02,"Ann ""Bo"" Lee, Jr",Female,2,2020-01-02T10:00:00Z\n'
        '6,2,8,2020-01-03,"Two\nLines",Male,1,2020-01-03T10:00:00Z\n',
        newline="",
    )
    rows = read_transactions(spark, str(file), fmt="csv").orderBy("order_id").collect()
    assert [(r.order_id, r.customer_id, r.product_id, r.customer_name, r.quantity) for r in rows] == [
        (1, 5, 7, 'Ann "Bo" Lee, Jr', 2),
        (2, 6, 8, "Two\nLines", 1),
    ]
    file.write_text("order_id,product_id\n1,2\n")
    with pytest.raises(ValueError, match="customer_id"):
        read_transactions(spark, str(file), fmt="csv")
