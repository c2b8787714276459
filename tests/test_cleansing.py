"""Cleansing rules on hand-made rows with known answers."""

import datetime as dt
from decimal import Decimal

from tillstar.operators.cleanse import clean_master_prices, clean_transactions
from tillstar.sources.schemas import MASTER_SCHEMA, TRANSACTION_SCHEMA

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def _feed(spark, dates):
    return spark.createDataFrame([(1, d, 5, 9, "A", "Male", 1, T0) for d in dates], TRANSACTION_SCHEMA)


def _master(spark, prices):
    return spark.createDataFrame([(i, "P", p, 1, "S", 1, "St", T0) for i, p in enumerate(prices)], MASTER_SCHEMA)


def test_dates(spark):
    cases = {
        " 2020-03-04 ": dt.date(2020, 3, 4),
        "03/04/2020": dt.date(2020, 3, 4),
        "2020-01-05 17:30:00": dt.date(2020, 1, 5),
        "\t2020-12-02  ": dt.date(2020, 12, 2),
        "2020-02-30": None,
        "2020-6-31": None,
        "31.12.2020": None,
        "2020/07/04": None,
        "2020-01-05 25:30:00": None,
        "yesterday": None,
        "": None,
        None: None,
    }
    got = clean_transactions(_feed(spark, list(cases))).collect()
    assert [r["order_date"] for r in got] == list(cases.values())
    for r, want in zip(got, cases.values()):
        assert r["date_valid"] is (want is not None)
        assert r["date_id"] == (None if want is None else want.year * 10000 + want.month * 100 + want.day)


def test_other_columns_pass_through(spark):
    # Made-up customer with a tab in the name and an NFD accent, kept as sent.
    row = (None, "2020-01-01", None, None, " Zoë\t", " Female", None, T0)
    got = clean_transactions(spark.createDataFrame([row], TRANSACTION_SCHEMA)).first()
    assert (got["order_id"], got["product_id"], got["customer_id"], got["quantity"]) == (None, None, None, None)
    assert got["customer_name"] == " Zoë\t" and got["gender"] == " Female"


def test_prices(spark):
    cases = {
        "$12.50": Decimal("12.50"),
        "12.50$": Decimal("12.50"),
        " $7 ": Decimal("7.00"),
        "1e2": Decimal("100.00"),
        "1.25e+02": Decimal("125.00"),
        "1.005": Decimal("1.01"),
        "$212.004": Decimal("212.00"),
        "1,299.00$": None,
        "": None,
        "NaN": None,
        "12d": None,
        "n/a": None,
        "1 2": None,
        "100000000": None,
        None: None,
    }
    got = clean_master_prices(_master(spark, list(cases))).orderBy("product_id").collect()
    for r, (text, want) in zip(got, cases.items()):
        assert r["product_price"] == text
        assert r["price_valid"] is (want is not None), text
        assert r["price"] == (want if want is not None else Decimal("0.00")), text
