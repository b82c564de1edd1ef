"""Date and fee cell parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from visitpay.functions.parsing import date_parts, parse_fee

DATES = [
    ("2023-03-15", dt.date(2023, 3, 15), "iso"),
    (" 2023-03-15 ", dt.date(2023, 3, 15), "iso"),
    ("2023-03-15 10:11:12", dt.date(2023, 3, 15), "iso_time"),
    ("03/04/2023", dt.date(2023, 3, 4), "month_first"),
    ("3/4/2023", dt.date(2023, 3, 4), "month_first"),
    ("13/04/2023", dt.date(2023, 4, 13), "day_first"),
    ("45000", dt.date(2023, 3, 15), "serial"),
    ("45005", dt.date(2023, 3, 20), "serial"),
    ("31/02/2023", None, None),
    ("2023-13-01", None, None),
    ("2023-1-5", None, None),
    ("a definir", None, None),
    ("0", None, None),
    ("2958466", None, None),
    ("", None, None),
]

FEES = [
    ("150.50", Decimal("150.50")), ("150.5", Decimal("150.50")), ("395", Decimal("395.00")),
    ("0", Decimal("0.00")), ("150.505", Decimal("150.51")), ("150.504999", Decimal("150.50")),
    ("-1.005", Decimal("-1.01")), (" 12.3 ", Decimal("12.30")), ("150,50", None),
    ("R$ 150,50", None), ("", None), ("1e3", None), (".5", None), ("5.", None),
]


@pytest.mark.parametrize("text,date,form", DATES)
def test_dates(spark, text, date, form):
    d, f = date_parts(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(d.alias("d"), f.alias("f")).first()
    assert (row.d, row.f) == (date, form)


@pytest.mark.parametrize("text,value", FEES)
def test_fees(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(parse_fee(F.col("t")).alias("v")).first()
    assert row.v == value
