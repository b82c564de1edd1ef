"""Column expressions that read visit-date and fee cells.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation, and none of them can fail a run: text that cannot be read
becomes null and the line is reported as a reject instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitpay.schema import FEE_TYPE

# Recognised date forms, tried in this order.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
SLASH_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
DAY_SERIAL = r"^\d+$"
# Spreadsheet day serials: day 1 is 1899-12-31, day 2958465 is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MAX = 2958465

# Fee text: optional minus, digits, optional '.' and digits.
FEE_TEXT = r"^-?\d+(\.\d+)?$"


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False))


def date_parts(cell: Column) -> tuple[Column, Column]:
    """``(date, form)`` for a visit-date cell; both null when unreadable.

    Forms: ``iso`` (yyyy-MM-dd), ``iso_time`` (yyyy-MM-dd HH:mm:ss, time
    ignored), ``month_first`` (M/d/yyyy), ``day_first`` (d/M/yyyy, used only
    when the month-first reading is not a valid date) and ``serial``
    (spreadsheet day number).  Impossible dates such as 31/02/2023 are null.
    """
    text = F.trim(cell)
    iso = F.when(_matches(text, ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    iso_time = F.when(
        _matches(text, ISO_DATE_TIME),
        F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
    slash = _matches(text, SLASH_DATE)
    month_first = F.when(slash, F.try_to_date(text, "M/d/yyyy"))
    day_first = F.when(slash, F.try_to_date(text, "d/M/yyyy"))
    serial_n = F.when(_matches(text, DAY_SERIAL), text.try_cast("decimal(38,0)"))
    serial = F.when(serial_n.between(1, SERIAL_MAX),
                    F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial_n.cast("int")))
    date = F.coalesce(iso, iso_time, month_first, day_first, serial)
    form = (F.when(iso.isNotNull(), F.lit("iso"))
            .when(iso_time.isNotNull(), F.lit("iso_time"))
            .when(month_first.isNotNull(), F.lit("month_first"))
            .when(day_first.isNotNull(), F.lit("day_first"))
            .when(serial.isNotNull(), F.lit("serial")))
    return date, form


def parse_date(cell: Column) -> Column:
    """The visit date of a cell, or null when it is not a readable date."""
    return date_parts(cell)[0]


def service_month(date: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text, which sorts chronologically."""
    return F.date_format(date, "yyyy-MM")


def parse_fee(cell: Column) -> Column:
    """Fee in reais as ``decimal(18,2)``, rounded half away from zero to cents.

    Only plain decimal text is read (``150.5``, ``395``, ``150.505``); text
    with a comma, a currency sign or anything else is null.  Rounding to cents
    depends only on the third decimal, so the text is cut to three decimals
    before the exact decimal cast.
    """
    text = F.trim(cell)
    cut = F.regexp_replace(text, r"^(-?\d+\.\d{1,3})\d*$", "$1")
    exact = F.when(_matches(text, FEE_TEXT), cut.try_cast("decimal(38,3)"))
    return F.round(exact, 2).try_cast(FEE_TYPE)
