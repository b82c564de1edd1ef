"""Typing and filtering of visit lines.

A raw line holds every cell as text.  Typing reads the visit date and the fee,
derives the service month and drops lines that were delivered more than once
(rows equal in every column).  The payable test is exact text equality on the
two flags: ``NÃO``, ``nao`` or ``SIM `` do not pass (``flag_value_audit``
shows how many lines such variants hold back).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitpay import schema as S
from visitpay.functions.parsing import parse_date, parse_fee, service_month

# Lines of one source file are cut into blocks of this many positions, so that
# work ordered by position can be split even when one doctor or one file holds
# a large share of all lines.
POSITION_BLOCK = 1 << 16

# Lines that one task sorts to find copies, give or take; they take about 200 MB of memory.
LINES_PER_TASK = 1 << 19


def deal_by_position(raw: DataFrame) -> DataFrame:
    """Rows dealt out by position, to more tasks the more rows there are.

    Spark merges small partitions but doesn't split large ones, so a fixed number of them
    would let a task's memory grow with the table.  ``raw`` is counted for this, which is
    quick for a stored table.
    """
    spark = raw.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = raw.count() // LINES_PER_TASK + 1
    if tasks <= min(usual, spark.sparkContext.defaultParallelism):
        return raw.repartition(*S.POSITION)
    return raw.repartition(max(tasks, usual), *S.POSITION)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with repeated deliveries (rows equal in every column) removed.

    Copies share their position, so the lines are dealt out by it before they are compared,
    and joins and groups by position that follow need no further shuffle.
    """
    return first_of_copies(deal_by_position(raw.select(*S.RAW_VISIT_COLUMNS)))


def first_of_copies(rows: DataFrame) -> DataFrame:
    """``rows`` of lines without those equal to another one in every column.

    Copies are found next to each other in sorted rows.  That needs a fraction of the memory
    of a table of distinct rows, and leaves the rows in the order of their positions, in
    which joins and groups by position take them.
    """
    copies = (Window.partitionBy(*S.POSITION, *[c for c in rows.columns if c not in S.POSITION]).orderBy("src_row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # For row_number(), Spark would compare each row with the one before three times.
    return rows.withColumn("_copy", F.count(F.lit(1)).over(copies)).where("_copy = 1").drop("_copy")


def type_lines(raw: DataFrame, *keep: str) -> DataFrame:
    """Type raw lines as they are (no de-duplication); further columns named stay."""
    date = parse_date(F.col("performed_on"))
    return raw.select(
        "src_file", "src_row", "doctor", "site", "study", "visit_type",
        date.alias("performed_on"),
        service_month(date).alias("month"),
        "participant_id", "visit_desc",
        parse_fee(F.col("fee")).alias("fee"),
        "sent", "confirmed", "loaded_at", *keep)


def type_visit_lines(raw: DataFrame) -> DataFrame:
    """Typed visit lines: one row per distinct raw line."""
    return type_lines(distinct_lines(raw))


def type_merged_lines(merged: DataFrame) -> DataFrame:
    """Typed lines after a merge by position, which can make lines equal; each counts once."""
    return type_lines(first_of_copies(merged))


def is_payable(sent: Column | None = None, confirmed: Column | None = None) -> Column:
    """Not yet sent (exactly ``NAO``) and confirmed (exactly ``SIM``); null fails."""
    sent = F.col("sent") if sent is None else sent
    confirmed = F.col("confirmed") if confirmed is None else confirmed
    return F.coalesce((sent == F.lit(S.NOT_SENT)) & (confirmed == F.lit(S.CONFIRMED)),
                      F.lit(False))


def is_unsent(sent: Column | None = None) -> Column:
    sent = F.col("sent") if sent is None else sent
    return F.coalesce(sent == F.lit(S.NOT_SENT), F.lit(False))


def keys_complete() -> Column:
    """True when none of the six summary keys is null."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in S.SUMMARY_KEYS])


def reject_reason() -> Column:
    """Name of the first null summary key, or null when all are present."""
    expr = None
    for key in S.REJECT_REASONS:
        expr = (F.when(F.col(key).isNull(), F.lit(key)) if expr is None
                else expr.when(F.col(key).isNull(), F.lit(key)))
    return expr


def filter_payable(typed: DataFrame) -> DataFrame:
    """Lines confirmed and not yet sent for payment.

    Written as plain equalities (a null flag fails them in a filter) so that
    Parquet scans receive them as pushed filters and skip row groups.
    """
    return typed.where((F.col("sent") == F.lit(S.NOT_SENT))
                       & (F.col("confirmed") == F.lit(S.CONFIRMED)))


def filter_unsent(typed: DataFrame) -> DataFrame:
    """Lines not yet sent for payment, confirmed or not."""
    return typed.where(F.col("sent") == F.lit(S.NOT_SENT))


def paid_lines(payable: DataFrame) -> DataFrame:
    """Payable lines that enter the summary: all six keys present."""
    return payable.where(keys_complete())


def visit_rejects(payable: DataFrame) -> DataFrame:
    """Payable lines that cannot be paid, with the first missing key as reason."""
    return (payable.where(~keys_complete())
            .select("src_file", "src_row", reject_reason().alias("reason")))


def rejected_lines(payable: DataFrame) -> DataFrame:
    """Like :func:`visit_rejects` but keeping every column of the line."""
    return payable.where(~keys_complete()).withColumn("reason", reject_reason())


def position_block() -> Column:
    """Block of source positions a line belongs to (see ``POSITION_BLOCK``)."""
    return F.floor(F.col("src_row") / F.lit(POSITION_BLOCK)).cast("long")
