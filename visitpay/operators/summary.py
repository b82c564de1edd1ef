"""The payment summary and the per-doctor results built on it.

``payment_summary`` groups paid lines by doctor, site, study, month, visit type
and fee.  Quantity and total are exact (decimal) and the visit and participant
lists follow line order.  The lists are built in two steps: first per (group,
source file, position block), then the partial texts are joined in file and
block order.  Both steps aggregate partially before shuffling, and a group that
holds a large share of all lines is spread over many tasks in the first step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitpay import schema as S
from visitpay.functions.money import ratio_half_up
from visitpay.functions.text import ordered_concat
from visitpay.operators.lines import keys_complete, paid_lines, position_block
from visitpay.operators.numbering import number_in_groups, number_rows, restart_in_groups

KEYS = S.SUMMARY_KEYS
# Line order inside one summary group of a file (the six keys and both flags are constant there).
_GROUP_LINE_ORDER = [c for c in S.LINE_ORDER if c not in ("src_file", "sent", "confirmed", *KEYS)]

SUMMARY_COLUMNS = [*KEYS, "quantity", "total", "visits", "participants", "seq"]


BLOCK_KEYS = [*KEYS, "src_file", "_blk"]


def summary_blocks(paid: DataFrame) -> DataFrame:
    """Each group's lines of one source file and position block, already summed and listed.

    Both lists come from one list of lines, so that a line is shuffled once.
    """
    def texts(column: str) -> Column:
        return F.array_join(F.transform("_lines", lambda line: F.coalesce(line[column], F.lit(""))), ", ")

    return (paid.withColumn("_blk", position_block())
            .groupBy(*BLOCK_KEYS)
            .agg(F.count(F.lit(1)).alias("_q"),
                 F.sum("fee").alias("_t"),
                 F.sort_array(F.collect_list(F.struct(*_GROUP_LINE_ORDER))).alias("_lines"))
            .select(*BLOCK_KEYS, "_q", "_t", texts("visit_desc").alias("_v"), texts("participant_id").alias("_p")))


def join_blocks(blocks: DataFrame) -> DataFrame:
    """Summary rows without ``seq`` from the groups' blocks, in file and block order."""
    return (blocks.groupBy(*KEYS)
            .agg(F.sum("_q").cast("long").alias("quantity"),
                 F.sum("_t").cast(S.AMOUNT_TYPE).alias("total"),
                 ordered_concat("_v", ["src_file", "_blk"]).alias("visits"),
                 ordered_concat("_p", ["src_file", "_blk"]).alias("participants")))


def summary_groups(paid: DataFrame) -> DataFrame:
    """Summary rows without ``seq``: quantity, total and the ordered lists."""
    return join_blocks(summary_blocks(paid))


def with_seq(summary: DataFrame) -> DataFrame:
    """Add ``seq``: 1.. by the six keys (text by code point, fee by value)."""
    return number_rows(summary, KEYS, "seq").select(*SUMMARY_COLUMNS)


def payment_summary(payable: DataFrame) -> DataFrame:
    """What each doctor is owed by site, study, month, visit type and fee."""
    return with_seq(summary_groups(paid_lines(payable)))


def summary_measures(payable: DataFrame) -> DataFrame:
    """Summary keys with quantity and total only, for reports that need no lists."""
    return (paid_lines(payable).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("quantity"),
                 F.sum("fee").cast(S.AMOUNT_TYPE).alias("total")))


def month_payment_summary(payable: DataFrame, month) -> DataFrame:
    """The summary of one service month, ``seq`` renumbered over its rows.

    ``month`` is ``yyyy-MM`` text or a column expression; the filter runs
    before grouping, so lines of other months never enter the aggregation.
    """
    month = F.lit(month) if isinstance(month, str) else month
    return payment_summary(payable.where(F.col("month") == month))


def doctor_totals(payable: DataFrame) -> DataFrame:
    """Amount due per doctor with a payable line, in statement order.

    ``amount_due`` sums the fees of lines with all six keys present (0.00 when
    none); the first line decides the statement order.
    """
    first = F.min(F.struct(*S.LINE_ORDER))
    complete_fee = F.when(keys_complete(), F.col("fee"))
    per_doctor = (payable.where(F.col("doctor").isNotNull())
                  .groupBy("doctor")
                  .agg(F.coalesce(F.sum(complete_fee), F.lit(0)).cast(S.AMOUNT_TYPE)
                       .alias("amount_due"),
                       first.alias("_first")))
    ranked = number_rows(per_doctor, ["_first"], "statement_order")
    return ranked.select("doctor", "amount_due",
                         F.col("_first.src_file").alias("first_src_file"),
                         F.col("_first.src_row").alias("first_src_row"),
                         "statement_order")


def distinct_doctors(payable: DataFrame) -> DataFrame:
    """Doctors who receive a statement, numbered in statement order."""
    return doctor_totals(payable).select("doctor", "statement_order")


def payable_detail_lines(payable: DataFrame) -> DataFrame:
    """Each doctor's payable lines as the detail sheet lists them, numbered 1.."""
    named = payable.where(F.col("doctor").isNotNull())
    return number_in_groups(named, "doctor", S.LINE_ORDER, "line_no").select(
        "doctor", "line_no", "src_file", "src_row", "site", "study", "visit_type",
        "month", "participant_id", "visit_desc", "fee")


SUMMARY_WITH_TOTAL_COLUMNS = ["doctor", "row_in_doctor", "is_total", "site", "study",
                              "month", "visit_type", "fee", "quantity", "total",
                              "visits", "participants", "label"]


def summary_with_total(summary: DataFrame, totals: DataFrame) -> DataFrame:
    """Summary rows plus a ``Total a pagar:`` row closing each doctor's block.

    ``seq`` already orders the rows, so a row's place follows from its doctor's first
    ``seq`` and no row with its lists has to be sorted again.
    """
    blocks = summary.groupBy("doctor").agg(F.min("seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    lines = summary.join(blocks, "doctor").select(
        "doctor", (F.col("seq") - F.col("_first") + 1).alias("row_in_doctor"), F.lit(False).alias("is_total"),
        *SUMMARY_WITH_TOTAL_COLUMNS[3:-1], F.lit(None).cast("string").alias("label"))
    values = {"row_in_doctor": F.coalesce("_rows", F.lit(0)) + 1, "is_total": F.lit(True),
              "total": F.col("amount_due"), "label": F.lit(S.TOTAL_LABEL), "doctor": F.col("doctor")}
    footer = totals.join(blocks, "doctor", "left").select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in lines.schema.fields])
    return lines.unionByName(footer)


def summary_merge_ranges(summary: DataFrame) -> DataFrame:
    """Merged key-cell ranges of each summary sheet (columns A-E).

    Summary rows are sorted by the keys, so a run of rows whose key and every
    key to its left repeat is exactly the set of rows sharing that key prefix:
    one grouping set per column gives every range.
    """
    rows = restart_in_groups(summary.select(*KEYS[:5], "seq"), "doctor", "seq", "_r").withColumn(
        "_sheet_row", (F.col("_r") + 1).cast("int"))
    prefixes = [[F.col(c) for c in KEYS[:i + 1]] for i in range(5)]
    grouped = (rows.groupingSets(prefixes, *KEYS[:5])
               .agg(F.grouping_id().alias("_gid"),
                    F.min("_sheet_row").alias("first_row"),
                    F.max("_sheet_row").alias("last_row"),
                    F.count(F.lit(1)).alias("_n")))
    # grouping_id bits are set for the columns left out of the grouping set.
    column = (F.when(F.col("_gid") == 15, "A").when(F.col("_gid") == 7, "B")
              .when(F.col("_gid") == 3, "C").when(F.col("_gid") == 1, "D")
              .when(F.col("_gid") == 0, "E"))
    return (grouped.where(F.col("_n") >= 2)
            .select("doctor", column.alias("column"),
                    F.col("first_row").cast("int"), F.col("last_row").cast("int")))


def payable_count(payable: DataFrame) -> DataFrame:
    """Run-level counts and the grand total of a payout, as one row."""
    complete = keys_complete()
    return payable.agg(
        F.count(F.lit(1)).alias("payable_lines"),
        F.count(F.when(complete, F.lit(1))).alias("paid_lines"),
        F.count(F.when(~complete, F.lit(1))).alias("rejected_lines"),
        F.countDistinct("doctor").alias("doctors"),
        F.coalesce(F.sum(F.when(complete, F.col("fee"))), F.lit(0))
        .cast(S.AMOUNT_TYPE).alias("amount_total"))


def doctor_month_totals(measures: DataFrame) -> DataFrame:
    """Money due per doctor and service month."""
    return (measures.groupBy("doctor", "month")
            .agg(F.sum("quantity").cast("long").alias("visits"),
                 F.sum("total").cast(S.AMOUNT_TYPE).alias("amount"),
                 F.count(F.lit(1)).alias("rows")))


def fee_variants(measures: DataFrame) -> DataFrame:
    """Doctor/site/study/month/type groups that carry more than one fee."""
    return (measures.groupBy("doctor", "site", "study", "month", "visit_type")
            .agg(F.count(F.lit(1)).alias("fees"),
                 F.min("fee").alias("min_fee"), F.max("fee").alias("max_fee"),
                 F.sum("quantity").cast("long").alias("quantity"))
            .where(F.col("fees") >= 2))


def site_month_totals(measures: DataFrame) -> DataFrame:
    """Money due per research site and service month across all doctors."""
    return (measures.groupBy("site", "month")
            .agg(F.sum("quantity").cast("long").alias("visits"),
                 F.countDistinct("doctor").alias("doctors"),
                 F.sum("total").cast(S.AMOUNT_TYPE).alias("amount")))


def study_visit_type_totals(measures: DataFrame) -> DataFrame:
    """Visits and money per study and visit type, with the average fee."""
    agg = (measures.groupBy("study", "visit_type")
           .agg(F.sum("quantity").cast("long").alias("visits"),
                F.sum("total").cast(S.AMOUNT_TYPE).alias("amount"),
                F.countDistinct("fee").alias("fees")))
    return agg.withColumn("avg_fee", ratio_half_up(F.col("amount"), F.col("visits")))


def top_doctors_by_amount(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` doctors owed the most; ties by name (code point order)."""
    grand = totals.agg(F.sum("amount_due")).scalar()
    order = [F.col("amount_due").desc(), F.col("doctor").asc()]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    share = F.when(grand == 0, F.lit(None)).otherwise(
        F.col("amount_due").cast("double") / grand.cast("double"))
    return ranked.select("rank", "doctor", "amount_due", share.alias("share"))
