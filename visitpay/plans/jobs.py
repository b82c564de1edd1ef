"""Table jobs: ``(spark, data_dir, ...) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (a folder holding one
Parquet table per name), composes operators and returns a lazy DataFrame.
Nothing is collected; the caller decides how to act on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitpay import schema as S
from visitpay.operators import audit, flags, lines, registry, summary
from visitpay.session import job_output, join_path
from visitpay.sources import tables


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.type_visit_lines(tables.read_visits(spark, data_dir))


def payable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.filter_payable(typed_lines(spark, data_dir))


def stored_payable_lines(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Payable lines written once as Parquet for a job that reads them several times.

    Reports that combine several aggregates of the payable lines would
    otherwise type and de-duplicate the whole visit table once per branch;
    the table is written to the job's folder under the shared output root.
    """
    payable = payable_lines(spark, data_dir)
    path = join_path(job_output(spark, job), "payable")
    payable.write.mode("overwrite").parquet(path)
    return spark.read.schema(payable.schema).parquet(path)


# Typing and filtering -------------------------------------------------------

def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``folder`` and continue from it."""
    path = join_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def type_visit_lines(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Typed visit lines: dates and fees read, month derived, repeats dropped.

    Written as the ``typed_lines`` table under ``out_dir`` (default: a fresh
    folder under the shared output root).
    """
    out = job_output(spark, "typed-lines", out_dir)
    return store(typed_lines(spark, data_dir), out, "typed_lines")


def filter_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are confirmed and not yet sent for payment."""
    return payable_lines(spark, data_dir)


def filter_unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines not yet sent for payment, confirmed or not."""
    return lines.filter_unsent(typed_lines(spark, data_dir))


def project_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payable lines reduced to the columns a statement shows, with their position."""
    return payable_lines(spark, data_dir).select(
        "src_file", "src_row", "doctor", "site", "study", "visit_type", "month",
        "participant_id", "visit_desc", "fee")


def paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payable lines with all six summary keys present: exactly the lines paid."""
    return lines.paid_lines(payable_lines(spark, data_dir))


def visit_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payable lines that cannot be paid, with the first missing key as reason.

    Written as the ``rejects`` table under ``out_dir``.
    """
    out = job_output(spark, "rejects", out_dir)
    return store(lines.visit_rejects(payable_lines(spark, data_dir)), out, "rejects")


def parse_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct visit-date text is read."""
    from visitpay.functions.parsing import date_parts, service_month
    raw = tables.read_visits(spark, data_dir).where(F.col("performed_on").isNotNull())
    counted = raw.groupBy("performed_on").agg(F.count(F.lit(1)).alias("lines"))
    date, form = date_parts(F.col("performed_on"))
    return counted.select("performed_on", date.alias("performed_on_date"),
                          service_month(date).alias("month"), form.alias("form"), "lines")


def parse_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct fee text is read as an amount in reais."""
    from visitpay.functions.parsing import parse_fee as fee_value
    raw = tables.read_visits(spark, data_dir).where(F.col("fee").isNotNull())
    counted = raw.groupBy("fee").agg(F.count(F.lit(1)).alias("lines"))
    value = fee_value(F.col("fee"))
    return counted.select("fee", value.alias("fee_value"),
                          value.isNotNull().alias("readable"), "lines")


# Summary and totals ---------------------------------------------------------

def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each doctor is owed by site, study, month, visit type and fee."""
    return summary.payment_summary(payable_lines(spark, data_dir))


def month_payment_summary(spark: SparkSession, data_dir: str,
                          month: str | None = None) -> DataFrame:
    """The payment summary of one service month (default: the latest month paid)."""
    if month is None:
        payable = stored_payable_lines(spark, data_dir, "month-summary")
        return summary.month_payment_summary(payable, latest_paid_month(payable))
    payable = payable_lines(spark, data_dir)
    return summary.month_payment_summary(payable, F.lit(month))


def latest_paid_month(payable: DataFrame):
    """The most recent service month with a paid line, as a scalar subquery."""
    return lines.paid_lines(payable).agg(F.max("month")).scalar()


def doctor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount due per doctor, in statement order."""
    return summary.doctor_totals(payable_lines(spark, data_dir))


def distinct_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors who receive a statement, in statement order."""
    return summary.distinct_doctors(payable_lines(spark, data_dir))


def payable_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each statement lists on its detail sheet, numbered in line order."""
    return summary.payable_detail_lines(payable_lines(spark, data_dir))


def summary_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows with a closing total row per doctor."""
    payable = stored_payable_lines(spark, data_dir, "summary-with-total")
    return summary.summary_with_total(summary.payment_summary(payable),
                                      summary.doctor_totals(payable))


def summary_merge_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged key-cell ranges of each statement's summary sheet."""
    return summary.summary_merge_ranges(payment_summary(spark, data_dir))


def payable_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-level counts and grand total of the payout."""
    return summary.payable_count(payable_lines(spark, data_dir))


def doctor_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money due per doctor and service month."""
    return summary.doctor_month_totals(summary.summary_measures(payable_lines(spark, data_dir)))


def fee_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows split because one doctor's visits carry different fees."""
    return summary.fee_variants(summary.summary_measures(payable_lines(spark, data_dir)))


def site_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money due per research site and service month."""
    return summary.site_month_totals(summary.summary_measures(payable_lines(spark, data_dir)))


def study_visit_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and money per study and visit type."""
    return summary.study_visit_type_totals(
        summary.summary_measures(payable_lines(spark, data_dir)))


def top_doctors_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The doctors owed the most in this payout."""
    payable = stored_payable_lines(spark, data_dir, "top-doctors")
    return summary.top_doctors_by_amount(summary.doctor_totals(payable), k)


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor proof that every payable line is paid or rejected."""
    payable = stored_payable_lines(spark, data_dir, "reconciliation")
    return audit.summary_reconciliation(payable, summary.summary_measures(payable),
                                        summary.doctor_totals(payable))


# Audits ---------------------------------------------------------------------

def flag_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct flag text and whether it passes the payable test."""
    return audit.flag_value_audit(lines.distinct_lines(tables.read_visits(spark, data_dir)))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once, and conflicting versions."""
    return audit.duplicate_deliveries(tables.read_visits(spark, data_dir))


def possible_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same participant visit paid on more than one line."""
    return audit.possible_double_billing(lines.paid_lines(payable_lines(spark, data_dir)))


def late_lines(spark: SparkSession, data_dir: str, lag_days: int = 60) -> DataFrame:
    """Payable lines loaded long after the visit happened."""
    return audit.late_lines(payable_lines(spark, data_dir), lag_days)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and known fees by reason and doctor."""
    return audit.rejects_by_reason(lines.rejected_lines(payable_lines(spark, data_dir)))


def workbook_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source workbook: lines received, payable, paid and rejected."""
    return audit.workbook_line_totals(typed_lines(spark, data_dir))


def doctor_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor: sent, payable, awaiting and other lines and money."""
    return audit.doctor_status_totals(typed_lines(spark, data_dir))


def unconfirmed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsent visits waiting for confirmation, by doctor and month."""
    return audit.unconfirmed_backlog(typed_lines(spark, data_dir))


def participant_paid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid visits and money per study participant."""
    return audit.participant_paid_visits(lines.paid_lines(payable_lines(spark, data_dir)))


def study_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money, visits, doctors and participants per study."""
    return audit.study_totals(lines.paid_lines(payable_lines(spark, data_dir)))


def approx_participants_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct participants per study and site."""
    return audit.approx_participants_per_study(
        lines.distinct_lines(tables.read_visits(spark, data_dir)))


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fee quantiles per study and visit type."""
    return audit.approx_fee_quantiles(typed_lines(spark, data_dir))


# Registry -------------------------------------------------------------------

def project_doctor_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct doctor identities of the registry."""
    return registry.project_doctor_identity(tables.read_registry(spark, data_dir))


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names the registry maps to more than one tax identity."""
    return registry.registry_conflicts(tables.read_registry(spark, data_dir))


def join_doctor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payable lines with their doctor's tax identity."""
    return registry.join_doctor_registry(payable_lines(spark, data_dir),
                                         tables.read_registry(spark, data_dir))


def unregistered_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors to be paid who are absent from the registry."""
    payable = stored_payable_lines(spark, data_dir, "unregistered")
    return registry.unregistered_payees(summary.doctor_totals(payable), payable,
                                        tables.read_registry(spark, data_dir))


def doctor_payment_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount due per doctor with the tax identity to pay it to."""
    return registry.doctor_payment_identity(doctor_totals(spark, data_dir),
                                            tables.read_registry(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor names differing only in spacing, case or accents."""
    return registry.name_variant_groups(doctor_totals(spark, data_dir),
                                        tables.read_registry(spark, data_dir))


def registry_changes(spark: SparkSession, data_dir: str, earlier: dt.datetime | str | None = None,
                     later: dt.datetime | str | None = None) -> DataFrame:
    """Tax identities that changed between two registry loads (default: the last two)."""
    loads = tables.read_registry_loads(spark, data_dir)
    latest = loads.agg(F.max("loaded_at")).scalar() if later is None else later
    before = loads.where(F.col("loaded_at") < latest).agg(F.max("loaded_at")).scalar() \
        if earlier is None else earlier
    return registry.registry_changes(loads, doctor_totals(spark, data_dir), before, latest)


def payee_registry_matches(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """For each payee missing from the registry, the registered names spelled almost the same."""
    known = tables.read_registry(spark, data_dir)
    payees = doctor_totals(spark, data_dir).join(registry.registered_names(known), "doctor", "left_anti")
    return registry.payee_registry_matches(payees.select("doctor", "amount_due"), known, max_edits)


# Flag changes ---------------------------------------------------------------

def apply_flag_updates(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Visit lines with their flags taken from the latest change.

    Writes the merged ``visits`` table and the ``orphan_updates`` side table
    (changes naming no line) under ``out_dir``.  Applying the same changes to
    the merged table again gives the same table.
    """
    out = job_output(spark, "flag-merge", out_dir)
    raw = lines.distinct_lines(tables.read_visits(spark, data_dir))
    updates = tables.read_flag_updates(spark, data_dir)
    merged = store(flags.apply_flag_updates(raw, updates), out, "visits")
    # The merged table has the same positions as the lines, and is already written.
    store(flags.orphan_updates(merged, updates), out, "orphan_updates")
    return merged


def payable_as_of(spark: SparkSession, data_dir: str,
                  cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Amounts due as they stood at ``cutoff`` (default: with everything known)."""
    raw, updates = flags.as_of(tables.read_visits(spark, data_dir),
                               tables.read_flag_updates(spark, data_dir), cutoff)
    merged = flags.apply_flag_updates(lines.distinct_lines(raw), updates)
    payable = lines.filter_payable(lines.type_merged_lines(merged))
    return summary.doctor_totals(payable).select("doctor", "amount_due", "statement_order")


def unpaid_by_service_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money still payable per service month once all flag changes are merged."""
    merged = flags.apply_flag_updates(lines.distinct_lines(tables.read_visits(spark, data_dir)),
                                      tables.read_flag_updates(spark, data_dir))
    unpaid = lines.paid_lines(lines.filter_payable(lines.type_merged_lines(merged)))
    return unpaid.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("doctor").alias("doctors"),
        F.sum("fee").cast(S.AMOUNT_TYPE).alias("amount"))


def mark_paid_lines_sent(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Positions of paid lines, merged back into the visit table with ``sent = SIM``.

    Writes the ``sent_marks`` table and the updated ``visits`` table under
    ``out_dir``; marking the updated table again finds nothing to pay.
    """
    out = job_output(spark, "sent-marks", out_dir)
    raw = tables.read_visits(spark, data_dir)
    marks = store(flags.mark_paid_lines_sent(lines.type_visit_lines(raw)), out, "sent_marks")
    store(flags.merge_sent_marks(raw, marks), out, "visits")
    return marks
