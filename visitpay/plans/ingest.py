"""Workbook jobs: validation, inventory, ingestion and the payout from uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitpay import schema as S
from visitpay.operators import lines
from visitpay.plans.jobs import store
from visitpay.plans.payout import run_payout
from visitpay.session import job_output, join_path
from visitpay.sinks.files import staging_folder
from visitpay.sinks.marked_workbooks import read_copies, write_marked
from visitpay.sources import tables, workbooks

REGISTRY_ROW_SCHEMA = T.StructType([T.StructField("src_file", T.StringType()),
                                    T.StructField("src_row", T.LongType())]
                                   + list(S.REGISTRY_SCHEMA.fields))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which uploaded files are damaged, lack a sheet or lack a required header."""
    records = workbooks.decode_records(tables.read_workbook_files(spark, data_dir))
    return workbooks.header_problems(records)


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded workbook: sheets, rows and whether it is usable for the payout."""
    records = workbooks.decode_records(tables.read_workbook_files(spark, data_dir))
    return workbooks.inventory(records)


def ingest_visit_workbooks(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Ingest uploaded workbooks; returns the visit table (quarantine written beside)."""
    out = workbooks.ingest_job_output(spark, out_dir)
    paths = workbooks.ingest(tables.read_workbook_files(spark, data_dir), out)
    return workbooks.read_ingested(spark, paths["visits"], S.RAW_VISIT_SCHEMA)


def ingest_doctor_registry(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The registry sheets of every uploaded workbook, tax ids kept as text."""
    out = workbooks.ingest_job_output(spark, out_dir)
    paths = workbooks.ingest(tables.read_workbook_files(spark, data_dir), out)
    return workbooks.read_ingested(spark, paths["registry"], REGISTRY_ROW_SCHEMA)


def workbook_payout_run(spark: SparkSession, data_dir: str, run_date=None,
                        n_bundles: int = 1, out_dir: str | None = None) -> DataFrame:
    """Uploaded workbooks in, payment archives out; one row per archive member."""
    out = workbooks.ingest_job_output(spark, out_dir)
    paths = workbooks.ingest(tables.read_workbook_files(spark, data_dir), out + "/ingest")
    raw = workbooks.read_ingested(spark, paths["visits"], S.RAW_VISIT_SCHEMA)
    payable = lines.filter_payable(lines.type_visit_lines(raw))
    return run_payout(payable, run_date, n_bundles, out + "/payout").members


def mark_workbooks(files: DataFrame, out_dir: str) -> DataFrame:
    """Write each workbook back with the lines that a payout from it pays marked as sent.

    Returns the visit lines that the copies hold, read from the written files.  Writes under
    ``out_dir``: ``workbooks/`` (the copies), ``copies`` (where each one is and how many lines
    it marks) and ``unreadable`` (workbooks without a copy, with the reason).  The originals
    are not touched.
    """
    records = store(workbooks.decode_records(files), out_dir, "records")
    unreadable = store(workbooks.quarantine(records, S.VISIT_SHEET), out_dir, "unreadable")
    payable = lines.filter_payable(lines.type_visit_lines(workbooks.visit_rows(records)))
    # A list holds one sheet's positions at most, and that sheet is rewritten by one task anyway.
    marks = (lines.paid_lines(payable).groupBy(F.col("src_file").alias("path"))
             .agg(F.collect_list("src_row").alias("rows")))
    readable = files.join(unreadable, "path", "left_anti").join(marks, "path", "left")
    with staging_folder(files.sparkSession, out_dir) as staging:
        copies = store(write_marked(readable, join_path(out_dir, "workbooks"), staging), out_dir, "copies")
    written = store(workbooks.decode_records(read_copies(copies)), out_dir, "copied_records")
    return workbooks.visit_rows(written)


def workbooks_marked_sent(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mark the paid visits in every uploaded workbook, so that the next payout skips them."""
    return mark_workbooks(tables.read_workbook_files(spark, data_dir),
                          job_output(spark, "marked-workbooks", out_dir))
