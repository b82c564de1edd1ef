"""The payout job: visit lines in, statements, e-mail texts and archives out.

``run_payout`` materialises the payable lines once as a Parquet table in the
run's output folder; every later step (summary, detail lines, totals, rejects,
rendering, packing) reads that table, so the plan is not recomputed and an
executor lost late in the run costs only the step it was working on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitpay import schema as S
from visitpay.functions.text import statement_name
from visitpay.operators import lines, registry, summary
from visitpay.session import job_output, join_path
from visitpay.sinks import archives, statements
from visitpay.sinks.files import file_pieces, staging_folder
from visitpay.sources import tables


def resolve_run_date(run_date) -> dt.date:
    """The run date: a date, ``yyyy-MM-dd`` text, or today when not given."""
    if run_date is None:
        return dt.date.today()
    if isinstance(run_date, dt.datetime):
        return run_date.date()
    if isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(str(run_date))


def statement_names(totals: DataFrame, run_date) -> DataFrame:
    """``doctor, file_name, changed`` plus the totals' columns."""
    name, changed = statement_name(F.col("doctor"), F.lit(resolve_run_date(run_date)))
    return totals.withColumn("file_name", name).withColumn("changed", changed)


@dataclass
class PayoutResult:
    out_dir: str
    members: DataFrame
    statements: DataFrame
    archives: DataFrame
    rejects: DataFrame


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and continue from the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_payout(payable: DataFrame, run_date=None, n_bundles: int = 1,
               out_dir: str | None = None, extra_rejects: DataFrame | None = None
               ) -> PayoutResult:
    """Run the whole payout over typed payable lines.

    Writes under ``out_dir``: ``payable`` (the lines paid from), ``rejects``,
    ``statements/`` (one workbook per doctor), ``archives/`` (one ZIP per
    bundle) and the ``members`` and ``archive_files`` manifests.  Archive and
    statement files are replaced atomically, so a rerun leaves the same files, and a
    stopped run leaves no partial one.
    """
    spark = payable.sparkSession
    out = job_output(spark, "payout", out_dir)
    run_date = resolve_run_date(run_date)
    stored = _write(payable, join_path(out, "payable"))

    rejects = lines.visit_rejects(stored)
    if extra_rejects is not None:
        rejects = rejects.unionByName(extra_rejects)
    rejects = _write(rejects, join_path(out, "rejects"))

    totals = _write(statement_names(summary.doctor_totals(stored), run_date),
                    join_path(out, "totals"))
    rows = statements.statement_rows(summary.payment_summary(stored),
                                     summary.payable_detail_lines(stored),
                                     totals.select("doctor", "file_name", "amount_due"))
    statement_dir = join_path(out, "statements")
    members = _write(archives.archive_members(totals, n_bundles), join_path(out, "members"))
    emails = archives.email_texts(totals, n_bundles)
    with staging_folder(spark, out) as staging:
        rendered = _write(statements.render_statements(rows, statement_dir, staging),
                          join_path(out, "statement_files"))
        packed = _write(archives.write_archives(members, statement_dir, emails,
                                                join_path(out, "archives"), staging),
                        join_path(out, "archive_files"))
    return PayoutResult(out, members, rendered, packed, rejects)


# Jobs -----------------------------------------------------------------------

def _payable(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.filter_payable(lines.type_visit_lines(tables.read_visits(spark, data_dir)))


def payout_run(spark: SparkSession, data_dir: str, run_date=None, n_bundles: int = 1,
               out_dir: str | None = None, visits: str | None = None) -> DataFrame:
    """The monthly payout; returns one row per archive member.

    ``visits`` names another visit table to pay from, such as the one that
    ``mark_paid_lines_sent`` wrote after the run before.
    """
    raw = tables.read_visits(spark, data_dir) if visits is None \
        else spark.read.schema(S.RAW_VISIT_SCHEMA).parquet(visits)
    payable = lines.filter_payable(lines.type_visit_lines(raw))
    return run_payout(payable, run_date, n_bundles, out_dir).members


def registered_payable(payable: DataFrame, reg: DataFrame, path: str
                       ) -> tuple[DataFrame, DataFrame]:
    """Split payable lines into registered doctors' lines and ``unregistered`` rejects.

    The lines are written once to ``path``, marked, and both parts read from there.
    Fails when a registered name has more than one tax identity.
    """
    conflicts = [r["doctor"] for r in registry.conflicting_names(reg).collect()]
    if conflicts:
        raise ValueError("doctor registry maps these names to more than one tax identity: "
                         + ", ".join(sorted(conflicts)))
    names = registry.registered_names(reg).withColumn("registered", F.lit(True))
    marked = _write(payable.join(names, "doctor", "left").select(*payable.columns, "registered"), path)
    unregistered = F.col("doctor").isNotNull() & F.col("registered").isNull()
    return (marked.where(~unregistered).drop("registered"),
            marked.where(unregistered).select("src_file", "src_row",
                                              F.lit("unregistered").alias("reason")))


def registered_payout_run(spark: SparkSession, data_dir: str, run_date=None,
                          n_bundles: int = 1, out_dir: str | None = None) -> DataFrame:
    """The payout in strict mode: only doctors found in the registry are paid."""
    out = job_output(spark, "payout", out_dir)
    kept, unregistered = registered_payable(_payable(spark, data_dir),
                                            tables.read_registry(spark, data_dir),
                                            join_path(out, "marked"))
    return run_payout(kept, run_date, n_bundles, out, extra_rejects=unregistered).members


def bundle_totals(spark: SparkSession, data_dir: str, n_bundles: int = 1,
                  run_date=None, out_dir: str | None = None) -> DataFrame:
    """One line per archive: statements it holds and the money it covers."""
    result = run_payout(_payable(spark, data_dir), run_date, n_bundles, out_dir)
    per_bundle = (result.members.groupBy("bundle_id")
                  .agg(F.count("doctor").alias("statements"),
                       F.count(F.lit(1)).alias("members"),
                       F.coalesce(F.sum("amount_due"), F.lit(0)).cast(S.AMOUNT_TYPE)
                       .alias("amount_total")))
    return (archives.bundles(spark, n_bundles).join(per_bundle, "bundle_id", "left")
            .select("bundle_id", F.coalesce("statements", F.lit(0)).cast("long").alias("statements"),
                    F.coalesce("members", F.lit(1)).cast("long").alias("members"),
                    F.coalesce("amount_total", F.lit(0)).cast(S.AMOUNT_TYPE).alias("amount_total")))


def email_text(spark: SparkSession, data_dir: str, n_bundles: int = 1) -> DataFrame:
    """The cover e-mail text of each bundle."""
    return archives.email_texts(summary.doctor_totals(_payable(spark, data_dir)), n_bundles)


def statement_name_job(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Each doctor's statement file name, safe for an archive path."""
    totals = summary.doctor_totals(_payable(spark, data_dir))
    return statement_names(totals, run_date).select("doctor", "file_name", "changed")


def statement_workbooks(spark: SparkSession, data_dir: str, run_date=None,
                        out_dir: str | None = None) -> DataFrame:
    """Render one statement workbook per doctor; one row per workbook written."""
    payable = _payable(spark, data_dir)
    out = job_output(spark, "statements", out_dir)
    stored = _write(payable, join_path(out, "payable"))
    totals = statement_names(summary.doctor_totals(stored), run_date)
    rows = statements.statement_rows(summary.payment_summary(stored),
                                     summary.payable_detail_lines(stored),
                                     totals.select("doctor", "file_name", "amount_due"))
    with staging_folder(spark, out) as staging:
        rendered = _write(statements.render_statements(rows, join_path(out, "statements"), staging),
                          join_path(out, "statement_files"))
    return rendered.select("doctor", "file_name", "summary_rows", "detail_rows", "amount_due")


def statement_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty cell of every statement workbook."""
    payable = _write(_payable(spark, data_dir),
                     join_path(job_output(spark, "statement-cells"), "payable"))
    rows = _write(summary.summary_with_total(summary.payment_summary(payable), summary.doctor_totals(payable)),
                  join_path(job_output(spark, "statement-cells"), "summary"))
    return statements.statement_cells(rows, summary.payable_detail_lines(payable))


def reissue_doctor_statement(spark: SparkSession, data_dir: str, doctor: str | None = None,
                             run_date=None, out_dir: str | None = None) -> DataFrame:
    """Rebuild one doctor's statement (default: the first statement of the run).

    The doctor filter reaches the Parquet scan, so other doctors' lines are
    never read past the row-group statistics.
    """
    raw = tables.read_visits(spark, data_dir)
    out = job_output(spark, "reissue", out_dir)
    if doctor is None:
        first = _write(summary.doctor_totals(_payable(spark, data_dir))
                       .where(F.col("statement_order") == 1).select("doctor"), join_path(out, "first_doctor"))
        raw = raw.join(first, "doctor", "left_semi")
    else:
        raw = raw.where(F.col("doctor") == F.lit(doctor))
    payable = lines.filter_payable(lines.type_visit_lines(raw))
    stored = _write(payable, join_path(out, "payable"))
    totals = statement_names(summary.doctor_totals(stored), run_date)
    ps = summary.payment_summary(stored)
    rows = statements.statement_rows(ps, summary.payable_detail_lines(stored),
                                     totals.select("doctor", "file_name", "amount_due"))
    with staging_folder(spark, out) as staging:
        _write(statements.render_statements(rows, join_path(out, "statements"), staging),
               join_path(out, "statement_files"))
    return summary.summary_with_total(ps, totals)


def archive_file_bytes(spark: SparkSession, data_dir: str, run_date=None, n_bundles: int = 1,
                       out_dir: str | None = None) -> DataFrame:
    """The bytes of every statement workbook and archive file that this payout wrote.

    A file is listed in pieces (``start``, ``content``), since an archive can be larger than
    a row.  Files that earlier runs left in ``out_dir`` are not listed.
    """
    result = run_payout(_payable(spark, data_dir), run_date, n_bundles, out_dir)

    def written(kind: str, files: DataFrame, name: str) -> DataFrame:
        return files.select(F.lit(kind).alias("kind"), F.col(name).alias("name"), "path", "bytes")

    return file_pieces(written("statement", result.statements, "file_name")
                       .unionByName(written("archive", result.archives, "archive_name")))
