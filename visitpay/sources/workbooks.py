"""Ingestion of uploaded workbooks as a Spark job.

One ``mapInArrow`` pass decodes every workbook once and emits, in a single
record stream, the visit-sheet rows, the registry-sheet rows, the problems
found (damaged file, missing sheet, missing header) and one info record per
file.  The readers below split that stream; ingestion writes it as tables so
later steps read Parquet instead of decoding again.

A single workbook is decoded by one task, streaming its rows out in batches;
files are decoded in parallel across tasks.
"""

from __future__ import annotations

import typing

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from visitpay import schema as S
from visitpay.session import job_output, join_path
from visitpay.sources.xlsx_reader import DamagedWorkbook, Workbook, read_sheet_table

VISIT_FIELDS = list(S.VISIT_HEADERS.values())
REGISTRY_FIELDS = ["cpf", "company_name", "cnpj"]

RECORD_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("path", T.StringType()),
     T.StructField("src_row", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType())]
    + [T.StructField(f, T.StringType()) for f in VISIT_FIELDS + REGISTRY_FIELDS]
    + [T.StructField("problem", T.StringType()), T.StructField("sheet", T.StringType()),
       T.StructField("item", T.StringType()), T.StructField("readable", T.BooleanType()),
       T.StructField("sheets", T.IntegerType()), T.StructField("bytes", T.LongType())])

_BATCH_ROWS = 4096


def _decode_file(path, loaded_at, length, content) -> typing.Iterator[dict]:
    """Records of one workbook (see module docstring)."""
    base = {"path": path, "loaded_at": loaded_at}
    try:
        wb = Workbook(content)
        bad = wb._zip.testzip()
        if bad is not None:
            raise DamagedWorkbook(f"bad CRC in {bad}")
    except Exception:
        yield {**base, "kind": "problem", "problem": "damaged"}
        yield {**base, "kind": "info", "readable": False, "bytes": length}
        return
    names = wb.sheet_names
    yield {**base, "kind": "info", "readable": True, "sheets": len(names), "bytes": length}
    for sheet, headers, kind in ((S.VISIT_SHEET, S.VISIT_HEADERS, "visit"),
                                 (S.REGISTRY_SHEET, S.REGISTRY_HEADERS, "registry")):
        if sheet not in names:
            yield {**base, "kind": "problem", "problem": "missing_sheet", "sheet": sheet}
            continue
        try:
            missing, rows = read_sheet_table(wb, sheet, headers)
            for header in missing:
                yield {**base, "kind": "problem", "problem": "missing_header",
                       "sheet": sheet, "item": header}
            if missing:
                continue
            for number, cells in rows:
                yield {**base, "kind": kind, "src_row": number - 2, **cells}
        except Exception:
            # Any decoding failure marks the whole file damaged; rows already
            # emitted for it are dropped downstream.
            yield {**base, "kind": "problem", "problem": "damaged"}
            return


def decode_records(files: DataFrame) -> DataFrame:
    """Decode ``path, modificationTime, length, content`` rows into records.

    Decoding a megabyte takes about a second, far longer than moving it, so workbooks
    are dealt out by path instead of staying where the listing holds them together.
    """
    arrow_schema = to_arrow_schema(RECORD_SCHEMA)
    # With a stated number, Spark doesn't merge partitions that are few bytes but much work.
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listing = files.select("path", "modificationTime", "length", "content").repartition(parts, "path")

    def decode(batches: typing.Iterator[pa.RecordBatch]) -> typing.Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            for row in zip(*batch.columns):  # one workbook in Python's memory at a time
                for record in _decode_file(*(cell.as_py() for cell in row)):
                    out.append(record)
                    if len(out) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                        out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return listing.mapInArrow(decode, RECORD_SCHEMA)


def _damaged(records: DataFrame) -> DataFrame:
    return (records.where((F.col("kind") == "problem") & (F.col("problem") == "damaged"))
            .select("path").distinct())


def visit_rows(records: DataFrame) -> DataFrame:
    """Visit-sheet rows as raw visit lines (the ``trial_visits`` layout)."""
    rows = records.where(F.col("kind") == "visit").join(_damaged(records), "path", "left_anti")
    return rows.select(F.col("path").alias("src_file"), "src_row", *VISIT_FIELDS, "loaded_at")


def registry_rows(records: DataFrame) -> DataFrame:
    """Registry-sheet rows, tax ids as text."""
    rows = records.where(F.col("kind") == "registry").join(_damaged(records), "path", "left_anti")
    return rows.select(F.col("path").alias("src_file"), "src_row", "doctor", *REGISTRY_FIELDS)


def header_problems(records: DataFrame) -> DataFrame:
    """One row per problem per file: damaged, missing sheet, missing header.

    A damaged file gets that one row and no other.
    """
    found = F.collect_set(F.struct("problem", "sheet", "item"))
    damage = F.filter("found", lambda p: p["problem"] == "damaged")
    return (records.where(F.col("kind") == "problem").groupBy("path").agg(found.alias("found"))
            .select("path", F.inline(F.when(F.size(damage) > 0, damage).otherwise(F.col("found")))))


def quarantine(records: DataFrame, sheet: str) -> DataFrame:
    """Files that give no rows for ``sheet``: path and reason."""
    problems = header_problems(records).where(
        (F.col("problem") == "damaged") | (F.col("sheet") == sheet))
    reason = F.when(F.col("problem") == "damaged", F.lit("damaged")) \
        .when(F.col("problem") == "missing_sheet", F.concat(F.lit("missing_sheet: "), F.col("sheet"))) \
        .otherwise(F.concat(F.lit("missing_header: "), F.col("item")))
    return (problems.groupBy("path")
            .agg(F.array_join(F.array_sort(F.collect_set(reason)), "; ").alias("reason")))


def inventory(records: DataFrame) -> DataFrame:
    """Per file: readable, sheet count, rows emitted, usable for the payout."""
    kind, problem = F.col("kind"), F.col("problem")
    damaged = F.max(F.when((kind == "problem") & (problem == "damaged"), 1).otherwise(0))
    visit_issue = F.max(F.when((kind == "problem") & ((problem == "damaged")
                                                      | (F.col("sheet") == S.VISIT_SHEET)), 1)
                        .otherwise(0))
    per_file = records.groupBy("path").agg(
        F.max(F.when(kind == "info", F.col("readable"))).alias("_readable"),
        F.max(F.when(kind == "info", F.col("sheets"))).alias("_sheets"),
        F.count(F.when(kind == "visit", 1)).alias("_visits"),
        F.count(F.when(kind == "registry", 1)).alias("_registry"),
        damaged.alias("_damaged"), visit_issue.alias("_visit_issue"),
        F.max(F.when(kind == "info", F.col("bytes"))).alias("bytes"))
    readable = F.coalesce(F.col("_readable"), F.lit(False)) & (F.col("_damaged") == 0)
    visits = F.when(F.col("_damaged") == 1, F.lit(0)).otherwise(F.col("_visits")).cast("long")
    registry = F.when(F.col("_damaged") == 1, F.lit(0)).otherwise(F.col("_registry")).cast("long")
    return per_file.select(
        "path", readable.alias("readable"),
        F.when(readable, F.col("_sheets")).cast("int").alias("sheets"),
        visits.alias("visit_rows"), registry.alias("registry_rows"),
        ((visits > 0) & (F.col("_visit_issue") == 0)).alias("usable"),
        F.col("bytes").cast("long"))


INGEST_TABLES = ("visits", "registry", "visit_quarantine", "registry_quarantine",
                 "problems", "ingested_files")


def ingest(files: DataFrame, out_dir: str, batch_id: int | None = None) -> dict[str, str]:
    """Decode new workbooks and add their rows to the tables in ``out_dir``.

    Files whose path an earlier batch already ingested are skipped, so a rerun
    over the same folder adds nothing.  Every table is partitioned by
    ``batch``; writing batch ``n`` replaces only partition ``n``, so a batch
    that is run again after a failure leaves exactly one copy of its rows.
    Writes ``visits``, ``registry``, ``visit_quarantine``,
    ``registry_quarantine``, ``problems`` and ``ingested_files``; returns
    their paths.
    """
    spark = files.sparkSession
    paths = {name: join_path(out_dir, name) for name in ("records", *INGEST_TABLES)}
    if batch_id is None:
        batch_id = _next_batch(spark, paths["ingested_files"])
    seen = _earlier_paths(spark, paths["ingested_files"], batch_id)
    new_files = files if seen is None else files.join(seen, "path", "left_anti")
    batch_dir = join_path(paths["records"], f"batch={batch_id}")
    decode_records(new_files).write.mode("overwrite").parquet(batch_dir)
    records = spark.read.schema(RECORD_SCHEMA).parquet(batch_dir)
    outputs = {
        "visits": visit_rows(records),
        "registry": registry_rows(records),
        "visit_quarantine": quarantine(records, S.VISIT_SHEET),
        "registry_quarantine": quarantine(records, S.REGISTRY_SHEET),
        "problems": header_problems(records),
        "ingested_files": records.where(F.col("kind") == "info").select("path", "loaded_at"),
    }
    for name, df in outputs.items():
        (df.withColumn("batch", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(paths[name]))
    return paths


def _written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A table of an earlier batch; None if there was none.  Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _earlier_paths(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    done = _written(spark, path, "path string, batch int")
    return None if done is None else done.where(F.col("batch") < batch_id).select("path").distinct()


def _next_batch(spark: SparkSession, path: str) -> int:
    done = _written(spark, path, "path string, batch int")
    last = None if done is None else done.agg(F.max("batch")).first()[0]
    return 0 if last is None else last + 1


def read_ingested(spark: SparkSession, path: str, schema) -> DataFrame:
    """An ingestion table without its batch column (empty when none was written)."""
    table = _written(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table.select(schema.fieldNames())


def ingest_job_output(spark: SparkSession, out_dir: str | None) -> str:
    return job_output(spark, "ingest", out_dir)
