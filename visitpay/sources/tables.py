"""Readers for the Parquet tables the payout works on.

Every reader applies the declared schema, so a table written with extra
columns or in another column order still yields the expected columns, and the
scan prunes to what a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitpay import schema as S
from visitpay.session import table_path


def _read(spark: SparkSession, path: str, struct) -> DataFrame:
    # Reading with the declared schema skips schema inference (a job of its
    # own) and prunes to the declared columns.
    return spark.read.schema(struct).parquet(path)


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visit lines (``trial_visits``), one row per sheet line, cells as text."""
    return _read(spark, table_path(data_dir, "trial_visits"), S.RAW_VISIT_SCHEMA)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The doctor registry (``doctor_registry``): name and tax identity."""
    return _read(spark, table_path(data_dir, "doctor_registry"), S.REGISTRY_SCHEMA)


def read_registry_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as it stood at each load (``registry_loads``)."""
    return _read(spark, table_path(data_dir, "registry_loads"), S.REGISTRY_LOAD_SCHEMA)


def read_flag_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later changes to a line's sent or confirmed flag (``visit_flag_updates``)."""
    return _read(spark, table_path(data_dir, "visit_flag_updates"), S.FLAG_UPDATE_SCHEMA)


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded workbooks as a folder listing with contents (``workbook_files``)."""
    return _read(spark, table_path(data_dir, "workbook_files"), S.WORKBOOK_FILE_SCHEMA)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded workbooks straight from a folder, with the same columns.

    Office lock files (``~$name.xlsx``) are skipped; ``binaryFile`` already
    skips names starting with ``_`` or ``.``.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", "*.xlsx")
          .option("recursiveFileLookup", "true")
          .load(folder))
    return (df.where(~F.regexp_like(F.col("path"), F.lit(r"(^|/)~\$[^/]*$")))
            .select("path",
                    F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
                    "length", "content"))
