"""Ordinal numbers that stay parallel when the table or one of its groups is large.

Rows are sorted over range partitions and stored once.  A row's number is its position
in its partition plus the row count of the partitions before it, so no task sees more
than one range and only one row per partition passes through a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitpay.session import job_output

# monotonically_increasing_id() keeps the partition above this bit and the position below.
_PARTITION_BIT = 33


def number_rows(df: DataFrame, order_cols: list[str], out: str) -> DataFrame:
    """Number all rows 1.. by ``order_cols``; ties are numbered in any order."""
    spark = df.sparkSession
    ordered = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_at", F.monotonically_increasing_id()))
    path = job_output(spark, "numbered")
    ordered.write.parquet(path)
    stored = spark.read.schema(ordered.schema).parquet(path) \
        .withColumn("_part", F.shiftright("_at", _PARTITION_BIT))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    position = F.col("_at").bitwiseAND(F.lit((1 << _PARTITION_BIT) - 1))
    return (stored.join(F.broadcast(offsets), "_part")
            .withColumn(out, position + F.col("_off") + 1).drop("_part", "_at", "_off"))


def number_in_groups(df: DataFrame, group_col: str, order_cols: list[str], out: str) -> DataFrame:
    """Number each group's rows 1.. by ``order_cols``; ``group_col`` must not be null."""
    return restart_in_groups(number_rows(df, [group_col, *order_cols], out), group_col, out, out)


def restart_in_groups(numbered: DataFrame, group_col: str, number: str, out: str) -> DataFrame:
    """Turn numbers that run through one group after the other into numbers 1.. in each."""
    first = numbered.groupBy(group_col).agg(F.min(number).alias("_first"))
    return (numbered.join(first, group_col)
            .withColumn(out, F.col(number) - F.col("_first") + 1).drop("_first"))
