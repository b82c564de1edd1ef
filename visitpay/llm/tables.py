"""Reading corpus tables and storing the working tables of multi-step operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from visitpay.session import job_output, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and go on from the written table.

    This cuts the lineage: an executor lost later costs only the step it was at.
    """
    path = job_output(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000, size: int = 1 << 26
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``key`` (a long) so that no group is cut.

    Yields a table of about ``rows`` rows or ``size`` bytes, whichever is less, and the
    bounds of its groups.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows and sum(b.nbytes for b in held) < size:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield table.slice(0, last), _bounds(keys[:last])
            held = table.slice(last).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _bounds(table[key].to_numpy())


def _bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
