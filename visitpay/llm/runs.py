"""Find runs of equal rows by sorting, without ever gathering a run in one task.

Rows are dealt to partitions by ranges of the sort columns, with splitters that
Spark samples.  The id is the last sort column, so that a run which holds a large
share of all rows is split over many partitions like any other range.  Each
partition compares neighbours; only its first and last run can go on in another
partition, and these are joined through a table of at most two rows for each
partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitpay.llm.tables import stored


def label_runs(rows: DataFrame, order: list[Column], compare: list[str], key: list[str],
               ident: str, carry: list[str], name: str, largest: bool = False,
               drop: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Label every row with its run: rows whose ``compare`` columns are all equal.

    ``order`` must place equal rows next to each other, and a run's rows by
    ``ident`` (descending if ``largest``).  ``key`` identifies a run among the few
    that touch a partition's border.  ``drop`` gets, for each row, whether it has the
    run's first id and the run's size, and says which rows need not be stored; rows of
    runs at a border are stored in any case, so the caller filters once more.

    Returns the columns ``carry`` plus ``first_id`` (the run's first ``ident``) and
    ``run_rows``.
    """
    keys = {f"_key{i}": c for i, c in enumerate(key)}
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carry]
    fields += [f"{k} {rows.schema[c].dataType.simpleString()}" for k, c in keys.items()]
    fields += [f"first_id {rows.schema[ident].dataType.simpleString()}", "run_rows long", "part int"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opens, last = [], [], None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            columns = [batch.column(c) for c in compare]
            new = np.ones(n, bool)
            if last is not None:
                new[0] = last != [c[0].as_py() for c in columns]
            same = np.ones(n - 1, bool)
            for c in columns:
                same &= pc.equal(c.slice(1), c.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            new[1:] = ~same
            last = [c[n - 1].as_py() for c in columns]
            # take() copies, so that the compared texts are not kept in memory
            held.append(batch.select(list(dict.fromkeys([*carry, *key, ident])))
                        .take(pa.array(np.arange(n))))
            opens.append(new)
        if not held:
            return
        new = np.concatenate(opens)
        table = pa.Table.from_batches(held)
        del held
        at, run = np.flatnonzero(new), np.cumsum(new) - 1
        size = np.diff(np.append(at, len(new)))[run]
        first = table[ident].take(pa.array(at[run]))
        border = (run == 0) | (run == run[-1])
        out = table.select(carry)
        for k, c in keys.items():
            out = out.append_column(k, pc.if_else(pa.array(border), table[c], None))
        out = (out.append_column("first_id", first).append_column("run_rows", pa.array(size))
               .append_column("part", pa.array(np.full(len(run), TaskContext.get().partitionId(),
                                                       np.int32))))
        if drop is not None:
            is_first = pc.fill_null(pc.equal(table[ident], first), True)
            out = out.filter(pa.array(border | ~drop(is_first.to_numpy(), size)))
        yield from out.to_batches(max_chunksize=50_000)

    labelled = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInArrow(label, ", ".join(fields)), name)
    pick = F.max if largest else F.min
    borders = (labelled.where("_key0 is not null").groupBy(*keys, "part")
               .agg(pick("first_id").alias("f"), F.max("run_rows").alias("n"))
               .groupBy(*keys).agg(pick("f").alias("_first"), F.sum("n").alias("_rows")))
    joined = labelled.join(F.broadcast(borders), [*keys], "left")
    return joined.select(*carry, F.coalesce("_first", "first_id").alias("first_id"),
                         F.coalesce("_rows", "run_rows").alias("run_rows"))
