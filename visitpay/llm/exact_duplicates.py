"""Exact duplicates by content sort."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitpay.llm.runs import label_runs


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise: Callable[[Column], Column] | None = None,
                     keep: str = "smallest") -> DataFrame:
    """Decide for every document whether it stays or repeats another one's text.

    Texts are range-partitioned by their first characters and digest, sorted, and
    compared whole with their neighbours.  Of equal texts the row with the smallest
    (or ``keep="largest"``) id stays.  A null text counts as empty, and all empty
    texts are equal.  A row with a null id stays only if no row with an id has its
    text; rows that share an id and a text share one decision.  Other columns are not read.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest: {keep!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    if normalise is not None:
        text = normalise(text)
    rows = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
            .select("id", "text", F.substring("text", 1, 24).alias("start"),
                    F.sha2("text", 256).alias("text_sha256")))
    by_id = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    labelled = label_runs(rows, [F.col("start"), F.col("text_sha256"), by_id], compare=["text"],
                          key=["text_sha256"], ident="id", carry=["id", "text_sha256"],
                          largest=keep == "largest", name="exact-duplicates")
    return labelled.select(F.col("id").alias(id_col), F.col("first_id").alias("keep_id"),
                           F.col("run_rows").alias("group_size"),
                           F.col("id").eqNullSafe(F.col("first_id")).alias("kept"), "text_sha256")
