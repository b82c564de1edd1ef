"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and works on all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitpay.llm import classifier, packing
from visitpay.llm.exact_duplicates import exact_duplicates
from visitpay.llm.jobs import tokenizer_file
from visitpay.llm.near_duplicates import near_duplicates
from visitpay.llm.repeated_passages import remove_repeats
from visitpay.llm.tables import read_table, stored

SEQUENCE_TOKENS = 2048
# More than any id, and than any row's place.
PLACES = Decimal(1 << 63)


def _kept(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``judge`` keeps, each judged by a key of its own.

    Ids can be null or repeat, so the key is the id, nulls last, and then the row's place in
    the table.  ``docs`` must be a stored table, with its rows in the same place each time
    it is read.
    """
    key = "_row" + "_" * max(map(len, docs.columns))  # longer than any column of the table
    ident = F.coalesce(F.col("doc_id").cast("decimal(19,0)"), F.lit(PLACES))
    keyed = docs.withColumn(key, (ident * F.lit(PLACES) + F.monotonically_increasing_id()).cast("decimal(38,0)"))
    chosen = judge(keyed, id_col=key).where("kept").select(F.col(key).alias(f"{key}_kept"))
    return keyed.join(chosen, F.col(key) == F.col(f"{key}_kept"), "left_semi").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the classifier, learned from the labels, does not reject.

    Null and empty texts are scored like all others.
    """
    model = classifier.train(docs, read_table(spark, data_dir, "labels"))
    return classifier.keep(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id; null and empty texts are equal."""
    return _kept(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; documents without words all stay."""
    return _kept(docs, near_duplicates)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out that a document of smaller id holds; drop documents left empty by this."""
    others = {f"other{i}": c for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    cut = remove_repeats(docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(o) for o, c in others.items()]),
                         in_place=True).where("n_removed = 0 or text != ''")
    back = {c: o for o, c in others.items()}
    return cut.select(*[F.col(back.get(c, c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    pieces = packing.tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
