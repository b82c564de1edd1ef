"""The operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and covers whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitpay.llm import (alignment, bpe, classifier, decontamination, exact_duplicates, licenses,
                          near_duplicates, packing, quality_rules, repeated_passages, spelling, warc)
from visitpay.llm.tables import read_table, stored


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of at most 2048 tokens."""
    pieces = packing.tokenized_pieces(read_table(spark, data_dir, "documents"),
                                      tokenizer_file("byte_bpe_50k.json"), max_length=2048)
    return packing.pack_pieces(pieces, max_length=2048)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for every document; documents labelled good are the trusted texts."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality_rules.quality_rules(read_table(spark, data_dir, "documents"), trusted)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 75 % of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from, to measure the classifier on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = classifier.score(docs, classifier.train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= classifier.THRESHOLD).cast("int").alias("predicted"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and licence notices that documents carry."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the index read back from them."""
    files = warc.write_archives(read_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    return warc.read_archives(files).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "error")


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it stays; of equal texts the latest (largest id) does."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"),
                                             keep="largest")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are taken out."""
    kept = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def round_trip_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's BPE tokens and of the text decoded from them."""
    # One pass: a second one would keep twice as many Python workers with a vocabulary.
    decoded = bpe.encode(read_table(spark, data_dir, "documents"),
                         tokenizer_file("word_bpe_49k.json"), with_decoded=True)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
                          .alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words and items of the benchmark that it gives away."""
    found = decontamination.benchmark_passages(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their links are."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_tokens(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(aligned.withColumn("groups_sha256", digest)
                  .withColumn("n_links", F.size("links").cast("long")).drop("groups"), "aligned-tokens")
    return alignment.score_links(rows, len(alignment.piece_entries(pieces))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the corpus with the more frequent spelling and the root that they belong to."""
    return spelling.spelling_variants(read_table(spark, data_dir, "documents"))
