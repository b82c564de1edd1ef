"""Quality rules: simple text counts, and how much a text resembles trusted texts.

Words and word pairs are hashed to a fixed number of buckets.  Two multinomials over
the buckets are counted, one from trusted documents and one from the whole corpus; a
document's score is the mean log-likelihood ratio of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitpay.llm.bloom import BloomFilter, build_filter
from visitpay.llm.tables import stored
from visitpay.llm.words import (SPACE, Words, blocks, buffers, find_words, mix, span_hashes,
                                sum_by_text, window_hashes)

BUCKETS = 1 << 16
# Characters that mark-up and junk are made of.
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = -0.1

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True
# The first byte of each character that is part of a word.
_IS_LETTER = ~SPACE
_IS_LETTER[0x80:0xC0] = False


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of every pair of neighbouring words, with its text."""
    texts = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs, first = window_hashes(words, 2)
    hashes = np.concatenate([words.hashes, pairs])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([texts, texts[first]])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def text_counts(data: np.ndarray, at: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` per text."""
    n = len(words.counts)
    texts = np.repeat(np.arange(n, dtype=np.uint64), words.counts)
    windows, first = window_hashes(words, 3)
    again = first[_repeated(mix(windows + texts[first] * np.uint64(0x9E3779B97F4A7C15)))]
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[again + k] = True

    # Lines end at a newline or with their text.
    newlines = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([at[:-1], newlines + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends -= (data[ends - 1] == 0x0A) if len(ends) else 0
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    text = np.searchsorted(at, starts, "right") - 1
    keys = mix(span_hashes(data, starts, ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, kept = np.unique(keys, return_index=True)
    return {"n_words": words.counts.astype(np.int64),
            "word_chars": sum_by_text(_IS_LETTER[data], at),
            "n_symbols": sum_by_text(_IS_SYMBOL[data], at),
            "n_dup_lines": (np.bincount(text, minlength=n) - np.bincount(text[kept], minlength=n)
                            ).astype(np.int64),
            "n_repeat_words": sum_by_text(covered, words.bounds)}


def bucket_counts(rows: DataFrame, known: BloomFilter | None = None) -> np.ndarray:
    """How often each bucket occurs in the column ``text`` of all rows.

    With ``known``, only rows count whose ``hash`` it may hold.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            if known is not None:
                batch = batch.filter(pa.array(known.may_hold(batch["hash"].to_numpy().view(np.uint64))))
            for block in blocks(batch, "text"):
                bucket, _ = ngram_buckets(find_words(*buffers(block["text"])))
                found += np.bincount(bucket, minlength=BUCKETS)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": found[seen]})

    totals = np.zeros(BUCKETS)
    for row in (rows.mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # at most BUCKETS rows
        totals[row["bucket"]] = row["n"]
    return totals


def counts_of_ids(rows: DataFrame, ids: DataFrame) -> np.ndarray:
    """Bucket counts of the ``rows`` whose ``id`` is in ``ids`` (column ``id`` of the same type).

    No text is shuffled to find them: a Bloom filter picks the rows where they are read,
    and what the few false matches add, which a join of ids alone reveals, is taken off.
    """
    keys = ids.where("id is not null").select(F.xxhash64("id").alias("hash"), F.lit(0).alias("shard")).distinct()
    known = build_filter(keys, {0: keys.count()})

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = known.may_hold(batch["hash"].to_numpy().view(np.uint64))
            yield batch.select(["id"]).filter(pa.array(held))

    named = rows.where("id is not null").withColumn("hash", F.xxhash64("id"))
    taken = named.select("id", "hash").mapInArrow(likely, named.select("id").schema)
    wrong = stored(taken.join(ids, "id", "left_anti").distinct(), "false-matches")
    return (bucket_counts(named.select("text", "hash"), known)
            - bucket_counts(named.join(wrong, "id", "left_semi").select("text")))


def bucket_log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", smoothing: float = 5.0) -> np.ndarray:
    """Log ratio of each bucket's share in trusted texts to its share in all texts.

    Counts cover every document.  ``smoothing`` occurrences at the corpus's own rate are
    added to both sides, so that a bucket seen rarely says little.  ``trusted`` holds the
    ids of the trusted documents in its first column; repeated and unknown ids in it do
    not matter.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids = trusted.select(F.col(trusted.columns[0]).cast(rows.schema["id"].dataType).alias("id"))
    raw, target = bucket_counts(rows.select("text")), counts_of_ids(rows, ids)
    expected = raw * (target.sum() / max(1, raw.sum()))
    return np.log((target + smoothing) / (expected + smoothing))


def quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Judge every document by its counts and by its resemblance to trusted texts.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT``
    percent of the words in three-word windows that the text repeats.  ``kept`` needs a
    ``score`` of at least ``min_score``, too.  A null or empty text has no words and
    score 0.  Every row is judged on its own, repeated ids included; with no trusted
    document, every score is 0.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``score``.
    """
    ratios = bucket_log_ratios(docs, trusted, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                data, at = buffers(block["text"])
                words = find_words(data, at)
                bucket, text = ngram_buckets(words)
                n = np.bincount(text, minlength=block.num_rows)
                total = np.bincount(text, ratios[bucket], minlength=block.num_rows)
                counts = text_counts(data, at, words)
                yield pa.RecordBatch.from_arrays(
                    [block["id"], *(pa.array(counts[c]) for c in counted),
                     pa.array(total / np.maximum(n, 1))], names=["id", *counted, "score"])

    judged = rows.mapInArrow(judge, f"id {rows.schema['id'].dataType.simpleString()}, "
                             + ", ".join(f"{c} long" for c in counted) + ", score double")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return judged.select(F.col("id").alias(id_col), *counted, failed.alias("base_failed"),
                         (~failed & (F.col("score") >= min_score)).alias("kept"), "score")
