"""Align the tokens that two tokenizers make of the same text.

Tokens of the two sides are linked where their bytes overlap.  Linked tokens form groups,
which end where a token of each side ends.  To find them, every token points to the
farthest token to its right that it overlaps, and pointers are doubled until each arrives
at the last token of its group.

How often two ids are linked is counted over the whole corpus.  The most frequent pairs,
a bounded number, are handed to every task; only links of rarer pairs are shuffled to
their counts, so that no frequent pair gathers in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitpay.llm.bpe import byte_characters
from visitpay.llm.packing import token_ids
from visitpay.llm.tables import stored
from visitpay.llm.words import blocks, sum_by_text

# Pairs whose counts every task holds, 17 bytes each.
FREQUENT_PAIRS = 1 << 20
# Text that is aligned at a time.
BLOCK_BYTES = 1 << 19


@lru_cache(maxsize=2)
def byte_entries(path: str) -> list[bytes]:
    """Bytes of every entry of a byte-level vocabulary file, by id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = {char: b for b, char in byte_characters().items()}
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    vocab = {i: token for token, i in spec["model"]["vocab"].items()}
    return [special[i] if i in special else bytes(byte[c] for c in vocab[i])
            for i in range(max(vocab.keys() | special.keys()) + 1)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def piece_entries(path: str) -> list[bytes]:
    """Bytes of every piece of a ``sentencepiece`` model, by id."""
    model = piece_encoder(path)
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


class Alignment(NamedTuple):
    """Groups and links between tokens that end at the bytes ``a_ends`` and ``b_ends``."""

    a_group: np.ndarray  # last B token of each A token's group
    b_group: np.ndarray
    a_link: np.ndarray  # A token of every link
    b_link: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Groups and links of two cuts of the same bytes into non-empty tokens."""
    n = len(a_ends)
    to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    # A B token that ends with an A token is the last of its group and points to itself.
    last = a_ends[to_a] == b_ends
    points = np.concatenate([n + to_b, np.where(last, n + np.arange(len(b_ends)), to_a)])
    while not np.array_equal(far := points[points], points):
        points = far
    first = np.searchsorted(b_ends, np.append(0, a_ends[:-1])[:n], "right")
    count = to_b - first + 1
    a_link = np.repeat(np.arange(n), count)
    since = np.arange(len(a_link)) - np.repeat(np.cumsum(count) - count, count)
    return Alignment(points[:n] - n, points[n:] - n, a_link, np.repeat(first, count) + since)


def _lengths(entries: list[bytes]) -> np.ndarray:
    return np.array([len(e) for e in entries], np.int64)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (A) and a ``sentencepiece`` model (B) on every text.

    A encodes the text after a space, which B adds by itself.  Special tokens' strings are
    plain text.  Null and empty texts have no tokens, and neither has a text that one of
    the tokenizers changes.  Every row stands for itself, repeated and null ids included.

    Returns ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (the ids of
    each group as ``a1,a2|b1``, joined by ``;``) and ``links``: for every link, its A id
    times the size of B's vocabulary plus its B id.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    n_b = piece_encoder(piece_path).get_piece_size()
    wide = len(byte_entries(byte_path)) * n_b >= 1 << 31

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, b_bytes, coder = byte_entries(byte_path), piece_entries(piece_path), piece_encoder(piece_path)
        a_size, b_size = _lengths(a_bytes), _lengths(b_bytes)
        spelled = [f"{i}{mark}" for mark in (",", "|", ";") for i in range(max(len(a_bytes), len(b_bytes)))]
        width = len(spelled) // 3
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                a_ids, b_ids = [], []
                for text in block["text"].to_pylist():
                    a = token_ids(byte_path, " " + text, special=False) if text else np.zeros(0, np.uint32)
                    b = coder.encode(text) if text else []
                    whole = (" " + text).encode() if text else b""
                    if b"".join(map(a_bytes.__getitem__, a.tolist())) != whole \
                            or b"".join(map(b_bytes.__getitem__, b)) != whole:
                        a, b = a[:0], []
                    a_ids.append(a.astype(np.int64))
                    b_ids.append(np.array(b, np.int64))
                a_at, b_at = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
                a, b = np.concatenate(a_ids), np.concatenate(b_ids)
                # Every text ends a token of both sides, so texts can be aligned in one go.
                found = align(np.cumsum(a_size[a]), np.cumsum(b_size[b]))
                order = np.argsort(np.concatenate([found.a_group * 2, found.b_group * 2 + 1]), kind="stable")
                is_b = order >= len(a)
                last_b = is_b & np.append(~is_b[1:], True)[:len(is_b)]
                mark = np.where(last_b, 2, np.where(~is_b & np.append(is_b[1:], True)[:len(is_b)], 1, 0))
                parts = [*map(spelled.__getitem__, (np.concatenate([a, b])[order] + width * mark).tolist())]
                ends = found.b_group == np.arange(len(b))
                links = a[found.a_link] * n_b + b[found.b_link]
                link_at = np.searchsorted(found.a_link, a_at)
                yield pa.RecordBatch.from_arrays(
                    [block["id"], pa.array(np.diff(a_at)), pa.array(np.diff(b_at)),
                     pa.array(sum_by_text(ends, b_at)),
                     pa.array(["".join(parts[i:j])[:-1] for i, j in zip((a_at + b_at)[:-1], (a_at + b_at)[1:])]),
                     pa.ListArray.from_arrays(pa.array(link_at, pa.int32()),
                                              pa.array(links, pa.int64() if wide else pa.int32()))],
                    names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, groups string, "
                             f"links array<{'long' if wide else 'int'}>")
            .withColumnRenamed("id", id_col))


def pair_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """How often every pair is linked (``n``), and whether its B id is linked more to none (``best``)."""
    pairs = stored(aligned.select(F.explode("links").alias("pair")).groupBy("pair")
                   .agg(F.count(F.lit(1)).alias("n")), "linked-pairs").withColumn("b", F.col("pair") % n_b)
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))  # no more rows than B has ids
    return pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, n_b: int, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows of :func:`align_tokens`, which must be stored.

    ``n_best``: links whose pair is the most frequent of its B id, ties included.
    ``count_sum``: the sum of the pair's count over all links.
    """
    counts = stored(pair_counts(aligned, n_b), "pair-counts")
    # The rarest pairs that every task gets are those with the least power of two, in their
    # count, for which no more than ``frequent`` pairs are left.
    by_size = {r["size"]: r["pairs"] for r in counts.groupBy(F.floor(F.log2("n")).alias("size"))
               .agg(F.count(F.lit(1)).alias("pairs")).collect()}
    least = max(by_size, default=0) + 1
    while least and sum(n for size, n in by_size.items() if size >= least - 1) <= frequent:
        least -= 1
    is_frequent = F.floor(F.log2("n")) >= least
    known = counts.where(is_frequent).orderBy("pair").toArrow()
    pair, n, best = (known[c].to_numpy() for c in ("pair", "n", "best"))
    names = aligned.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                block = batch.slice(start, 500)
                links, at = block["_links"].flatten().to_numpy(), np.append(0, np.cumsum(
                    block["_links"].value_lengths().fill_null(0).to_numpy()))
                place = np.minimum(np.searchsorted(pair, links), max(0, len(pair) - 1))
                here = pair[place] == links if len(pair) else np.zeros(len(links), bool)
                found = place[here]
                sums, bests = np.zeros(len(links), np.int64), np.zeros(len(links), bool)
                sums[here], bests[here] = n[found], best[found]
                rest = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sum_by_text(~here, at))), pa.int32()), pa.array(links[~here]))
                out = block.drop_columns(["_links"])
                for name, column in (("_best", pa.array(sum_by_text(bests, at))),
                                     ("_sum", pa.array(sum_by_text(sums, at))), ("_rest", rest)):
                    out = out.append_column(name, column)
                yield out

    rows = aligned.select(F.monotonically_increasing_id().alias("_key"),
                          *[c for c in names if c != "links"], F.col("links").alias("_links"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_links")
    scored = stored(rows.mapInArrow(add, f"{kept}, _best long, _sum long, "
                                         f"_rest {rows.schema['_links'].dataType.simpleString()}"), "scored-links")
    rare = (scored.select("_key", F.explode("_rest").alias("pair"))
            .join(counts.where(~is_frequent), "pair").groupBy("_key")
            .agg(F.count_if("best").alias("_rare_best"), F.sum("n").alias("_rare_sum")))
    return scored.join(rare, "_key", "left").select(
        *[c for c in names if c != "links"],
        (F.col("_best") + F.coalesce("_rare_best", F.lit(0))).alias("n_best"),
        (F.col("_sum") + F.coalesce("_rare_sum", F.lit(0))).alias("count_sum"))
