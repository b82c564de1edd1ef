"""Best-fit packing of token pieces into training sequences, in bulk-synchronous rounds.

Each round sorts the unplaced pieces and the gaps of open sequences by size, largest
first, over range partitions.  Every partition sweeps its range and gives each piece
the smallest gap that holds it.  Pieces left in one partition are matched by rank with
gaps left in the partitions of larger sizes, for which the driver needs a few numbers
from each partition.  Then the gaps are updated, and the next round follows.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitpay.llm.bpe import byte_characters
from visitpay.llm.tables import stored
from visitpay.llm.words import blocks

# Split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """Fast encoder with the vocabulary of a byte-level ``tokenizers`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = {char: b for b, char in byte_characters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def slow_encoder(path: str) -> Tokenizer:
    """The ``tokenizers`` library's own encoder, which takes any text."""
    return Tokenizer.from_file(path)


def token_ids(path: str, text: str, special: bool = True) -> np.ndarray:
    """Ids of a text; with ``special``, the special tokens' own strings become those tokens."""
    try:
        return byte_encoder(path).encode_to_numpy(text, allowed_special="all" if special else set(),
                                                  disallowed_special=())
    except ValueError:  # its regular expression gives up on about a million white-space characters
        coder = slow_encoder(path)
        coder.encode_special_tokens = not special
        return np.array(coder.encode(text, add_special_tokens=False).ids, np.uint32)


def tokenized_pieces(docs: DataFrame, path: str, max_length: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Tokenize every document and cut it into pieces of at most ``max_length`` tokens.

    A document's ids are followed by one separator, so a null or empty text is a piece
    of one token.  Only longer documents are cut; their first piece may be shorter.
    Returns ``id_col``, ``piece``, ``start``, ``length`` and the checksum ``ids_crc32``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                out = []
                for row, text in enumerate(block["text"].to_pylist()):
                    ids = np.append(token_ids(path, text), SEPARATOR).astype("<u4")
                    starts = [0, *range(len(ids) % max_length or max_length, len(ids), max_length)]
                    out += [(row, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
                row, piece, start, length, crc = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [block["id"].take(pa.array(row)), pa.array(piece, pa.int32()),
                     *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    names=["id", "piece", "start", "length", "ids_crc32"])

    return (rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_col))


def sweep(sizes: np.ndarray, gap: np.ndarray, keys: np.ndarray
          ) -> tuple[list[tuple[int, int]], list[tuple[int, int]], list[tuple[int, int]]]:
    """Best fit within one range of sizes, largest piece first.

    Returns the matches (piece, sequence) and the (size, key) of the pieces and gaps left.
    """
    free: dict[int, list[int]] = {}
    mask = 0  # bit s is set while a gap of size s is free
    for size, key in zip(sizes[gap].tolist(), keys[gap].tolist()):
        free.setdefault(size, []).append(key)
        mask |= 1 << size
    matches, left = [], []
    for size, key in zip(sizes[~gap].tolist(), keys[~gap].tolist()):
        above = mask >> size
        if not above:
            left.append((size, key))
            continue
        fit = size + (above & -above).bit_length() - 1
        sequence = free[fit].pop()
        if not free[fit]:
            mask ^= 1 << fit
        matches.append((key, sequence))
        if fit > size:
            free.setdefault(fit - size, []).append(sequence)
            mask |= 1 << (fit - size)
    return matches, left, sorted((s, k) for s, ks in free.items() for k in ks)


def across(parts: list) -> list[tuple[int, int, int, int, int, int]]:
    """Match pieces left in each partition with gaps left in partitions of larger sizes.

    ``parts`` has one row of counts for each partition, largest sizes first.  Returns
    (part, first piece, end piece, gap part, first gap, pieces for each gap), all by rank.
    """
    out, open_gaps = [], []
    for p in parts:
        first = 0
        while first < p["pieces"] and open_gaps:
            part, gaps, used, smallest = open_gaps.pop()
            each = max(1, smallest // p["largest"])
            end = min(p["pieces"], first + each * (gaps - used))
            out.append((p["part"], first, end, part, used, each))
            used += -(-(end - first) // each)
            first = end
            if used < gaps:
                open_gaps.append((part, gaps, used, smallest))
        if p["gaps"]:
            open_gaps.append((p["part"], p["gaps"], 0, p["smallest"]))
    return out


def _round(rows: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """One round over ``key``, ``size``, ``gap``: the matches, the rows left, the count matched."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        matches, pieces, gaps = sweep(table["size"].to_numpy(), table["gap"].to_numpy(),
                                      table["key"].to_numpy())
        part = TaskContext.get().partitionId()
        # Gaps filled below this range are too small for some pieces of the next one.
        spent = bisect_left(gaps, (table["size"][-1].as_py(), -1 << 63))
        for kind, found in (("match", matches), ("piece", pieces), ("spent", gaps[:spent]),
                            ("gap", gaps[spent:])):
            for i in range(0, len(found), 100_000):
                a, b = zip(*found[i:i + 100_000])
                key, other = (a, b) if kind == "match" else (b, a)
                yield pa.RecordBatch.from_pydict({
                    "kind": [kind] * len(a), "part": pa.array([part] * len(a), pa.int32()),
                    "rank": pa.array(range(i, i + len(a)), pa.int64()),
                    "key": pa.array(key, pa.int64()), "other": pa.array(other, pa.int64())})

    order = [F.col("size").desc(), F.col("gap").desc(), F.col("key")]
    swept = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(run, "kind string, part int, rank long, key long, other long"),
                   "packing-round")
    matches = swept.where("kind = 'match'").select("key", F.col("other").alias("sequence"))
    counts = (swept.groupBy("part").agg(
        F.count_if(F.col("kind") == "match").alias("matches"),
        F.count_if(F.col("kind") == "piece").alias("pieces"),
        F.max(F.when(F.col("kind") == "piece", F.col("other"))).alias("largest"),
        F.count_if(F.col("kind") == "gap").alias("gaps"),
        F.min(F.when(F.col("kind") == "gap", F.col("other"))).alias("smallest"))
        .orderBy("part").collect())  # one row for each partition
    left = swept.where("kind != 'match'").select(
        "key", F.col("other").alias("size"), (F.col("kind") != "piece").alias("gap"),
        "kind", "part", "rank")
    matched = sum(c["matches"] for c in counts)
    plan = across(counts)
    if plan:
        spans = rows.sparkSession.createDataFrame(
            plan, "part int, first long, end long, gap_part int, first_gap long, each long")
        here = (F.col("p.part") == F.col("s.part")) & (F.col("rank") >= F.col("first")) \
            & (F.col("rank") < F.col("end"))
        placed = (left.where("not gap").alias("p").join(F.broadcast(spans).alias("s"), here)
                  .select("key", "size", "gap_part",
                          (F.col("first_gap") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
                          .alias("gap_rank")))
        gaps = left.where("kind = 'gap'").select(F.col("part").alias("gap_part"), F.col("rank").alias("gap_rank"),
                                        F.col("key").alias("sequence"))
        placed = stored(placed.join(gaps, ["gap_part", "gap_rank"]).select("key", "size", "sequence"),
                        "packing-across")
        matches = matches.unionByName(placed.select("key", "sequence"))
        taken = placed.groupBy(F.col("sequence").alias("key")).agg(F.sum("size").alias("taken"))
        pieces = left.where("not gap").join(placed, "key", "left_anti")
        gaps = (left.where("gap").join(taken, "key", "left")
                .withColumn("size", F.col("size") - F.coalesce("taken", F.lit(0))).where("size > 0"))
        left = pieces.select("key", "size", "gap").unionByName(gaps.select("key", "size", "gap"))
        matched += sum(end - first for _, first, end, *_ in plan)
    return matches, left.select("key", "size", "gap"), matched


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Place pieces of 1 to ``max_length`` tokens (column ``length``) in as few sequences as it can.

    Equal lengths are placed in any order; repeated rows are separate pieces.  Adds
    ``sequence_id`` and ``offset``; a sequence's pieces follow each other without a gap.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    pieces = stored(pieces.select(F.monotonically_increasing_id().alias("_key"), "*"), "pieces")
    # No two pieces over half the length share a sequence, so each opens its own.
    alone = F.col("length") * 2 > max_length
    own = pieces.where(alone).select(F.col("_key").alias("key"), F.col("_key").alias("sequence"))
    rows = pieces.select(F.col("_key").alias("key"),
                         F.when(alone, max_length - F.col("length")).otherwise(F.col("length"))
                         .alias("size"), alone.alias("gap")).where("size > 0")
    found, opened, matched, before = [own], 0, 1, 0
    while True:
        left = {r["gap"]: (r["n"], r["size"]) for r in rows.groupBy("gap").agg(
            F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()}
        count, tokens = left.get(False, (0, 0))
        if not count:
            break
        # Open what the free room can't hold; once rounds place little, what the rest needs.
        room = left.get(True, (0, 0))[1] if matched * 10 > before else 0
        fresh = -(-max(0, tokens - room) // max_length)
        rows = rows.unionByName(spark.range(opened + 1, opened + 1 + fresh).select(
            (-F.col("id")).alias("key"), F.lit(max_length).cast("long").alias("size"),
            F.lit(True).alias("gap")))
        opened, before = opened + fresh, count
        matches, rows, matched = _round(rows)
        found.append(matches)
    places = reduce(DataFrame.unionByName, found).select(
        F.col("key").alias("_key"), F.col("sequence").alias("sequence_id"))
    ahead = (Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "_key")
             .rowsBetween(Window.unboundedPreceding, -1))
    return pieces.join(places, "_key").select(
        *names, "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
