"""Find passages of benchmark items in documents by a prefix-filtered set join.

An item is cut into windows of consecutive words, and a window into shingles.  A document
that holds a window holds all of its shingles, so it is enough to look for one: the
shingle that is rarest in the corpus.  Where a document has it, the shingle's place in
the window says where the window would have to begin; windows that would reach over an
end of the document are left out, and the words of the others are compared one by one.

Bloom filters of a fixed size spare the join most shingles that no item has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitpay.llm.bloom import BloomFilter, build_filter
from visitpay.llm.tables import stored
from visitpay.llm.words import LOWER, Words, blocks, buffers, find_words, window_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Hits of one document that are passed on in one row.
HITS_PER_ROW = 10_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _words(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Lower-cased bytes of the texts and their words."""
    data, at = buffers(texts)
    data = LOWER[data]
    return data, find_words(data, at, _SEPARATORS)


def _spell(data: np.ndarray, words: Words, first: int, end: int) -> list[str]:
    return [data[a:b].tobytes().decode() for a, b in zip(words.starts[first:end], words.ends[first:end])]


def item_windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Shingles of every window of the items (``item``, ``text``).

    A shorter item is one window, and a window with fewer words than a shingle is one
    shingle.  Returns ``item``, ``words``, ``size`` (words of a shingle), ``hash`` and
    ``offset``, the shingle's first word within the window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", limit=1 << 16):
                data, words = _words(block["text"])
                hashes = {k: dict(zip(*reversed(window_hashes(words, k)))) for k in range(1, shingle + 1)}
                out = []
                for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    for first in range(a, max(a + (b > a), b - window + 1)):
                        end = min(first + window, b)
                        size = min(shingle, end - first)
                        out += [(row, _spell(data, words, first, end), size,
                                 hashes[size][i].view(np.int64), i - first)
                                for i in range(first, end - size + 1)]
                if out:
                    row, spelled, size, found, offset = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [block["item"].take(pa.array(row)), pa.array(spelled), pa.array(size, pa.int32()),
                         pa.array(found, pa.int64()), pa.array(offset, pa.int32())],
                        names=["item", "words", "size", "hash", "offset"])

    return items.mapInArrow(run, f"item {items.schema['item'].dataType.simpleString()}, "
                                 "words array<string>, size int, hash long, offset int")


def _filter(shingles: DataFrame) -> tuple[BloomFilter, list[int]]:
    """Filter over the distinct shingles, sharded by their size, and the sizes that occur."""
    keys = shingles.select(F.col("size").alias("shard"), "hash").distinct()
    counts = {r["shard"]: r["n"] for r in keys.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return build_filter(keys, counts), sorted(counts)


def corpus_counts(rows: DataFrame, shingles: DataFrame) -> DataFrame:
    """How often the items' shingles occur in all documents: ``size``, ``hash``, ``n``."""
    known, sizes = _filter(shingles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                _, words = _words(block["text"])
                for size in sizes:
                    hashes, _ = window_hashes(words, size)
                    found, n = np.unique(hashes[known.may_hold(hashes, size)], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"size": pa.array(np.full(len(n), size, np.int32)),
                                                      "hash": found.view(np.int64), "n": n})

    return (rows.select("text").mapInArrow(run, "size int, hash long, n long")
            .groupBy("size", "hash").agg(F.sum("n").alias("n")))


def scan(rows: DataFrame, prefixes: DataFrame, window: int) -> DataFrame:
    """Every document's number of words and the places where it may have a prefix shingle.

    Returns ``key``, ``id``, ``n_words`` and ``hits``.  A document with many hits has more
    rows, on which ``n_words`` is null.  A hit has the words around the shingle that a
    window could cover; ``first`` is the place of the first of them in the document.
    """
    known, sizes = _filter(prefixes)
    hit = pa.struct([("size", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()),
                     ("first", pa.int32()), ("words", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                data, words = _words(block["text"])
                hits: list[list[dict]] = [[] for _ in range(block.num_rows)]
                for size in sizes:
                    hashes, first = window_hashes(words, size)
                    found = np.flatnonzero(known.may_hold(hashes, size))
                    text = np.searchsorted(words.bounds, first[found], "right") - 1
                    for i, row in zip(found.tolist(), text.tolist()):
                        start, end = int(words.bounds[row]), int(words.bounds[row + 1])
                        at = int(first[i])
                        a, b = max(start, at + size - window), min(end, at + window)
                        hits[row].append({"size": size, "hash": hashes[i].view(np.int64), "at": at - start,
                                          "first": a - start, "words": _spell(data, words, a, b)})
                out = [(row, int(n) if i == 0 else None, found[i:i + HITS_PER_ROW])
                       for row, (n, found) in enumerate(zip(words.counts, hits))
                       for i in range(0, max(1, len(found)), HITS_PER_ROW)]
                row, counts, parts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [block["key"].take(pa.array(row)), block["id"].take(pa.array(row)),
                     pa.array(counts, pa.int64()), pa.array(parts, pa.list_(hit))],
                    names=["key", "id", "n_words", "hits"])

    return rows.mapInArrow(
        run, f"key long, id {rows.schema['id'].dataType.simpleString()}, n_words long, "
             "hits array<struct<size: int, hash: long, at: int, first: int, words: array<string>>>")


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", window: int = WINDOW_WORDS,
                       shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item (``item_col``, ``text``), or a
    whole shorter item.  A-Z count as lower case.  Null and empty texts have no words, an
    item without words occurs nowhere, and an item whose id is null marks words but is not
    listed.  Every row of ``docs`` is judged on its own, repeated and null ids included;
    repeated items count once.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words within a passage) and ``items``, the
    sorted ids, as text, of the items that occur.
    """
    shingle = min(shingle, window)
    windows = stored(item_windows(items.select(F.col(item_col).alias("item"), "text"), window, shingle),
                     "benchmark-windows")
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "offset", "size")
    rarest = stored(windows.select("words", "size", "hash", "offset").distinct()
                    .join(corpus_counts(rows, windows), ["size", "hash"], "left")
                    .groupBy("words").agg(F.min(rarity).alias("r")).select("words", "r.*"), "rarest-shingles")
    scanned = stored(scan(rows, rarest, window), "scanned-documents")
    counted = scanned.where("n_words is not null").select("key", "id", "n_words")

    hits = scanned.select("key", F.explode("hits").alias("h")).select("key", "h.*")
    begin = F.col("h.at") - F.col("w.offset") - F.col("h.first")
    found = stored(
        hits.alias("h").join(rarest.alias("w"), ["size", "hash"])
        .where((begin >= 0) & (begin + F.size("w.words") <= F.size("h.words")))
        .where(F.slice("h.words", begin + 1, F.size("w.words")) == F.col("w.words"))
        .select("key", (F.col("h.at") - F.col("w.offset")).alias("start"), F.col("w.words").alias("words")),
        "benchmark-passages")
    end = F.col("start") + F.size("words")
    before = Window.partitionBy("key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = (found.select("key", F.greatest(fresh, F.lit(0)).alias("n"))
               .groupBy("key").agg(F.sum("n").alias("n_hit")))
    named = (found.select("key", "words").distinct()
             .join(windows.select("words", F.col("item").cast("string").alias("item")).distinct(), "words")
             .groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (counted.join(covered, "key", "left").join(named, "key", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
