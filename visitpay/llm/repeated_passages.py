"""Remove passages that earlier documents hold already, by matching hashed windows.

A window of words is named by the hashes of its first and its second half.  Sorted by
these, equal windows stand next to each other, and all but those of the first document
are passages that repeat.

Most windows repeat nothing.  So that they need not be sorted, a first pass marks each
window with the smallest hash of its half-windows, which equal windows share, and only
windows whose mark occurs in several documents go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitpay.llm.runs import label_runs
from visitpay.llm.words import blocks, buffers, find_words, window_hashes

WINDOW_WORDS = 50


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def half_windows(texts: pa.Array, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with a whole window: its row, the hashes of its half-windows by first
    word, and the mark of each window."""
    half = window // 2
    words = find_words(*buffers(texts))
    hashes, first = window_hashes(words, half)
    cuts = np.searchsorted(first, words.bounds)
    for row in np.flatnonzero(words.counts >= window):
        own = hashes[cuts[row]:cuts[row + 1]]
        yield row, own, _sliding_min(own, window - half + 1)


def _marks(rows: DataFrame, window: int) -> DataFrame:
    """``id`` and every distinct mark of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found = [(row, np.unique(marks)) for row, _, marks in half_windows(block["text"], window)]
                if found:
                    at = np.repeat([r for r, _ in found], [len(m) for _, m in found])
                    yield pa.RecordBatch.from_arrays(
                        [block["id"].take(pa.array(at)),
                         pa.array(np.concatenate([m for _, m in found]).view(np.int64))],
                        names=["id", "mark"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, mark long")


def _suffixes(marked: DataFrame, window: int) -> DataFrame:
    """Suffixes whose window has one of the document's shared ``marks``."""
    half = window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                shared = block["marks"]
                for row, halves, marks in half_windows(block["text"], window):
                    wanted = shared[row].values.to_numpy().view(np.uint64)
                    at = np.flatnonzero(np.isin(marks, wanted))
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [block["id"].take(pa.array(np.full(len(at), row))),
                             pa.array(at, pa.int32()), pa.array(halves[at].view(np.int64)),
                             pa.array(halves[at + window - half].view(np.int64))],
                            names=["id", "at", "head", "tail"])

    return marked.mapInArrow(run, f"id {marked.schema['id'].dataType.simpleString()}, at int, "
                                  "head long, tail long")


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW_WORDS) -> DataFrame:
    """First words (``at``) of the windows that also start in a document of smaller ``id``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    marks = label_runs(_marks(rows, window), [F.col("mark"), F.col("id")], compare=["mark"],
                       key=["mark"], ident="id", carry=["id", "mark"], name="window-marks",
                       drop=lambda first, size: size < 2).where("run_rows > 1")
    marked = rows.join(marks.groupBy(F.col("id").alias("marked"))
                       .agg(F.collect_list("mark").alias("marks")), F.col("id") == F.col("marked"))
    order = [F.col(c) for c in ("head", "tail", "id", "at")]
    nodes = label_runs(_suffixes(marked.select("id", "text", "marks"), window), order,
                       compare=["head", "tail"], key=["head", "tail"], ident="id", carry=["id", "at"],
                       name="suffixes", drop=lambda first, size: first)
    return nodes.where("id != first_id").select("id", "at")


def cut_words(text: bytes, at: np.ndarray | None, window: int, in_place: bool
              ) -> tuple[bytes, int, int]:
    """The text without the windows that begin at words ``at``, its words and the words removed."""
    words = text.split()  # for bytes, at the white space that separates words here
    if at is None:
        return text if in_place else b" ".join(words), len(words), 0
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.unique(at)
    at = at[at + window <= len(words)]
    edges[at] += 1
    edges[at + window] -= 1
    covered = np.cumsum(edges[:-1]) > 0
    kept = b" ".join([words[i] for i in np.flatnonzero(~covered)])
    return kept, len(words), int(covered.sum())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS, in_place: bool = False) -> DataFrame:
    """Take out every word within a window that a document of smaller id holds as well.

    Windows are judged on the input, so a passage stays in its first document alone.  A
    repeat within one document stays.  Null and empty texts, and texts shorter than a
    window, lose nothing; rows with a null id are left as they are; rows that share an id
    lose the same words.

    Returns ``id_col``, ``text`` (the words kept, joined by single spaces), ``n_words`` and
    ``n_removed``.  With ``in_place``, it returns all columns of ``docs`` and ``n_removed``
    instead, and a text that loses nothing stays as it is.
    """
    repeats = (repeated_windows(docs, id_col, text_col, window).groupBy(F.col("id").alias("_found"))
               .agg(F.collect_list("at").alias("_at")))
    rows = docs if in_place else docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text"))
    text_col = text_col if in_place else "text"
    joined = rows.join(repeats, F.col(id_col) == F.col("_found"), "left").drop("_found")
    names = rows.columns
    added = ["n_removed"] if in_place else ["n_words", "n_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                done = [cut_words(text.as_buffer().to_pybytes() if text.is_valid else b"",
                                  at.values.to_numpy() if at.is_valid else None, window, in_place)
                        for text, at in zip(block[text_col], block["_at"])]
                texts, counts, removed = zip(*done)
                if in_place:
                    texts = [t if given.is_valid else None for t, given in zip(texts, block[text_col])]
                counted = {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                columns = {c: block[c] for c in names}
                columns[text_col] = pa.array(texts, pa.binary()).cast(block[text_col].type)
                yield pa.RecordBatch.from_pydict(columns | {c: counted[c] for c in added})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return joined.mapInArrow(cut, ", ".join([schema, *(f"{c} long" for c in added)]))
