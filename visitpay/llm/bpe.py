"""Byte-pair encoding and decoding with a word-end vocabulary, in batched numpy rounds.

The symbols of many distinct words lie in one flat array.  Each round finds the ranks of
all neighbouring pairs by binary search over the sorted pair keys and merges every
word's lowest-ranked pair.  Distinct words are encoded once and remembered.

A word needs about as many rounds as it has different merges, so very long words leave
the rounds and take their pairs from a priority queue instead.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitpay.llm.words import blocks

# Distinct runs of text that a Python worker remembers, about 120 bytes each.
REMEMBERED = 700_000
# Words of more bytes than this are merged one pair at a time.
LONG_WORD = 2_000
_CHUNK = re.compile(r"[^ \t-\r]+")
_ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordBpe:
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.special_ids = {t: np.int32(i).tobytes() for t, i in self.special.items()}
        self.word_ids = dict(self.special_ids)
        chars = byte_characters()
        self.plain = {ord(c): b for b, c in chars.items()}
        self.inner = np.array([vocab[chars[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[chars[b] + end] for b in range(256)], np.int64)
        self.size = len(vocab) + len(self.special)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in spec["model"]["merges"]])
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in spec["model"]["merges"]], np.int64)
        self.tokens = [""] * self.size
        for token, i in (vocab | self.special).items():
            self.tokens[i] = token
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> Iterator[bytes]:
        """Token ids of each word, as the bytes of 32-bit numbers."""
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        none = len(self.merged)
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), none - 1)
            rank = np.append(np.where((self.keys[at] == key) & (word[:-1] == word[1:]),
                                      self.rank[at], none), none)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            over = np.repeat(lowest == none, lengths)
            if over.any():
                done_symbols.append(symbols[over])
                done_words.append(word[over])
            chosen = np.flatnonzero((rank == np.repeat(lowest, lengths)) & ~over)
            if len(chosen):
                # Of overlapping pairs (aaa), every second one is merged, from the left.
                first = np.append(True, np.diff(chosen) > 1)
                since = np.arange(len(chosen)) - np.flatnonzero(first)[np.cumsum(first) - 1]
                chosen = chosen[since % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            left = ~over
            left[chosen + 1] = False
            symbols, word = symbols[left], word[left]
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        ids = symbols[order].astype(np.int32).tobytes()
        ends = (np.cumsum(np.bincount(word)) * 4).tolist()
        return (ids[a:b] for a, b in zip([0, *ends], ends))

    @cached_property
    def pair_ranks(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.rank.tolist()))

    def merge_long(self, word: bytes) -> bytes:
        """Token ids of one word, as :meth:`merge` gives them, in time n log n."""
        data = np.frombuffer(word, np.uint8)
        start = np.append(self.inner[data[:-1]], self.final[data[-1]])
        n, none = len(start), len(self.merged)
        key = start[:-1] * self.size + start[1:]
        at = np.minimum(np.searchsorted(self.keys, key), none - 1)
        # The rank of the pair that begins at each symbol; ``none`` where it can't be merged.
        first = np.append(np.where(self.keys[at] == key, self.rank[at], none), none)
        known = np.flatnonzero(first < none)
        queue = np.sort(first[known] * n + known).tolist()  # a sorted list is a heap
        symbols, rank, merged = start.tolist(), first.tolist(), self.merged.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            lowest, i = divmod(heappop(queue), n)
            if rank[i] != lowest:
                continue  # one of its symbols was merged since
            gone = after[i]
            symbols[i], after[i] = merged[lowest], after[gone]
            symbols[gone], rank[gone], rank[i] = -1, none, none
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    rank[a] = self.pair_ranks.get(symbols[a] * self.size + symbols[b], none)
                    if rank[a] < none:
                        heappush(queue, rank[a] * n + a)
        ids = np.array(symbols, np.int32)
        return ids[ids >= 0].tobytes()

    def split(self, chunk: str) -> list[str]:
        """Normalised words of a run of text without white space."""
        if chunk.isascii():
            return _ASCII_WORD.findall(chunk.lower())
        text = self.normalizer.normalize_str(chunk)
        if max(text) < "\u0250":
            return self.words.findall(text)
        # Kinds of rarer characters differ between Unicode versions: ask the library.
        return [word.translate(self.plain).encode("latin-1").decode()
                for word, _ in self.splitter.pre_tokenize_str(text)]

    def learn(self, chunks: set[str]) -> None:
        """Encode and remember chunks that were not seen before."""
        parts = {c: self.split(c) for c in chunks if "<|" not in c}
        for chunk in chunks - parts.keys():  # may hold special tokens
            parts[chunk] = [word for part in self.special_at.split(chunk) if part
                            for word in ([part] if part in self.special else self.split(part))]
        if len(self.word_ids) > REMEMBERED // 4:
            self.word_ids = dict(self.special_ids)
        coded = {w: w.encode() for w in set().union(*parts.values()) - self.word_ids.keys()}
        self.word_ids.update((w, self.merge_long(b)) for w, b in coded.items() if len(b) > LONG_WORD)
        words = [w for w, b in coded.items() if len(b) <= LONG_WORD]
        if words:
            self.word_ids.update(zip(words, self.merge([coded[w] for w in words])))
        ids = self.word_ids.__getitem__
        self.known.update((chunk, ids(found[0]) if len(found) == 1 else b"".join(map(ids, found)))
                          for chunk, found in parts.items())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = [_CHUNK.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*chunks) - self.known.keys()
        if new:
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)), np.int32) for c in chunks]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """One encoder for each Python worker and file."""
    return WordBpe(path)


def encode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
           with_decoded: bool = False) -> DataFrame:
    """``id_col`` and token ``ids`` of every row; null and empty texts have no tokens.

    Equals the ``tokenizers`` library's encoding without added special tokens; the special
    tokens' own strings in a text become those tokens.  ``with_decoded`` adds the text
    decoded from the ids in the same pass, as :func:`decode` does.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(path)
        for batch in batches:
            for block in blocks(batch, "text"):
                ids = coder.encode(block["text"].to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                out = pa.RecordBatch.from_arrays(
                    [block["id"], pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                    names=["id", "ids"])
                if with_decoded:
                    texts = [coder.decode(x.tolist()) for x in ids]
                    out = out.append_column("decoded", pa.array(texts, pa.string()))
                yield out

    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>"
    return (rows.mapInArrow(run, schema + ", decoded string" * with_decoded)
            .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``, to every row."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(path)
        for batch in batches:
            texts = [coder.decode(ids.tolist()) for ids in _lists(batch["ids"])]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, schema + ", decoded string")


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))
