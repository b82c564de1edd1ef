"""Group spelling variants: words of a corpus that are one edit apart.

Every word's possible neighbours are generated and looked up in Bloom filters of the
vocabulary, one for each word length.  Only those that the filters let through are joined
with the vocabulary, which removes false answers.  A variant then points to its most
frequent neighbour, and following these pointers leads to the root of its group.

Letters are those of Latin-1, so a word has one byte for each letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitpay.llm import bloom
from visitpay.llm.tables import stored
from visitpay.llm.words import blocks, mix

LETTERS = "a-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT, MIN_RATIO = 6, 5, 5
# One run of letters in so many loses a letter, as typing errors do.
DROP_ONE_IN = 199
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
# Words of this length or more share a filter.
LONGEST_SHARD = 64
# Letters of words whose edits are generated at a time.
LETTERS_AT_ONCE = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUE = np.random.default_rng(1301).integers(0, 1 << 63, 256, dtype=np.uint64)


def word_counts(docs: DataFrame, id_col: str, text_col: str, min_letters: int, drop_one_in: int) -> DataFrame:
    """``word`` and its occurrences ``n`` in all documents, dropped letters taken into account."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()),
                                                pa.array(found.values(), pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for block in blocks(batch, "text"):
                for ident, text in zip(block["id"].to_pylist(), block["text"].to_pylist()):
                    own = Counter(runs.findall(text.encode().lower().decode())) if text else {}
                    seed = crc32(f"{ident}:".encode())
                    for word in [w for w in own if not crc32(w.encode(), seed) % drop_one_in]:
                        at = crc32(word.encode(), seed) % len(word)
                        shorter, n = word[:at] + word[at + 1:], own.pop(word)
                        if len(shorter) >= min_letters:
                            found[shorter] += n
                    found.update(own)
                if len(found) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words in one array, and where each word starts."""
    return (np.frombuffer("".join(words).encode("latin-1"), np.uint8),
            np.cumsum([0, *map(len, words)]))


class _Hashes:
    """Polynomial hashes of words and of their edits, from running sums over all letters."""

    def __init__(self, letters: np.ndarray, at: np.ndarray):
        self.place = np.arange(len(letters)) - np.repeat(at[:-1], np.diff(at))
        self.power = np.full(int(np.diff(at).max(initial=0)) + 1, _BASE, np.uint64)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_VALUE[letters] * self.power[self.place], out=sums[1:])
        word = np.repeat(np.arange(len(at) - 1), np.diff(at))
        self.whole = sums[at[1:]] - sums[at[:-1]]
        self.before = sums[:-1] - sums[at[:-1]][word]  # of the letters before each one
        self.after = sums[at[1:]][word] - sums[1:]


def vocabulary_hashes(vocabulary: DataFrame) -> DataFrame:
    """Add ``hash`` and ``shard``, the filter that a word of its length belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, at = _flat(batch["word"].to_pylist())
            yield (batch.append_column("hash", pa.array(mix(_Hashes(letters, at).whole).view(np.int64)))
                   .append_column("shard", pa.array(np.minimum(np.diff(at), LONGEST_SHARD), pa.int32())))

    return vocabulary.mapInArrow(run, "word string, n long, hash long, shard int")


def likely_edits(vocabulary: DataFrame, known: bloom.BloomFilter, alphabet: np.ndarray) -> DataFrame:
    """Edits that may be words: ``word``, its count ``n`` and the ``edit``.

    A pair that differs by a letter more is generated from its longer word, and a pair that
    differs in a letter from the word with the smaller one, so each pair comes up once.
    """
    values = _VALUE[alphabet]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            letters, at = _flat(words)
            sums, size = _Hashes(letters, at), np.diff(at)
            word = np.repeat(np.arange(len(words)), size)
            # Of equal letters in a row, taking out any gives the same edit: take the last.
            last = np.append(letters[1:] != letters[:-1], True)[:len(letters)]
            last[at[1:] - 1] = True
            for start in range(0, len(letters), LETTERS_AT_ONCE):
                part = slice(start, start + LETTERS_AT_ONCE)
                shard = np.minimum(size[word[part]], LONGEST_SHARD)
                shorter = np.minimum(size[word[part]] - 1, LONGEST_SHARD)
                removed = sums.before[part] + sums.after[part] * _BASE_INVERSE
                cut = start + np.flatnonzero(last[part] & _may_hold(known, mix(removed), shorter))
                rest = sums.before[part] + sums.after[part]
                changed = rest[:, None] + values[None, :] * sums.power[sums.place[part]][:, None]
                larger = letters[part][:, None] < alphabet[None, :]
                row, letter = np.nonzero(larger)
                held = _may_hold(known, mix(changed[row, letter]), shard[row])
                row, letter = start + row[held], alphabet[letter[held]]
                found = [(i, words[i][:p] + words[i][p + 1:])
                         for i, p in zip(word[cut].tolist(), sums.place[cut].tolist())]
                found += [(i, words[i][:p] + chr(c) + words[i][p + 1:]) for i, p, c in
                          zip(word[row].tolist(), sums.place[row].tolist(), letter.tolist())]
                if found:
                    source, edit = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch[c].take(pa.array(source)) for c in ("word", "n")), pa.array(edit)],
                        names=["word", "n", "edit"])

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n long, edit string")


def _may_hold(known: bloom.BloomFilter, hashes: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Like the filter's own test, for shards beyond its last one as well."""
    inside = shard < len(known.sizes)
    return inside & known.may_hold(hashes, np.where(inside, shard, 0))


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``n``, ``near``, ``near_n``.

    Filters of some lengths at a time are broadcast, as many as their size bound allows.
    """
    hashed = stored(vocabulary_hashes(vocabulary), "vocabulary-hashes")
    counts = {r["shard"]: r["n"] for r in hashed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    letters = (hashed.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
               .distinct().collect())  # at most the letters of Latin-1
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters), np.uint8)
    groups: list[dict[int, int]] = [{}]
    for shard, n in sorted(counts.items()):
        if sum(map(bloom.words_needed, [*groups[-1].values(), n])) > bloom.MAX_WORDS and groups[-1]:
            groups.append({})
        groups[-1][shard] = n
    found = None
    for group in groups:
        edits = likely_edits(hashed, bloom.build_filter(hashed, group), alphabet)
        found = edits if found is None else found.unionByName(edits)
    pairs = stored(found.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit"),
                   "near-words")
    return pairs.select("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")).unionByName(
        pairs.select(F.col("edit").alias("word"), F.col("edit_n").alias("n"), F.col("word").alias("near"),
                     F.col("n").alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a ``form``, by doubling pointers.

    A form is more frequent than its word, so there are no circles.
    """
    points = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = points.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not points.join(further, "root", "left_semi").limit(1).count():
            return points
        points = stored(points.join(further, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO, drop_one_in: int = DROP_ONE_IN) -> DataFrame:
    """Words of the corpus, each with the more frequent word that it is a variant of.

    Words are whole runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased, of
    at least ``min_letters`` letters and ``min_count`` occurrences.  To have typing errors
    to find, a run loses a letter if ``drop_one_in`` divides the CRC-32 of its document's
    id, a colon and the run; the CRC also names the letter.  A null id counts as the text
    ``None``.  Null and empty texts have no words; repeated rows count again.

    Returns ``word``, ``form`` (of the words one letter inserted, deleted or replaced away,
    the most frequent, then the first; null unless it is ``min_ratio`` times as frequent),
    ``root`` (where forms lead to), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    vocabulary = stored(word_counts(docs, id_col, text_col, min_letters, drop_one_in)
                        .where(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = (neighbours(vocabulary).groupBy("word", "n")
            .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    is_form = -F.col("best.less") >= min_ratio * F.col("n")
    judged = stored(near.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    return (vocabulary.join(judged, "word", "left")
            .join(roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
