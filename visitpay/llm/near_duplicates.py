"""Near-duplicate documents: MinHash with banding, verified on whole shingle sets.

Documents with equal shingle sets form a class, of which one member goes on.  Classes
that agree in a band of their signatures share a bucket.  Within a bucket, signatures
sort out the pairs that can't be similar enough, and the others are compared on their
whole sets unless they are connected already.  Buckets over ``BLOCK`` members are dealt
in blocks.  What the blocks have not connected is then compared where it agrees in a second
band as well, two blocks at a time, so that no task lists the pairs of more than two blocks.
Of pairs at the threshold, one in about 13,000 agrees in a single band only.

Similar sets are of similar size, so long documents have buckets of their own, by size;
the longer they are, the fewer make a block, and its sets fit in memory all the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitpay.llm.components import connected_components
from visitpay.llm.runs import label_runs
from visitpay.llm.tables import stored, whole_groups
from visitpay.llm.words import LOWER, blocks, buffers, find_words, window_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BLOCK = 2048
# Sets up to this size share their buckets; each further level holds sets of twice the size.
SHORT_SET = 4096
# Of 128 minima, a pair at the threshold shares 96 on average and fewer than 74 in about
# one case of 200,000.
LEAST_EQUAL = 74

_RANDOM = np.random.default_rng(7).integers(0, 1 << 32, (2, HASHES), dtype=np.uint64).astype(np.uint32)
_RANDOM[0] |= 1


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle."""
    data, at = buffers(texts)
    words = find_words(LOWER[data], at)
    hashes, first = window_hashes(words, SHINGLE_WORDS)
    cuts = np.searchsorted(first, words.bounds)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS)):
        a, b = words.bounds[i:i + 2]
        alone = words._replace(hashes=words.hashes[a:b], bounds=np.array([0, b - a]))
        sets[i] = window_hashes(alone, int(b - a))[0]
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of universal hashes over each non-empty set, 16 bits each, a band in 8 bytes."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), HASHES), np.uint16)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(values * _RANDOM[0, k] + _RANDOM[1, k], starts) & 0xFFFF
    return out.view(np.int64)


def sketch(rows: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the shingle set and ``bands`` of its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sets = shingle_sets(block["text"])
                full = [i for i, s in enumerate(sets) if len(s)]
                bands = [None] * len(sets)
                if full:
                    for i, row in zip(full, signatures([sets[i] for i in full])):
                        bands[i] = row
                yield pa.RecordBatch.from_arrays(
                    [block["id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                     pa.array(bands, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "bands"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, "
                                "digest binary, bands array<long>")


def likely_pairs(bands: np.ndarray, band: int, visitor: np.ndarray, group: np.ndarray,
                 agreed: int = 0) -> Iterator[np.ndarray]:
    """Pairs (row, row, equal minima) of a bucket's members that may be similar enough.

    All members share ``band`` and ``agreed`` bands before it.  A pair that shares more is
    only given where these are its first.  Visitors are compared with the other members
    alone; without visitors, all are compared.  Members of one
    ``group`` are connected already and give no pair.
    """
    minima = bands.view(np.uint16)
    home = np.flatnonzero(~visitor)
    for i in np.flatnonzero(visitor) if visitor.any() else range(len(bands) - 1):
        others = home if visitor.any() else np.arange(i + 1, len(bands))
        others = others[group[others] != group[i]]
        if band:
            before = np.count_nonzero(bands[others, :band] == bands[i, :band], axis=1)
            others = others[before == agreed]
        equal = np.count_nonzero(minima[others] == minima[i], axis=1)
        likely = equal >= LEAST_EQUAL
        if likely.any():
            yield np.stack([np.full(likely.sum(), i), others[likely], equal[likely]]).astype(np.int32)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets share enough of their union."""
    if 100 * min(len(a), len(b)) < SIMILAR_PERCENT * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= SIMILAR_PERCENT * (len(both) - shared)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, BANDS)


def _links(members: DataFrame, docs: DataFrame, agreed: int = 0) -> DataFrame:
    """Links that connect similar members of each bucket block (``id``, ``bucket``, ``band``,
    ``bands``, ``visitor``, ``group``)."""
    kind = docs.schema["id"].dataType.simpleString()

    def in_blocks(df: DataFrame) -> DataFrame:
        return df.repartition("bucket").sortWithinPartitions("bucket")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            bands, band = _matrix(table["bands"]), table["band"].to_numpy()
            visitor, group = table["visitor"].to_numpy(), table["group"].to_numpy()
            wanted = np.zeros(len(band), bool)
            for a, b in zip(bounds[:-1], bounds[1:]):
                for i, j, _ in likely_pairs(bands[a:b], band[a], visitor[a:b], group[a:b], agreed):
                    wanted[a + i] = wanted[a + j] = True
            yield from table.filter(pa.array(wanted)).to_batches(max_chunksize=10_000)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket", rows=1000):
            bands, band = _matrix(table["bands"]), table["band"].to_numpy()
            visitor, group, ids = table["visitor"].to_numpy(), table["group"].to_numpy(), table["id"]
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
            found = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                pairs = [*likely_pairs(bands[a:b], band[a], visitor[a:b], group[a:b], agreed)]
                if not pairs:
                    continue
                i, j, equal = np.concatenate(pairs, axis=1)
                root = np.unique(group[a:b], return_inverse=True)[1]
                for k in np.argsort(-equal, kind="stable"):  # the most similar first
                    if root[i[k]] != root[j[k]] and similar(sets[a + i[k]], sets[a + j[k]]):
                        found.append((a + i[k], a + j[k]))
                        root[root == root[j[k]]] = root[i[k]]
            if found:
                left, right = np.array(found).T
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(x)).combine_chunks() for x in (left, right)], names=["a", "b"])

    def add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [block["id"], pa.array([s.tobytes() for s in shingle_sets(block["text"])],
                                           pa.binary())], names=["id", "shingles"])

    layout = f"id {kind}, bucket long, band int, bands array<long>, visitor boolean, group long"
    chosen = stored(in_blocks(members.select("id", "bucket", "band", "bands", "visitor",
                                             F.xxhash64("group").alias("group")))
                    .mapInArrow(choose, layout), "similar-members")
    sets = (docs.join(chosen.select("id").distinct(), "id", "left_semi")
            .mapInArrow(add_sets, f"id {kind}, shingles binary"))
    return in_blocks(chosen.join(sets, "id")).mapInArrow(verify, f"a {kind}, b {kind}")


def _level(size: Column) -> Column:
    """Buckets of level 0 hold sets of ``SHORT_SET`` shingles at most, of level n 2^n times that."""
    return F.greatest(F.ceil(F.log2(size / SHORT_SET)), F.lit(0)).cast("int")


def _across_blocks(split: DataFrame, signatures_of: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of large buckets, dealt so that those of different groups meet.

    Most members of a large bucket are in one group by now.  They are divided by every later
    band.  Where different groups still agree, the members outside the largest group, in
    blocks of their own, visit every block.
    """
    grouped = split.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    mixed = (grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low != high"))
    divided = (grouped.join(mixed, "bucket", "left_semi").join(signatures_of, "id")
               .select("id", "room", "group", "bucket", F.col("band").alias("first"),
                       F.posexplode("bands").alias("band", "value")).where("band > first")
               .withColumn("bucket", F.xxhash64("bucket", "band", "value")).drop("first", "value"))
    largest = (divided.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"), F.min("room").alias("least"))
               .groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"),
                                      F.ceil((F.sum("n") - F.max("n")) / F.min("least")).alias("visits"),
                                      F.ceil(F.sum("n") / F.min("least")).alias("parts"))
               .where("visits > 0"))
    dealt = stored(divided.join(largest, "bucket"), "divided-members")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    home = (dealt.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
            .withColumn("visit", every("visits")).withColumn("visitor", F.lit(False)))
    visitors = (dealt.where(F.col("group") != F.col("main")).withColumn("part", every("parts"))
                .withColumn("visit", F.pmod(F.xxhash64("id"), "visits")).withColumn("visitor", F.lit(True)))
    met = home.unionByName(visitors).withColumn("bucket", F.xxhash64("bucket", "part", "visit"))
    return met.join(signatures_of, "id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block: int = BLOCK) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 75 % of their shingles.

    A–Z count as lower case.  A document with fewer than five words has one shingle; one
    without words has none and stays alone.  Ids must be unique and not null for a row to
    be linked: rows with a null id stay alone, and rows that share an id share a group.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept``, true for that document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(rows), "sketches")
    usable = sketches.where("n_shingles > 0 and id is not null")
    classes = stored(usable.groupBy("digest").agg(F.min("id").alias("class"),
                                                  F.min_by("bands", "id").alias("bands"),
                                                  F.min("n_shingles").alias("size")), "classes")
    # A set meets larger ones at their level: they have at most a third more shingles.
    levels = F.array_distinct(F.array(_level(F.col("size")), _level(F.col("size") * 1.34)))
    banded = (classes.select(F.col("class").alias("id"), "bands", F.explode(levels).alias("level"))
              .select("id", "level", F.posexplode("bands").alias("band", "value")))
    banded = banded.select("id", "band", "level", F.xxhash64("band", "value", "level").alias("bucket"))
    shared = label_runs(banded, [F.col("bucket"), F.col("id")], compare=["bucket"], key=["bucket"],
                        ident="id", carry=["id", "band", "level", "bucket"], name="buckets",
                        drop=lambda first, size: size < 2).where("run_rows > 1")
    room = F.greatest(F.floor(block / F.pow(F.lit(2), "level")), F.lit(1))
    members = stored(shared.withColumn("room", room).withColumn("parts", F.ceil(F.col("run_rows") / F.col("room"))).withColumn(
        "part", F.pmod(F.xxhash64("id"), "parts")), "bucket-members")
    signatures_of = classes.select(F.col("class").alias("id"), "bands")
    signed = members.join(signatures_of, "id")
    in_block = F.when(F.col("parts") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", "part"))
    alone = signed.withColumn("visitor", F.lit(False)).withColumn("group", F.col("id"))
    links = stored(_links(alone.withColumn("bucket", in_block), rows), "links")
    groups = connected_components(links)
    split = members.where("parts > 1")
    if split.limit(1).count():
        more = _links(_across_blocks(split, signatures_of, groups), rows, agreed=1)
        groups = connected_components(links.unionByName(more))
    joined = (sketches.join(classes.select("digest", "class"), "digest", "left")
              .join(groups.select(F.col("id").alias("class"), "component"), "class", "left"))
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(),
                       F.coalesce("component", "class")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"))
