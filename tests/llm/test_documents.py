"""Document operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitpay.llm import (bloom, bpe, classifier, exact_duplicates, licenses, near_duplicates, packing,
                          quality_rules, repeated_passages)
from visitpay.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id long, at string, part int"


def made_up_texts() -> dict[int, str | None]:
    """Random word texts with copies, near copies, shared passages and odd texts."""
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcdeéßñ", k=pick.randrange(1, 7))) for _ in range(400)]
    words = lambda n: pick.choices(vocabulary, k=n)
    passage, base = words(70), words(150)
    texts = [None, None, "", "", " \n\t ", "one", "One", "two words", "a b c d e", "A  b\nc d e",
             "\x1c odd\x85space x", "!? <|endoftext|> [INST]", "long " * 30_000, "x" * 60_000]
    texts += [" ".join(words(pick.randrange(1, 200))) for _ in range(40)]
    texts += [" ".join(words(20) + passage + words(pick.randrange(40))) for _ in range(12)]
    for edits in range(45):  # a family whose distant members are linked through others
        copy = list(base)
        for at in pick.sample(range(150), edits // 4):
            copy[at] = pick.choice(vocabulary)
        texts.append("\n".join(" ".join(copy[i:i + 15]) for i in range(0, 150, 15)))
    texts += pick.choices(texts[14:], k=25)
    pick.shuffle(texts)
    return {i * 3 + 1: text for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use inside.
    rows = [(i, text, -i, "extra", 5) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, texts, keep, pick):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    found = by_id(exact_duplicates.exact_duplicates(docs, keep=keep))
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(found[i])[1:] == (pick(ids), len(ids), i == pick(ids), sha256(text))


def test_exact_duplicates_over_partition_borders(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'hot', concat('t', id % 500)) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = by_id(exact_duplicates.exact_duplicates(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found[3000]["keep_id"] == 0 and found[3000]["group_size"] == 1667
    assert sum(r["kept"] for r in found.values()) == 501


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block, short", [(near_duplicates.BLOCK, near_duplicates.SHORT_SET), (8, 4096),
                                          (near_duplicates.BLOCK, 5), (60, 30)])
def test_near_duplicates(docs, texts, block, short, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHORT_SET", short)
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(near_duplicates.near_duplicates(docs, block=block))
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (group[i] == i)
               for i, r in found.items())


def test_large_families_meet_in_two_blocks_at_a_time(spark, monkeypatch):
    pick, rows = random.Random(5), []
    common = [f"c{i}" for i in range(150)]
    for family, size in (("a", 260), ("b", 240)):  # the families share about 60 % of their shingles
        for _ in range(size):
            words = common + [f"{family}{i}" for i in range(50)]
            words[pick.randrange(200)] = f"x{len(rows)}"
            rows.append((len(rows), " ".join(words)))
    sizes, links = [], near_duplicates._links

    def measured(members, docs, agreed=0):
        sizes.append(members.groupBy("bucket").count().agg({"count": "max"}).first()[0])
        return links(members, docs, agreed)

    monkeypatch.setattr(near_duplicates, "_links", measured)
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=40))
    assert {i: r["component_id"] for i, r in found.items()} == {i: 0 if i < 260 else 260 for i, _ in rows}
    assert len(sizes) == 2 and max(sizes) < 3 * 40


def test_long_documents_make_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHORT_SET", 50)
    rows = []
    for i in range(100):
        words = [f"w{k}" for k in range(190)]  # nearly four times the size of a short set
        words[i] = f"x{i}"
        rows.append((i, " ".join(words)))
    sizes, links = [], near_duplicates._links

    def measured(members, docs, agreed=0):
        sizes.append(members.groupBy("bucket").count().agg({"count": "max"}).first()[0])
        return links(members, docs, agreed)

    monkeypatch.setattr(near_duplicates, "_links", measured)
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=80))
    assert {r["component_id"] for r in found.values()} == {0}
    assert sizes[0] < 80 / 4 * 2.5


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500)]
    found = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(text or "") for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    found = by_id(repeated_passages.remove_repeats(docs))
    total = 0
    for i, own in words.items():
        gone = {k for at in range(len(own) - 49) if first[tuple(own[at:at + 50])] < i
                for k in range(at, at + 50)}
        total += len(gone)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert tuple(found[i])[1:] == (kept, len(own), len(gone))
    assert total > 1000


def test_quality_rules(docs, texts, spark):
    trusted = spark.createDataFrame([(i,) for i in list(texts)[::2]] + [(1,), (-5,), (None,)], "doc_id long")
    found = by_id(quality_rules.quality_rules(docs, trusted))
    for i, text in texts.items():
        words, row = WORD.findall(text or ""), found[i]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                    len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected, (i, (text or "")[:50])
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row["base_failed"] == failed
        assert row["kept"] == (not failed and row["score"] >= quality_rules.MIN_SCORE)


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_trusted_counts_are_exact_however_full_the_filter(docs, spark, monkeypatch, filter_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    ids = spark.createDataFrame([(i,) for i in range(1, 300, 6)] + [(1,), (-5,), (None,)], "id long")
    expected = quality_rules.bucket_counts(rows.join(ids, "id", "left_semi").select("text"))
    assert expected.sum() > 1000
    assert (quality_rules.counts_of_ids(rows, ids) == expected).all()


def test_classifier_separates_shouting_from_prose(spark):
    pick = random.Random(3)
    say = lambda: ["".join(pick.choices("abcdefg", k=5)) for _ in range(30)]
    rows = [(i, " ".join(say()) if i % 2 else "!! ".join(say()).upper(), i % 2) for i in range(1200)]
    rows += [(5000, None, None), (5001, "", 1)]
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = classifier.train(data, data.where("doc_id < 800 or doc_id >= 5000"))
    found = by_id(classifier.score(data, model))
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found.values())
    right = sum((found[i]["score"] > 0.5) == bool(q) for i, _, q in rows if 800 <= i < 5000)
    assert right >= 0.97 * 400


def test_licenses(spark):
    mit = next(t for i, t in licenses.KNOWN if i == "MIT")
    british = "Copyright (c) 2020 Made Up\n\n" + mit.upper().replace("LICENSE", "LICENCE").replace(",", "")
    data = spark.createDataFrame(
        [(1, british, "x"), (2, "Some words.\nReleased under the MIT  licence!\nMore.", "x"), (3, None, "x"),
         (4, "", "x"), (5, "This text is not released under the MIT License.", "x"),
         (6, f"Intro\n\n{mit}\n\nReleased under CC0 1.0.", "x")], "doc_id long, text string, digest string")
    found = {(r["doc_id"], r["license_id"]): (r["whole_text"], r["places"])
             for r in licenses.scan_licenses(data).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT"), (6, "MIT"), (6, "CC0-1.0")}
    assert found[1, "MIT"][0] and not found[2, "MIT"][0] and found[2, "MIT"][1] == 1


def test_full_licenses_and_file_headers(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    full = {n.removesuffix(".txt"): open(os.path.join(folder, n), encoding="utf-8").read()
            for n in os.listdir(folder)}
    header = ("This file is part of Made Up.\n\nMade Up is free software: you can redistribute it and/or modify\n"
              "it under the terms of the GNU General Public License as published by\nthe Free Software "
              "Foundation, either version 3 of the License, or\n(at your option) any later version.")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of "
           "the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.")
    bsd = (full["BSD-3-Clause"].replace("the University", "Made Up Inc.").replace("THE REGENTS", "THE AUTHORS")
           .replace("1. ", "* ").replace("2. ", "\n* ").replace("3. ", "\n* "))
    comment = lambda text: "\n".join(f"# {line}" for line in text.splitlines()) + "\nimport this\n"
    expected = [(text, {name}, True) for name, text in full.items()]
    expected += [(comment(text), {name}, False) for name, text in full.items()]
    expected += [(bsd, {"BSD-3-Clause"}, True), (comment(header), {"GPL-3.0-or-later"}, False),
                 (comment(mpl), {"MPL-2.0"}, False), (full["GPL-3.0-only"][:20_000], set(), False)]
    data = spark.createDataFrame([(i, e[0]) for i, e in enumerate(expected)], "doc_id long, text string")
    found = defaultdict(dict)
    for r in licenses.scan_licenses(data).collect():
        found[r["doc_id"]][r["license_id"]] = r["whole_text"]
    for i, (_, names, whole) in enumerate(expected):
        assert found[i] == dict.fromkeys(names, whole), i


def test_bpe_equals_the_tokenizers_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = by_id(bpe.decode(bpe.encode(docs, path), path))
    assert found == by_id(bpe.encode(docs, path, with_decoded=True))
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_bpe_encodes_very_long_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, coder, pick = Tokenizer.from_file(path), bpe.WordBpe(path), random.Random(5)
    letters = lambda alphabet, n: "".join(pick.choices(alphabet, k=n))
    texts = [letters("etaoinshrdlu", 1_000_000), "a" * 5_001, letters("ab", 4_000), letters("éßñæ語", 3_000),
             "!" * 2_001, "x" * bpe.LONG_WORD + " " + "x" * (bpe.LONG_WORD + 1)]
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    for n in range(1, 40):  # both ways agree on short words too
        word = letters("thein", n).encode()
        assert coder.merge_long(word) == next(coder.merge([word]))


def test_pieces_hold_the_tokenizers_library_ids(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, found = Tokenizer.from_file(path), defaultdict(list)
    for r in packing.tokenized_pieces(docs, path, max_length=100).collect():
        found[r["doc_id"]].append(tuple(r)[1:])
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.SEPARATOR]
        next_start = 0
        for n, (piece, start, length, crc) in enumerate(sorted(found[i])):
            assert (piece, start) == (n, next_start) and 1 <= length <= 100
            part = b"".join(x.to_bytes(4, "little") for x in ids[start:start + length])
            assert crc == zlib.crc32(part)
            next_start += length
        assert next_start == len(ids)


@pytest.mark.parametrize("coalesce", ["true", "false"])
@pytest.mark.parametrize("lengths", [[1] * 3000, [51] * 40, [100] * 9, None])
def test_packing_fills_sequences(spark, lengths, coalesce):
    pick = random.Random(5)
    lengths = lengths or [min(100, int(pick.expovariate(1 / 30)) + 1) for _ in range(2000)]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "size long, length long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = packing.pack_pieces(rows, max_length=100).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r["size"], r["length"]) for r in found) == list(enumerate(lengths))
    ends = Counter()
    for r in sorted(found, key=lambda r: r["offset"]):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 100
    least = max(-(-sum(lengths) // 100), sum(n > 50 for n in lengths))
    assert len(ends) <= 1.03 * least + 1


def test_empty_tables(nothing, spark):
    ids = spark.createDataFrame([], "doc_id long, quality int")
    tokenizers = os.environ["TOKENIZER_DIR"]
    word, byte = (os.path.join(tokenizers, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    for df in (exact_duplicates.exact_duplicates(nothing), near_duplicates.near_duplicates(nothing),
               repeated_passages.remove_repeats(nothing), quality_rules.quality_rules(nothing, ids),
               classifier.score(nothing, classifier.train(nothing, ids)), licenses.scan_licenses(nothing),
               bpe.decode(bpe.encode(nothing, word), word),
               packing.pack_pieces(packing.tokenized_pieces(nothing, byte, 100), 100)):
        assert df.collect() == []


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(None, text), (None, None), (1, text), (1, text), (2, text), (3, None)],
                                 "doc_id long, text string")
    for df in (exact_duplicates.exact_duplicates(rows), near_duplicates.near_duplicates(rows),
               repeated_passages.remove_repeats(rows)):
        assert df.count() == 6
    kept = exact_duplicates.exact_duplicates(rows).where("text_sha256 = sha2('', 256) and kept").collect()
    assert [r["doc_id"] for r in kept] == [3]
