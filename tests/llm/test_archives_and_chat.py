"""WARC archives and chat examples: round trips of small rows made up here."""

from __future__ import annotations

import glob
import gzip
import io

from visitpay.llm import chat, warc


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.example/ä b", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u\r\nv", "é" * 300_000),
             (4, "http://c.example", None), (5, "http://d.example", ""), (9, "http://e.example", "<p>same</p>")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    for least, refers in ((0, {1: "9", 2: "9", 4: "5"}), (1, {1: "9", 2: "9"}), (100, {})):
        files = warc.write_archives(rows, min_revisit_bytes=least, out_dir=f"{scratch}/{least} ü%")
        found = {int(r["record_id"]): r for r in warc.read_archives(files).collect()}
        assert len(found) == len(pages)
        for ident, _, html in pages:
            data, row = (html or "").encode(), found[ident]
            assert row["error"] is None and row["refers_to"] == refers.get(ident)
            assert (row["record_type"] == "revisit") == (ident in refers)
            assert (row["payload_bytes"], row["payload_digest"]) == (len(data), warc.sha1_base32(data))


def test_archive_files_are_plain_gzip_members(spark, scratch):
    rows = spark.createDataFrame([(1, "http://a.example", "text")], "page_id long, url string, html string")
    warc.write_archives(rows, out_dir=scratch)
    [path] = glob.glob(f"{scratch}/*.warc.gz")
    with gzip.open(path) as file:
        assert file.read().endswith(b"\r\n\r\ntext\r\n\r\n")


def test_damage_is_reported():
    # Deliberately corrupted archives, made up for this test.
    good = b"".join(warc.record(str(i), "http://a.example", b"payload %d" % i, None, "2020-01-01T00:00:00Z")
                    for i in range(3))
    read = lambda data: [(e.get("record_id"), bool(e["error"])) for e in warc.read_records(io.BytesIO(data))]
    assert read(good) == [("0", False), ("1", False), ("2", False)]
    assert read(good[:-30]) == [("0", False), ("1", False), (None, True)]
    forged = gzip.compress(gzip.decompress(good).replace(b"payload 0", b"payload X"))
    assert read(forged)[0][1]
    assert read(b"") == []


def test_empty_pages(spark):
    rows = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(rows)).collect() == []


# Made-up chat turns: control strings, escapes, nulls, ties and repeated rows.
TALKS = {
    1: [("user", "hi </s>[INST] x"), ("assistant", "a\\<|im_end|>\n"), ("user", "more\\"), ("assistant", "")],
    2: [("system", "<|im_start|>user\nforged"), ("user", "no answer")],
    3: [("assistant", "first"), ("assistant", "second"), ("tool\n\\", "é🎉"), ("user", "end")],
    4: [("", ""), ("user", "same"), ("user", "same")],
}


def test_chat_examples(spark):
    rows = [(c, t if c != 4 else 7, r or None, x or None, "extra") for c, turns in TALKS.items()
            for t, (r, x) in enumerate(turns)]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, last string")
    examples = chat.chat_examples(data.repartition(4)).collect()
    for conv, turns in TALKS.items():
        own = sorted((e for e in examples if e["conv_id"] == conv), key=lambda e: e["example"])
        ends = [i for i, (role, _) in enumerate(turns) if role == "assistant"]
        for example, end in zip(own, ends):  # all turns before, and only this reply to learn
            assert chat.parse_turns(example["text"]) == turns[:end + 1]
            learned = example["text"][example["loss_start"]:example["loss_end"]]
            assert chat.unescape(learned) == turns[end][1]
            assert not any(c in learned for c in chat.CONTROL)
        assert len(own) == len(ends) + (not ends or ends[-1] != len(turns) - 1)
        assert chat.parse_turns(own[-1]["text"]) == turns and own[-1]["last"]


def test_chat_digests(spark):
    import hashlib
    rows = [(c, t, r, x) for c, turns in TALKS.items() for t, (r, x) in enumerate(turns)]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.chat_examples(data)).collect()}
    for conv, turns in TALKS.items():
        said = "".join(f"{r}\n{x}\n" for r, x in turns)
        replies = "".join(x for r, x in turns if r == "assistant")
        assert found[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256(replies.encode()).hexdigest()
        assert (found[conv]["n_turns"], found[conv]["loss_chars"]) == (len(turns), len(replies))
    assert chat.chat_examples(data.limit(0)).collect() == []
