"""The corpus pipeline: every stage takes effect and keeps clean documents."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = stage(spark, docs, sf0001).cache()
    return found


def test_stages_keep_the_columns_of_documents(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].schema.simpleString() == stages["documents"].schema.simpleString()


def test_stages_remove_what_they_should(stages, spark, sf0001):
    texts = {name: dict(df.select("doc_id", "text").collect()) for name, df in stages.items()
             if "text" in df.columns}
    good = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1").collect()}
    judged, single, apart, cut = (texts[n] for n, _ in corpus_pipeline.STAGES[:-1])
    assert good <= set(judged) and len(judged) < len(texts["documents"])
    assert len(set(judged.values())) == len(single) == len(set(single.values())) < len(judged)
    assert set(apart) < set(single)
    windows = set()
    for _, text in sorted(cut.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {tuple(words[i:i + 50]) for i in range(len(words) - 49)}
        assert not own & windows
        windows |= own


def test_every_document_left_is_packed(stages):
    last = [name for name, _ in corpus_pipeline.STAGES][-2:]
    packed = stages[last[1]].toPandas()
    assert set(packed["doc_id"]) == {r["doc_id"] for r in stages[last[0]].select("doc_id").collect()}
    assert packed.groupby("sequence_id")["length"].sum().max() <= corpus_pipeline.SEQUENCE_TOKENS


def test_copies_are_dropped_whatever_their_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    near = text("a") + " more"
    docs = spark.createDataFrame([(None, text("n")), (None, text("m")), (None, text("a")), (2, text("a")),
                                  (1, text("a")), (1, text("a")), (3, near), (None, near)],
                                 "doc_id long, text string")
    for stage, left in ((corpus_pipeline.drop_exact_copies, [(1, text("a")), (3, near)]),
                        (corpus_pipeline.drop_near_copies, [(1, text("a"))])):
        found = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert sorted(found, key=str) == sorted([*left, (None, text("n")), (None, text("m"))], key=str)


def test_stages_bear_odd_texts_empty_tables_and_clashing_columns(spark, scratch):
    passage = " ".join(f"p{i}" for i in range(80))
    rows = [(1, passage, 1, "x", 2.0, 3), (2, f"{passage} end", 1, "x", 2.0, 3), (3, None, 1, "x", 2.0, 3),
            (4, "", 1, "x", 2.0, 3), (5, "word " * 60_000, None, None, None, None), (5, "one", 1, "x", 2.0, 3)]
    layout = "doc_id long, text string, n_removed int, _row string, other0 double, _at int"
    spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for name, data in (("rows", rows), ("none", [])):
        spark.createDataFrame(data, layout).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            assert stage(spark, docs, scratch).schema == docs.schema
        cut = corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()
        assert {r["text"] for r in cut} == ({passage, "end", None, "", "word " * 60_000, "one"} if data else set())
        assert all(r["n_removed"] == (None if r["text"] == "word " * 60_000 else 1) for r in cut)
        corpus_pipeline.drop_low_quality(spark, docs, scratch).count()
        corpus_pipeline.drop_near_copies(spark, docs, scratch).count()
        packed = corpus_pipeline.pack_sequences(spark, docs, scratch)
        assert packed.count() >= len(data)
