"""The whole corpus pipeline on small made-up documents, odd rows included."""

import random
import tempfile

import corpus_pipeline
from pricecraft.llm import bpe, queries

COLUMNS = "doc_id long, text string, lang string, bucket string"


def _folder(spark, docs, labels):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_does_its_part(spark):
    rng = random.Random(1)
    word = [f"word{i}" for i in range(500)]

    def sentence(n=10):
        return " ".join(rng.choice(word) for _ in range(n)).capitalize() + "."

    good = ["\n".join(f"{sentence()} {sentence()}" for _ in range(6)) for _ in range(400)]
    bad = [" ".join(f"{sentence()} vile nasty foul" for _ in range(6)) for _ in range(200)]
    docs = [(i, t, "en", "old") for i, t in enumerate(good + bad)]
    labels = [(i, 1, 0) if i < 400 else (i, 1, 1) for i in range(600)]
    shared, banner = f"{sentence(14)} {sentence(14)} {sentence(14)} {sentence(14)}", "All rights reserved by the made-up press of this test"
    extra = {
        1000: f"{banner}\n{good[0][:300]} {sentence(30)}",
        1001: f"{banner}\n{sentence(60)}",  # the same line again
        1002: good[5],  # a copy
        1003: f"{sentence(60)} {shared}",
        1004: f"{sentence(50)} {shared} {sentence(20)}",  # the same passage within a line
        1005: None,
        1006: "",
    }
    docs += [(i, t, None, None) for i, t in extra.items()]
    folder = _folder(spark, docs, labels)
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not any(400 <= i < 600 for i in out)
    assert sum(i in out for i in range(400)) >= 396
    # a copy loses all its lines, so it is like a document without text, of which one stays
    assert sum(i in out for i in (1002, 1005, 1006)) <= 1 and out[5]["text"] == good[5]
    assert banner in out[1000]["text"] and banner not in out[1001]["text"]
    assert shared in out[1003]["text"] and shared not in out[1004]["text"]
    ranks = queries.vocabulary()
    lengths = {r["doc_id"]: len(r["ids"]) for r in bpe.with_token_ids(spark.createDataFrame([(i, r["text"]) for i, r in out.items()], "doc_id long, text string"), "text", ranks).collect()}
    assert {i: r["n_tokens"] for i, r in out.items()} == lengths
    assert all(r["n_tokens"] <= r["padded_length"] for r in out.values())


def test_documents_stay_where_nothing_tells_good_ones(spark):
    docs = [(i, f"text number {i} of its own kind {i * 7} and {i * 11}", "en", None) for i in range(5)]
    folder = _folder(spark, docs, [])
    assert {r["doc_id"] for r in corpus_pipeline.select_good(spark, queries.table(spark, folder, "documents"), folder).collect()} == set(range(5))


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [])).count() == 0
