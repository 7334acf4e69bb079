"""The stages of the corpus pipeline on documents made up for the test: what must go goes, and the rest stays whole."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from wellcast.session import checkpointed

INSULTS = "blarghead snotwit grubface mudbrain".split()  # made-up insults
SPECIAL = {9001, 9002, 9003, 9004, 9005, 9006}  # two near copies, a benchmark item, insults, null and empty text


def sentence(seed: int, n: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(3)
    common = sentence(1, 60).split()

    def plain(i):
        return " ".join(draw.choices(common, k=30)) + " " + sentence(1000 + i)

    def toxic(i):
        return plain(i) + " " + " ".join(draw.choices(INSULTS, k=15))

    texts = {i: toxic(i) if i % 4 == 0 else plain(i) for i in range(400)}
    labels = [(i, 1, int(i % 4 == 0)) for i in texts]
    copy = sentence(7, 60)
    texts |= {9001: copy, 9002: copy + " end", 9003: f"{sentence(8)} {sentence(9)}", 9004: toxic(500), 9005: None, 9006: ""}
    documents = [(i, t, "en", "made-up") for i, t in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, sentence(9)), (2, common[0])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, folder))
        assert docs.columns == columns, name
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    every = set(range(400)) | SPECIAL
    toxic = {i for i in range(0, 400, 4)} | {9004}
    assert left["toxicity"] == every - toxic
    assert left["line_dedup"] >= left["toxicity"] - {9002}
    assert left["near_dedup"] == left["toxicity"] - {9002}
    assert left["decontamination"] == left["near_dedup"] - {9003}


def test_the_pipeline_returns_texts_that_its_ids_decode_to(spark, folder):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {9001, 9005, 9006} <= got.keys() and not {9002, 9003, 9004} & got.keys()
    assert got[9001].text == sentence(7, 60) and len(got[9001].ids) > 60
    assert got[9006].text == "" and list(got[9005].ids) == []
