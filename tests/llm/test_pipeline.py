"""Stages of the corpus pipeline on small made-up documents with repeated rows and missing ids."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(count))


@pytest.fixture
def store(spark, scratch_dir):
    def save(name, rows, schema):
        path = os.path.join(scratch_dir, f"{name}.parquet")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    save.folder = scratch_dir
    return save


def row(number, text):
    return number, text, "en", "web", len(text or "")


def test_one_of_near_copies_stays(spark, store):
    text = prose(1, 300)
    near = text + " end"
    common = prose(9, 60)
    others = [row(50 + number, f"{prose(100 + number, 50)} {common} {prose(200 + number, 60)}") for number in range(40)]
    docs = store(
        "documents", [row(1, text), row(1, text), row(None, near), row(None, text), row(7, None), row(8, None), *others], SCHEMA
    )
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, store.folder).collect()
    assert sum(one.text in (text, near) for one in kept) == 1
    assert {tuple(one) for one in kept} >= {row(7, None), row(8, None), *others}
    assert len(kept) == 43


def test_leaked_documents_go_one_by_one(spark, store):
    passage = prose(2, 12)
    store("benchmark", [("b1", passage)], "item_id string, text string")
    rows = [row(1, f"so {passage} ends"), row(1, prose(3, 40)), row(None, passage), row(None, prose(4, 9)), row(5, None)]
    docs = store("documents", rows, SCHEMA)
    kept = corpus_pipeline.keep_clean(spark, docs, store.folder).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(str(one) for one in (rows[1], rows[3], rows[4]))


def test_rejected_documents_go_one_by_one(spark, store):
    """Good and bad made-up texts differ in every statistic; ids are shared by one of each kind."""
    good = [row(number, prose(number, 120)) for number in range(80)]
    bad = [row(100 + number, "$$ !! 1234 " * 60) for number in range(80)]
    store("labels", [(one[0], int(one[0] < 100)) for one in good + bad], "doc_id long, quality int")
    odd = [row(None, prose(500, 120)), row(None, "$$ !! 1234 " * 60), row(900, prose(501, 120)), row(900, "$$ !! 1234 " * 60)]
    docs = store("documents", good + bad + odd, SCHEMA)
    kept = corpus_pipeline.keep_good(spark, docs, store.folder)
    assert kept.columns == docs.columns
    assert {tuple(one) for one in kept.collect()} == {*good, odd[0], odd[2]}


def test_whole_pipeline_gives_gapless_shards(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = corpus_pipeline.run(spark, folder)
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns == [*stored.columns, "shard", "slot"]
    places = {}
    for one in out.select("shard", "slot").collect():
        places.setdefault(one.shard, []).append(one.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert out.join(stored, "doc_id", "left_anti").isEmpty()
