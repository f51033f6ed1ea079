"""The corpus pipeline on a small made-up corpus with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, secrets string, _id string, _gone long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of plain sentences; some repeat a text, a line or hold a made-up password, some are null or junk."""
    rng = random.Random(9)
    words = [a + b for a in "mar tol ven sil dor".split() for b in "en a ique ost ill um".split()]
    line = lambda: " ".join(rng.choices(words, k=14)) + "."
    shared = line()
    texts = ["\n".join(line() for _ in range(8)) for _ in range(40)]
    texts[5] = texts[4]
    texts[6] += "\n" + shared
    texts[7] = shared + "\n" + texts[7]
    texts[8] += "\npassword = Zk81hhQ0pLmw"
    texts += [None, "", "### ||| ###", "too short"]
    rows = [(i, t, "xx", None if i % 3 else "web", len(t or ""), "mine", "own", i) for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows + [(None, texts[1], None, None, None, None, None, None)], COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(44)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_keeps_clean_documents_and_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
        assert docs.where("secrets != 'mine' OR _id != 'own' OR _gone != doc_id").isEmpty(), name
        texts[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts["quality rules"]) == set(range(40))
    assert set(texts["line dedup"]) == set(range(40)) - {5}
    lines = texts["line dedup"]
    assert lines[6].split("\n")[-1] not in lines[7] and len(lines[7].split("\n")) == 8
    assert set(texts["near-copy join"]) == set(lines)
    assert "Zk81hhQ0pLmw" in lines[8] and "Zk81hhQ0pLmw" not in texts["secret scan"][8]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == set(lines)


def test_near_copies_leave_one_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, folder).collect()}
    assert {4, 40} <= kept and 5 not in kept


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == 39
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
