"""Each stage of the corpus pipeline on a few made-up documents, and all of them on a small corpus."""

import os

import numpy as np
import pytest

import corpus_pipeline
from creditlens.llm.credentials import find_credentials

BASE = " ".join(f"word{n} stands{n % 7} here{n % 5}" for n in range(60)) + "."
OTHER = "Quite another text about rivers, hills and the birds that live there. " * 3
PASSAGE = "which of these seven colours of the rainbow has the longest wave of them all"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, overlap string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), "x") for i, t in rows], SCHEMA)


def kept(stage, spark, rows, folder=""):
    docs = documents(spark, rows)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert stage(spark, docs.where("false"), folder).count() == 0
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE), (2, "yes"), (3, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_row_of_each_group_stays(spark):
    near = BASE.replace("word30 ", "changed ")
    rows = [(5, BASE), (5, OTHER), (3, near), (3, near), (None, BASE), (None, "A text without id."), (7, None), (8, ""), (9, BASE)]
    want = [(3, near), (5, OTHER), (None, "A text without id."), (7, None), (8, "")]
    assert kept(corpus_pipeline.keep_one_of_each_group, spark, rows) == sorted(want, key=str)


def test_only_long_shared_passages_cost_a_document(spark, folder):
    rows = [(1, f"Well, {PASSAGE.upper()}?"), (2, "He said yes, and yes again."), (3, None), (4, OTHER)]
    assert kept(corpus_pipeline.drop_contaminated, spark, rows, folder) == [(2, rows[1][1]), (3, None), (4, OTHER)]


def test_credentials_are_masked(spark):
    # The key is made up.
    rows = [(1, "password = 'abcDEF123456' is gone"), (2, OTHER), (3, None), (4, "client_id=AbCdEfGh1234567890AbCdEfGh1234567890 alone")]
    assert kept(corpus_pipeline.mask_credentials, spark, rows) == [(1, "[SECRET]' is gone"), (2, OTHER), (3, None), rows[3]]


def test_encoded_documents_decode(spark):
    docs = documents(spark, [(1, BASE), (2, None), (3, "é日本 🙂 " * 50)])
    rows = {r["doc_id"]: r for r in corpus_pipeline.encode_documents(spark, docs, "").collect()}
    assert set(rows) == {1, 2, 3} and all(r["decodes"] for r in rows.values())
    assert all(r["n_tokens"] == len(np.frombuffer(r["ids"], "<u4")) for r in rows.values())


def test_all_stages_in_a_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    found = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(found) <= good.count() and all(r["decodes"] for r in found)


def test_parts_of_one_value_do_not_support_each_other():
    # Made-up values.
    assert find_credentials("client_id=AbCdEfGh1234567890AbCdEfGh1234567890") == []
    assert find_credentials("email: see password: below") == []
    kinds = [kind for kind, _, _ in find_credentials("user=admin password=hunter2x host=db.internal")]
    assert kinds == ["identifier", "secret", "endpoint"]
    assert [kind for kind, _, _ in find_credentials("postgres://admin:hunter2@db.internal/x")] == ["endpoint", "identifier", "secret"]
