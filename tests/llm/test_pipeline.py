"""The corpus pipeline from end to end, on documents made up for the test."""

import random

import pytest
import tiktoken

import corpus_pipeline
from sideline.llm import bpe, sides

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    words = [f"plain{i}" for i in range(400)]
    # Stand-ins for toxic words, so that the labels can be learnt.
    bad = [f"vilest{i}" for i in range(12)]
    docs, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = rng.choices(words, k=60) + (rng.choices(bad, k=12) if toxic else [])
        rng.shuffle(text)
        docs.append([i, " ".join(text) + f"\nThe same closing line in every document\nlast {i}", "en", "ab"[i % 2]])
        labels.append((i, int(toxic)))
    base = docs[1][1]
    docs += [[1000, base, "en", "a"], [1001, base.replace("plain", "plane", 1), "en", "b"], [1002, None, None, None], [1003, "", "en", "a"], [1003, "", "en", "a"]]
    docs += [[1004, " ".join(rng.choices(words, k=30_000)), "en", "a"], [None, "a document without an id", "en", "b"]]
    made = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], SCHEMA).write.parquet(f"{made}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{made}/labels.parquet")
    return str(made)


@pytest.mark.parametrize("most", [sides.BROADCAST_BYTES, -1])
def test_each_stage_takes_effect(spark, folder, monkeypatch, most):
    monkeypatch.setattr(sides, "BROADCAST_BYTES", most)
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "tested-stage")
        seen[name] = docs.collect()
        if name != "tokens":
            assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
    clean = {row.doc_id for row in seen["toxicity"]}
    assert not clean & set(range(0, 600, 5)) and clean >= {i for i in range(600) if i % 5} | {1000, 1001, 1002, 1003, 1004, None}
    closing = [row.doc_id for row in seen["line dedup"] if "closing line" in (row.text or "")]
    assert closing == [1001] and len(seen["line dedup"]) == len(seen["toxicity"])
    kept = {row.doc_id for row in seen["near-duplicates"]}
    assert clean - kept == {1000, 1001} and 1 in kept
    texts = {row.doc_id: row.text for row in seen["near-duplicates"]}
    words = sum(len((row.text or "").split()) for row in seen["near-duplicates"])
    assert sum(len(row.text.split()) for row in seen["mix"]) == pytest.approx(1.5 * words, rel=0.01)
    assert all(texts[row.doc_id] == row.text for row in seen["mix"])
    ranks = bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(row.ids == library.encode_ordinary(row.text) and row.n_tokens == len(row.ids) for row in seen["tokens"])
    assert sorted(row.text for row in seen["tokens"]) == sorted(row.text for row in seen["mix"])


def test_tokens_are_encoded_and_decoded_one_after_the_other(spark, folder):
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_an_empty_table_stays_empty(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
