"""Near-duplicates of texts and vectors against comparing all pairs."""

import glob
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sideline.llm.components import connected_components
from sideline.llm.near_text import least_matches, near_duplicates
from sideline.llm.near_vectors import near_vectors
from sideline.llm.search import search
from sideline.session import checkpoint_root


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_chain_a_hub_and_a_null(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame([*chain, *((100, i) for i in range(101, 120)), (7, None), (500, 500)], "node long, root long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}


def word_sets(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [4, 5])
def test_near_texts_match_comparing_all_pairs(spark, size):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    base = rng.choices(vocabulary, k=120)
    texts = [None, "", " \n\t", "one", "One", "one two", " ".join(base * 40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [texts[-1], texts[-1].upper(), *(" ".join(rng.choices(vocabulary, k=50)) for _ in range(30))]
    rows = [(i, text, 0, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int, node string")
    sets = [word_sets(t, size) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * max(1, len(sets[i] | sets[j]))]
    root = smallest_reachable(range(len(sets)), linked)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle_words=size).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(sets))}


def test_near_texts_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fewer_matches_are_asked_for_below_a_lower_similarity():
    assert least_matches(1.0) == 64
    assert least_matches(0.8) > least_matches(0.5) > 0


def test_near_vectors_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    vectors = [(centres[i % 20] + rng.standard_normal(16) * rng.choice([0.02, 0.1, 0.2])).tolist() for i in range(400)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    labels = [i % 3 if i % 11 else None for i in range(len(vectors))]
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies string")
    usable = [i for i in range(402) if labels[i] is not None]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable}
    linked = [(i, j) for i in usable for j in usable if i != j and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98]
    root = smallest_reachable(range(len(vectors)), linked)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert found == {i: (sum(a == i for a, _ in linked), root[i]) for i in range(len(vectors))}


def test_a_large_group_of_near_vectors_keeps_its_links(spark):
    rng = np.random.default_rng(8)
    noise = rng.standard_normal((400, 64))
    noise *= 0.12 / np.linalg.norm(noise, axis=1, keepdims=True)
    centre = rng.standard_normal(64)
    vectors = np.vstack([centre / np.linalg.norm(centre) + noise, rng.standard_normal((800, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    found = np.array([r.n_links for r in near_vectors(table).orderBy("vec_id").collect()])
    assert (found <= links).all()
    assert found.sum() >= 0.99 * links.sum() > 0


def test_search_matches_scoring_every_document(spark):
    rng = random.Random(9)
    words = [f"t{int(rng.paretovariate(0.7))}" for _ in range(6000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(700)] + [None, "", "..."]
    texts += texts[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    queries = docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    split = [(t or "").split() if t != "..." else [] for t in texts]
    mean = sum(map(len, split)) / len(split)
    df = {}
    for found in split:
        for word in set(found):
            df[word] = df.get(word, 0) + 1
    idf = {w: np.log1p((len(split) - n + 0.5) / (n + 0.5)) for w, n in df.items()}

    def score(query, doc):
        length = 1.2 * (0.25 + 0.75 * len(doc) / mean)
        return sum(idf[w] * 2.2 * doc.count(w) / (doc.count(w) + length) for w in set(query) & set(doc))

    got = {}
    for row in search(docs, queries, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.score)
    for i in range(0, len(split), 20):
        best = sorted((s for d in split if (s := score(split[i], d)) > 0), reverse=True)[:5]
        assert got.get(i, []) == pytest.approx(best, rel=1e-5)


def test_each_large_index_row_has_a_file_of_its_own(spark):
    """Written together, the shards of a large partition would all be held in memory."""
    words = F.sequence(F.col("id") * 40_000, F.col("id") * 40_000 + 39_999).cast("array<string>")
    docs = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    root = checkpoint_root(spark)
    before = set(glob.glob(f"{root}/search-index-*"))
    found = search(docs, docs.where("doc_id % 20 = 3").withColumnRenamed("doc_id", "query_id"), k=2)
    assert [(r.query_id, r.doc_id) for r in found.orderBy("query_id").collect()] == [(3, 3), (23, 23), (43, 43)]
    (folder,) = set(glob.glob(f"{root}/search-index-*")) - before
    rows = [pq.read_metadata(file).num_rows for file in glob.glob(f"{folder}/*.parquet")]
    assert len(rows) > 1 and set(rows) <= {0, 1}
