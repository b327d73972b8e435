"""Merkle manifests against a plain restatement that hashes lists."""

import hashlib
import random

import pytest

from sideline.llm import merkle
from sideline.llm.queries import dataset_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, at long, hash string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    doc_id, text, lang, source, n_chars = doc[:5]
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and for each node the siblings (before, after) of it and of those above it."""
    paths = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at - at % 16
            paths[i].append((nodes[first:at], nodes[at + 1 : first + 16]))
        nodes = [sha(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


def expected(docs, changed):
    groups = {}
    for doc in docs:
        groups.setdefault(doc[3], []).append(doc)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda d: (d[0] is not None, d[0] or 0, leaf(d)))
        trees[name] = climb([leaf(d) for d in groups[name]])
    root, upper = climb([trees[name][0] for name in names])
    rows = []
    for name, above in zip(names, upper, strict=True):
        for doc, path in zip(groups[name], trees[name][1], strict=True):
            node = leaf(changed(doc))
            for before, after in path + above:
                node = sha(*before, node, *after)
            proof = sha(*(s for before, after in path + above for s in before + after))
            rows.append((doc[0], leaf(doc), trees[name][0], root, proof, node, node == root))
    return rows


def lowered(doc):
    import zlib

    if doc[0] is None or doc[1] is None or zlib.crc32(str(doc[0]).encode()) % 5:
        return doc
    return (doc[0], "".join(c.lower() if "A" <= c <= "Z" else c for c in doc[1]), *doc[2:])


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    texts = ["Some TEXT", "", None, "lower", "ÄÖ Zwölf\nlines", "A" * 100_000]
    sources = ["a"] * 5 + ["b", "é", "", None]
    rows = [(i, rng.choice(texts), rng.choice(["en", None]), rng.choice(sources), rng.choice([3, None]), "x", i, "y") for i in range(900)]
    # A group of one row, one of 17, repeated rows, repeated ids and a null id.
    rows += [(2000, "Alone", "en", "single", 5, "x", 0, "y")] + [(i, "Text", "en", "seventeen", 5, "x", 0, "y") for i in range(17)]
    rows += [rows[0], rows[0], (3, "Other", "en", rows[3][3], 5, "x", 0, "y"), (None, "No id", "en", "a", 5, "x", 0, "y"), (-7, "Below", "en", "a", 5, "x", 0, "y")]
    rng.shuffle(rows)
    return rows


def test_manifest_of_a_whole_table(spark, docs, tmp_path):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(row) for row in dataset_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found, key=repr) == sorted(expected(docs, lowered), key=repr)
    assert {row[-1] for row in found} == {True, False}


def test_manifest_of_few_rows(spark, docs, tmp_path):
    for rows in ([], docs[:1]):
        spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        found = [tuple(row) for row in dataset_manifest(spark, str(tmp_path)).collect()]
        assert found == (expected(rows, lowered) if rows else [])


def test_row_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([("-", "a"), (None, "a"), ("", "a"), ("1:a", ""), ("", "1:a")], "a string, b string")
    found = rows.select(merkle.row_digest(rows.a, rows.b)).distinct().count()
    assert found == 5
