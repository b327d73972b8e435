"""Packed documents against the tokenizer run on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sideline.llm import packing
from sideline.llm.queries import packed_sequences

ODD_TEXTS = [
    None, "", " \t\n", "one", "It's they're O'CLOCK, 12345!", "tab\tand\x0bform\x0cfeed", "wide　space here line\x85next",
    "é ́ combining", "ΟΔΟΣ Σ", "İstanbul", "👩‍👩‍👧 emoji", "null\x00inside \x00", "a" * 30_000, "<|endoftext|> is text", "word " * 9000,
]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_str(packing.read_tokenizer())
    found.encode_special_tokens = True
    return found


def whole(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_pieces_are_powers_of_two_and_give_back_every_document(spark, tokenizer):
    rng = random.Random(4)
    texts = ODD_TEXTS + [" ".join(rng.choices(["alpha", "Beta", "gamma's", "7", "…"], k=rng.randrange(300))) for _ in range(60)]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(3, "again", 1, "x"), (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, id string")
    pieces = packing.pack(docs.where("doc_id is not null and text is distinct from 'again'"), packing.read_tokenizer(), longest=256).collect()
    for i, text in enumerate(texts):
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = whole(tokenizer, text)
        assert [t for p in mine for t in p.tokens] == ids
        assert [p.start for p in mine] == list(np.cumsum([0, *(p.length for p in mine)])[:-1])
        assert {p.doc_tokens for p in mine} == {len(ids)}
        assert len(mine) == len(ids) // 256 + (len(ids) % 256).bit_count()
    assert all(p.length == len(p.tokens) and p.length & (p.length - 1) == 0 and p.offset == 0 for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    # Sequences of one length have ids that follow each other.
    lengths = [p.length for p in sorted(pieces, key=lambda p: p.sequence_id)]
    assert lengths == sorted(lengths)
    assert packing.pack(docs, packing.read_tokenizer()).where("doc_id is null or doc_id = 3").groupBy("doc_id").count().count() == 2


def test_query_checksums(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for p in packed_sequences(spark, str(tmp_path)).collect():
        ids = whole(tokenizer, ODD_TEXTS[p.doc_id])[p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert p.length <= 4096


def test_no_documents_and_bad_lengths(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, packing.read_tokenizer()).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(docs, packing.read_tokenizer(), longest=100)


def test_given_texts_tokenise_like_whole_texts(spark, tokenizer, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    texts = {row.doc_id: row.text for row in docs.collect()}
    for p in packing.pack(docs, packing.read_tokenizer()).where("start = 0").collect():
        ids = whole(tokenizer, texts[p.doc_id])
        assert (p.doc_tokens, p.tokens) == (len(ids), ids[: p.length])
