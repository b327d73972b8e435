"""Line dedup, tokens, archives, mixing, page texts and the two classifiers."""

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sideline.llm import bpe, html_text, line_dedup, mixing, quality, queries, toxicity, warc
from sideline.llm.cuckoo import CuckooFilter

LONG = "A line of more than twenty characters"
DOCS = "doc_id long, text string, n_lines string, source string"


def kept_lines(docs, **options):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs, **options).collect()}


def test_repeated_lines_stay_in_the_last_document_only(spark):
    texts = [f"{LONG}\nshort\n{LONG}", f"own\n \t{LONG.upper()}\r", f"{LONG}\n", None, "", f"É{LONG}\né{LONG}", f"É{LONG}"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)
    assert kept_lines(docs) == {
        0: ("short", 3, 2), 1: ("own", 2, 1), 2: (f"{LONG}\n", 2, 0), 3: ("", 1, 0), 4: ("", 1, 0),
        5: (f"É{LONG}\né{LONG}", 2, 0), 6: (f"É{LONG}", 1, 0),
    }
    assert kept_lines(docs.limit(0)) == {}


def test_removing_documents_undoes_adding_them(spark):
    docs = spark.createDataFrame([(i, f"{LONG}\n{i}", None, None) for i in range(4)], DOCS)
    refs = line_dedup.references(docs.where("doc_id < 2"))
    grown = line_dedup.add_documents(refs, line_dedup.references(docs.where("doc_id >= 2")))
    assert [r.n_docs for r in line_dedup.repeated_keys(grown).collect()] == [4]
    back = line_dedup.remove_documents(grown, docs.where("doc_id >= 2"))
    assert line_dedup.repeated_keys(back).isEmpty()
    filters = line_dedup.build_filters(line_dedup.repeated_keys(grown), 1)
    assert line_dedup.may_repeat(grown, filters, 1).count() == 4
    gone = line_dedup.change_filters(filters, line_dedup.repeated_keys(back), line_dedup.repeated_keys(grown), 1)
    assert line_dedup.may_repeat(grown, gone, 1).isEmpty()


def test_filters_beyond_the_broadcast_size_still_sort_out_lines(spark, monkeypatch):
    rows = [(i, f"a line that is found in every document\na line of document number {i} only\na line of group number {i % 20}") for i in range(200)]
    refs = line_dedup.references(spark.createDataFrame(rows, "doc_id long, text string"))
    repeated = line_dedup.repeated_keys(refs)
    filters = line_dedup.build_filters(repeated, 3)
    passed = {(r.doc_id, bytes(r.key)) for r in line_dedup.may_repeat(refs, filters, 3).collect()}
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(line_dedup, "PROBED_ROWS", 50)
    found = [(r.doc_id, bytes(r.key)) for r in line_dedup.may_repeat(refs, filters, 3).collect()]
    assert len(found) == len(passed) < 420
    assert set(found) == passed


def test_cuckoo_filter_holds_what_is_left_after_deletions():
    keys = [bytes(k) for k in np.random.default_rng(1).integers(0, 256, (5000, 16), dtype=np.uint8)]
    held = CuckooFilter(1000)  # too small on purpose: the rest overflows
    held.add(keys[:1500])
    held.remove(keys[:700])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(keys[700:1500]).all()
    assert held.contains([*keys[:700], *keys[1500:]]).mean() < 0.05


@pytest.fixture(scope="module")
def coder():
    ranks = bpe.read_ranks()
    return ranks, tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(deadline=None, max_examples=200)
@given(text=st.text() | st.text("ab cÉ\n '0!\xa0", min_size=20, max_size=200))
def test_tokens_match_the_library(coder, text):
    ranks, library = coder
    encoder = bpe.Encoder(ranks)
    for _ in range(2):  # the second time from memory
        assert np.frombuffer(encoder.encode(text), dtype=np.int32).tolist() == library.encode_ordinary(text)


def test_tokens_round_trip_in_tables(spark, coder):
    texts = [None, "", "<|endoftext|>", "x" * 20_000, "Übung macht\n\n  den Meister 123"]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    coded = frame.select("id", "text", bpe.encode(F.col("text"), coder[0]).alias("ids"))
    for row in coded.withColumn("back", bpe.decode(F.col("ids"), coder[0]).cast("string")).collect():
        assert row.back == (row.text or "")
        assert row.ids == coder[1].encode_ordinary(row.text or "")


def test_archives_come_back_whole(spark, tmp_path):
    pages = [(0, "u", "same"), (1, None, "same"), (2, "a\r\nX: b", "größer"), (3, "u", None), (4, "u", ""), (5, "u", "y" * 300_000), (5, "u", "same")]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, first int").repartition(3)
    warc.write_archives(frame, str(tmp_path / "w"), records_per_file=2)
    found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    told = Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in found)
    assert told == Counter([
        ("0", "revisit", "5", 4, None), ("1", "revisit", "5", 4, None), ("2", "response", None, 8, "größer"), ("3", "revisit", "4", 0, None),
        ("4", "response", None, 0, ""), ("5", "response", None, 300_000, "y" * 300_000), ("5", "response", None, 4, "same"),
    ])
    small = tmp_path / "small"
    warc.write_archives(frame, str(small), min_payload=5)
    assert warc.read_archives(spark, str(small)).where("record_type = 'revisit'").isEmpty()


def test_broken_archives_are_refused():
    good = warc.pack({"WARC-Record-ID": "<urn:page:1>"}, b"block")
    assert [r.block for r in warc.read_records(good + warc.EMPTY_MEMBER + good)] == [b"block"] * 2
    with pytest.raises(warc.BrokenArchive, match="cut off"):
        list(warc.read_records(good[:-9]))
    changed = zlib.decompress(good, 31).replace(b"\r\nblock", b"\r\nblack")
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(warc.BrokenArchive, match="digest"):
        list(warc.read_records(packer.compress(changed) + packer.flush()))


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "word " * int(n), None, ["b", "a", None, "é", "z"][min(i % 9, 4)]) for i, n in enumerate(rng.integers(0, 40, 900))]
    docs = spark.createDataFrame([*rows, (7, None, None, "a"), (None, "one two", None, "a")], DOCS)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 902
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    taken, target = defaultdict(int), {}
    for row in found:
        assert 0 <= row.copies <= 2
        taken[row.source_size] += row.copies * row.size
        target[row.source_size] = row.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(target))
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_fill_finds_an_exact_sum():
    lengths, counts = np.array([7, 11, 500]), np.array([10, 3, 2])
    take = mixing.fill(lengths, counts, 550)
    assert (take <= counts).all()
    assert (lengths * take).sum() == 550  # 500 + 4 * 7 + 2 * 11
    assert (lengths * mixing.fill(lengths, counts, 13)).sum() == 11


def test_fill_revises_the_choice_of_very_long_documents():
    lengths, counts = np.array([85_000, 95_000, 100_000]), np.ones(3, dtype=np.int64)
    assert mixing.fill(lengths, counts, 180_000).tolist() == [1, 1, 0]


@pytest.mark.parametrize("longest", [1_100, 9_000])
def test_fill_takes_documents_of_every_length(longest):
    lengths = np.arange(100, longest)
    counts = np.ones_like(lengths)
    budget = int(lengths.sum()) // 2
    takes = [mixing.fill(lengths, counts, budget, seed) for seed in (1, 2)]
    assert (takes[0] != takes[1]).any()
    for take in takes:
        assert (lengths * take).sum() == budget
        assert all(0.3 < part.mean() < 0.7 for part in np.array_split(take, 5))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        (
            "<html><head><title>T</title></head><body><header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a></ul></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Caf&eacute;  news</h1><p>One <b>two</b>three<br>four"
            "<p>Five &amp; six<script>x('</p>')</script></article><section class=comments><p>I disagree entirely with this</p></section>"
            "<aside class=sidebar><p>Read more of our stories</p></aside><footer>&copy; us</footer>",
            "Café news One twothree four Five & six",
        ),
        (
            "<body><div id=navigation><a href=/a>A</a> <a href=/b>B</a></div><div class=wrapper><div class=post-text><p>A first paragraph, long enough."
            "</p><div class=advert>Buy now</div><ul><li>item</li></ul></div></div><div id=site-footer><p>All rights reserved</p></div>",
            "A first paragraph, long enough. item",
        ),
    ],
)
def test_main_text(spark, html, text):
    if not hasattr(test_main_text, "trees"):
        test_main_text.trees = html_text.fit_extractor(spark)
    frame = spark.createDataFrame([(html,)], "html string")
    assert frame.select(html_text.main_text(F.col("html"), test_main_text.trees)).first()[0] == text


def labelled_sets(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    return docs, labels.where(~held_out), docs.join(labels.where(held_out), "doc_id")


def test_toxicity_of_held_out_documents(spark):
    docs, train, test = labelled_sets(spark)
    model = toxicity.fit_toxicity(docs, train)
    found = test.select("toxic", "text", toxicity.toxicity(F.col("text"), model).alias("found")).collect()
    assert np.mean([(r.found.score >= 0.7) == r.toxic for r in found]) > 0.98
    spans = Counter(r.text[s.start : s.end].lower() for r in found for s in r.found.spans)
    assert "idiot" in spans
    assert toxicity.judge(model, [None, ""])[1] == [[], []]
    blank = toxicity.fit_toxicity(docs, train.limit(0))
    assert toxicity.judge(blank, ["idiot"])[0].tolist() == [0.5]


def test_quality_of_held_out_documents(spark):
    docs, train, test = labelled_sets(spark)
    scored = test.select("quality", quality.quality_score(F.col("text"), quality.fit_quality(docs, train)).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in scored]) > 0.95
    blank = quality.quality_score(F.col("text"), quality.fit_quality(docs, train.limit(0)))
    assert docs.limit(3).select(blank).distinct().collect() == [(0.5,)]


def test_texts_judged_in_runs_keep_their_places(monkeypatch):
    monkeypatch.setattr(toxicity, "JUDGED_TOGETHER", 50)
    texts = ["a" * n for n in (30, 0, 120, 5, 49)] + [None]
    runs = toxicity._runs(pa.array(texts))
    assert len(runs) > 1
    assert sorted(i for run in runs for i in run) == list(range(len(texts)))
    assert [run.tolist() for run in toxicity._runs(pa.array([], pa.string()))] == [[]]


def test_archived_pages_of_any_size_and_id(spark, tmp_path, monkeypatch):
    """One archive that several tasks read, one of another writer, and pages with odd ids."""
    noise = [os.urandom(30_000).hex() for _ in range(40)]
    rows = [(i - 20, f"u{i}", html, "x") for i, html in enumerate([*noise, noise[3], None, "", "a\x00b"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_id string").coalesce(1)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        found = {r.page_id: r for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == len(rows)
    last = {html or "": page_id for page_id, _, html, _ in rows}
    for page_id, _, html, _ in rows:
        data, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row.refers_to == (None if last[html or ""] == page_id else last[html or ""])
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    foreign = tmp_path / "foreign"
    foreign.mkdir()
    headers = {"WARC-Type": "response", "WARC-Target-URI": "u", "WARC-Payload-Digest": f"sha1:{warc.digest(b'block')}", "X-Payload-Length": "5"}
    (foreign / "one.warc").write_bytes(b"".join(warc.pack({**headers, "WARC-Record-ID": f"<urn:page:{i}>"}, b"block") for i in range(3)))
    assert [r.record_id for r in warc.read_archives(spark, str(foreign)).collect()] == ["0", "1", "2"]


def test_words_are_broken_by_line_breaks_only():
    top = html_text.parse("data<wbr>base<br>next<img src=x>one")
    assert html_text.text_of(top, {id(node) for node in html_text.nodes_of(top)}) == "database nextone"


def test_rows_that_share_an_id_are_one_document(spark):
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (2, LONG), (3, "other")], "doc_id long, text string")
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(docs).collect()} == {0}
    docs = docs.union(spark.createDataFrame([(5, LONG)], docs.schema))
    assert sorted((r.doc_id, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()) == [(1, 1), (1, 1), (2, 1), (3, 0), (5, 0)]


def test_mix_leaves_short_documents_out_for_a_long_one(spark):
    """With every document in once, no second copy of the long one would fit."""
    rows = [(i, "w " * 62, "ab"[i % 2]) for i in range(480)] + [(1000, "w " * 30_002, "a")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in mix.groupBy("target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("copies")).collect():
        assert row.taken == pytest.approx(row.target, abs=62) and row.copies == 2
