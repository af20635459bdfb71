"""Bounded memory on long inputs, rows without usable ids, cut passages, and what the corpus pipeline keeps.

All texts are invented for these tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest

import corpus_pipeline
from farelens.llm import decontamination, exact_dedup, language, near_duplicates, toxicity
from farelens.llm.components import connected_components


def test_filters_are_smaller_than_their_fingerprints():
    draw = np.random.default_rng(3)
    for bits, size in ((60, 100_000), (57, 20_000), (8, 40), (40, 0)):
        values = np.unique(draw.integers(0, 1 << bits, size).astype(np.uint64))
        counts = draw.choice([1] * 20 + [2, 1 << 40], len(values))
        packed = exact_dedup.QuotientFilter.build(values, counts, bits).packed()
        found = exact_dedup.QuotientFilter.unpacked(**packed).items()
        assert [x.tolist() for x in found] == [values.tolist(), counts.tolist()]
    values = np.unique(draw.integers(0, 1 << 60, 100_000).astype(np.uint64))
    packed = exact_dedup.QuotientFilter.build(values, np.ones(len(values), np.int64), 60).packed()
    assert sum(len(part) for part in packed.values() if isinstance(part, bytes)) < 8 * len(values)


def test_profiles_of_many_different_trigrams(monkeypatch):
    draw = random.Random(9)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (3000, 50, 0)] + ["plain words"]
    whole = language.profiles(texts)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 100)
    for one, other in zip(whole, language.profiles(texts), strict=True):
        assert one.tolist() == other.tolist()


def test_a_very_long_text_takes_bounded_memory():
    points = np.random.default_rng(1).integers(0x4E00, 0x9000, 1_000_000).astype("<u4")
    text = points.tobytes().decode("utf-32-le")
    language.profiles(["warm up"])
    tracemalloc.start()
    language.profiles([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6


def test_components_around_hubs(spark):
    links = [(0, i) for i in range(1, 300)] + [(999, i) for i in range(400, 700)] + [(999, 1000), (1000, 2000), (299, 2000)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert set(found.values()) == {0} and len(found) == 603


@pytest.mark.parametrize("ids", [[None, None, None], [4, 4, 4], [None, 4, 4]])
def test_near_copies_without_ids_of_their_own_leave_one(spark, ids):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"end{n}"])) for n, i in enumerate(ids)] + [(9, "something else"), (None, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(1 for r in left if r.text and r.text.startswith("w0")) == 1 and len(left) == 3


def test_benchmark_passages_are_cut_out(spark):
    passage = " ".join(f"B{i}" for i in range(20))
    filler = " ".join(f"f{i}" for i in range(30))
    texts = {
        1: f"{filler}, {passage}! {filler}", 2: filler, 3: None, 4: passage + " and more", 5: "",
        6: f"{filler} {' '.join(f'b{i}' for i in range(13))} {filler}",
    }
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], "doc_id long, text string, `n.words` string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = decontamination.cut_benchmark_passages(docs, benchmark, min_words=14)
    assert left.columns == docs.columns
    found = {r.doc_id: r.text for r in left.collect()}
    # The fourth is benchmark text for the most part; the sixth has a passage below the least length.
    assert found == {1: f"{filler}, ! {filler}", 2: filler, 3: None, 5: "", 6: texts[6]}
    assert "b5" not in {r.doc_id: r.text for r in decontamination.cut_benchmark_passages(docs, benchmark).collect()}[6]


def test_reported_items_and_folds(spark, tmp_dir):
    passages = {str(n): " ".join(f"{c}{i}" for i in range(13)) for n, c in ((10, "p"), (9, "q"))}
    texts = ["nothing here", None, passages["9"] + " x " + passages["10"], passages["10"]]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    spark.createDataFrame(list(passages.items()), "item_id string, text string").write.parquet(os.path.join(tmp_dir, "benchmark.parquet"))
    found = decontamination.label_document_contamination(spark, tmp_dir).orderBy("doc_id").collect()
    assert [r.n_items for r in found] == [0, 0, 2, 1]
    assert [r.items_sha256 for r in found] == [hashlib.sha256(x).hexdigest() for x in (b"", b"", b"10,9", b"10")]
    folds = {r.doc_id: r.held_out for r in language.label_document_languages(spark, tmp_dir).collect()}
    assert folds == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(4)}
    marked = docs.select("doc_id", toxicity.held_out().alias("held_out")).collect()
    assert {r.doc_id: r.held_out for r in marked} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(4)}


def test_pipeline_keeps_clean_documents_once(spark, sf_tiny):
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).collect()}
    kept = corpus_pipeline.run(spark, sf_tiny).collect()
    assert len({r.doc_id for r in kept}) == len(kept) and all(docs[r.doc_id] == r.text for r in kept)
    # Each stage's own verdict on all documents tells which ones had to go.
    toxic = {r.doc_id for r in toxicity.label_document_toxicity(spark, sf_tiny).collect() if r.predicted}
    unfit = {r.doc_id for r in decontamination.label_document_contamination(spark, sf_tiny).collect() if r.contaminated}
    classes = {r.doc_id: r.class_id for r in near_duplicates.label_document_near_duplicates(spark, sf_tiny).collect()}
    ids = {r.doc_id for r in kept}
    assert toxic and unfit and not ids & (toxic | unfit)
    spaceless = [re.sub(r"[\x20\x09-\x0D]", "", docs[i] or "") for i in ids]
    assert len(set(spaceless)) == len(spaceless)
    assert len({classes[i] for i in ids}) == len(ids)
    # A group without toxic or benchmark text loses none but its copies.
    touched = {classes[i] for i in toxic | unfit}
    blank = {i for i, t in docs.items() if not (t or "").strip()}
    assert {c for i, c in classes.items() if i not in blank} - touched <= {classes[i] for i in ids}
