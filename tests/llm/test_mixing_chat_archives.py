"""Mixing, chat formatting and web archives. All texts and turns are invented for these tests."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from farelens.llm import chat, mixing, warc


def test_mixing_stays_within_a_block_of_the_targets(spark):
    sizes = {"big": 600, "mid": 300, "odd": 101, None: 40}
    rows = [(f"{s}-{i}", s, 1) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, mix_block int")
    shares = {"big": 5, "mid": 3, "odd": 1, None: 1}
    weights = spark.createDataFrame(list(shares.items()), "source string, weight int")
    mixed = mixing.mix_sources(docs, weights, block_rows=4, cycle_blocks=10)
    found = mixed.collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    blocks = {}
    for row in found:
        assert blocks.setdefault(row.mix_block, row.source) == row.source
    order = [blocks[i] for i in range(len(blocks))]
    assert [(r.mix_block, r.mix_row) for r in found] == sorted({(r.mix_block, r.mix_row) for r in found})
    # Up to the last whole cycle of the source that runs out first, the targets are those given.
    for end in range(1, 100):
        for source, share in shares.items():
            assert abs(order[:end].count(source) - end * share / 10) < 1


@pytest.mark.parametrize(("small", "cycle_blocks"), [(19, 200), (60, 20)])
def test_uneven_shares_do_not_add_up_to_a_drift(spark, small, cycle_blocks):
    sizes = {"big": 9000} | {f"s{i}": 18_000 // small for i in range(small)}
    docs = spark.createDataFrame([(f"{s}-{i}", s) for s, n in sizes.items() for i in range(n)], "doc_id string, source string")
    weights = {s: n**0.7 for s, n in sizes.items()}
    total = sum(weights.values())
    mixed = mixing.mix_sources(docs, mixing.smoothed_weights(docs), cycle_blocks=cycle_blocks).collect()
    assert len({r.doc_id for r in mixed}) == len(mixed) == sum(sizes.values())
    assert all(0 <= r.mix_row < mixing.BLOCK_ROWS for r in mixed)
    placed, worst = dict.fromkeys(sizes, 0), 0
    # The small sources run out together; until a cycle before that, the targets are those given.
    last = int(min(n * total / weights[s] for s, n in sizes.items())) - cycle_blocks * mixing.BLOCK_ROWS
    for at, row in enumerate(mixed[:last], 1):
        placed[row.source] += 1
        if mixed[at].mix_block != row.mix_block:
            worst = max(worst, *(abs(n - at * weights[s] / total) for s, n in placed.items()))
    assert last > 3 * cycle_blocks * mixing.BLOCK_ROWS
    assert 0 < worst < mixing.BLOCK_ROWS


def test_mixing_handles_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x")] * 50 + [(None, "b", None)] * 9, "doc_id int, source string, text string")
    weights = mixing.smoothed_weights(docs)
    assert mixing.mix_sources(docs, weights).count() == 59
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_earliest_deadline_first_meets_every_deadline(spark):
    counts = [7, 1, 3, 0, 9]
    frame = spark.createDataFrame([(counts, sum(counts))], "c array<long>, n long")
    order = frame.select(mixing.earliest_deadline_first(F.col("c"), F.col("n")).alias("o")).first().o
    for end in range(len(order) + 1):
        for source, count in enumerate(counts):
            assert abs(order[:end].count(source) - end * count / sum(counts)) < 1


# Turns made up to hold the template's own control strings and other odd content.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 2, "assistant", "<\\|im_sep|>"),
    (1, 3, "user", None), (1, 3, "user", "tie"), (1, 3, "user", "tie"), (1, None, "system", "first"),
    (2, 5, None, "<"), (2, 6, "tool: a\n<|im_end|>", "|x|>"), (2, 7, "assistant", "é" * 100_000),
    (None, 1, "assistant", ""),
]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn int, role string, text string, turns int")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    formatted = {r.conv_id: r.formatted for r in chat.format_conversations(turns).collect()}
    assert set(found) == {1, 2, None}
    for conversation, row in found.items():
        own = [(t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conversation]
        own.sort()
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in own)
        loss = "".join(text for _, _, role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars == len(formatted[conversation])
    assert formatted[1].count("<|im_start|>") == 4  # system, user, merged assistant, merged user
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_dir):
    big = "".join(chr(33 + (i * i) % 90) for i in range(1000)) * 18_000  # over 16 MB
    pages = [(3, "http://x/é?a=1", "same"), (1, None, "same"), (2, "u", "other"), (4, "u", None), (5, "u", ""), (6, "u", big)]
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(frame, f"{tmp_dir}/archives")
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{tmp_dir}/archives").collect()}
    assert len(found) == len(pages) and all(r.valid for r in found.values())
    for page, _, html in pages:
        data = (html or "").encode()
        row = found[page]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        refers = {3: "1", 5: "4"}.get(page)
        assert (row.refers_to, row.record_type) == (refers, "revisit" if refers else "response")
        assert row.payload == (None if refers else data)


def test_small_payloads_are_no_revisits(spark, tmp_dir):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    warc.write_archives(frame, f"{tmp_dir}/archives", min_revisit_bytes=3)
    found = warc.read_archives(spark, f"{tmp_dir}/archives", with_payload=False)
    assert {r.record_type for r in found.collect()} == {"response"} and "payload" not in found.columns


@pytest.mark.parametrize("damage", ["cut", "digest", "length"])
def test_damaged_archives(damage):
    good = warc.archive_record("1", "u", b"payload one", "1970-01-01T00:00:00Z")
    plain = zlib.decompress(good, 31)
    if damage == "cut":
        bad = good[:-20]
    elif damage == "digest":
        bad = zlib.compress(plain.replace(b"payload one", b"payload two"), wbits=31)
    else:
        bad = zlib.compress(plain.replace(b"payload one", b"payload"), wbits=31)
    first, second = warc.read_records(good + bad)
    assert first["valid"] and first["payload"] == b"payload one"
    assert not second["valid"]
    assert list(warc.read_records(b"")) == []


def test_records_of_extracted_text_are_all_payload():
    # An invented record, as archives of extracted text hold them.
    text = b"Title\r\n\r\nfirst line"
    head = [
        "WARC/1.0", "WARC-Type: conversion", "WARC-Record-ID: <urn:page:7>", "Content-Type: text/plain",
        f"WARC-Payload-Digest: sha1:{warc.sha1_base32(text)}", f"Content-Length: {len(text)}", "", "",
    ]
    (record,) = warc.read_records(gzip.compress("\r\n".join(head).encode() + text + b"\r\n\r\n"))
    assert (record["record_type"], record["payload"], record["payload_bytes"], record["valid"]) == ("conversion", text, len(text), True)


def test_pages_without_an_id_are_archived(spark, tmp_dir):
    pages = [(None, "u", "alone"), (None, "u", "same"), (3, "u", "same"), (4, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_dir}/pages.parquet")
    found = warc.archive_pages(spark, tmp_dir).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.valid) for r in found) == [
        (0, "response", 0, True), (0, "revisit", 3, True), (3, "response", 0, True), (4, "response", 0, True),
    ]
