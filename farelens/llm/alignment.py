"""Aligning the tokens of two tokenizers over a corpus.

A byte-level BPE (A) and a piece model with byte fallback (B) cut the same text differently.
Where a token of each ends at the same byte the two are linked. Per pair of tokens, the
documents with such links are kept as compressed bitmaps: plane k holds the documents whose
number of links has bit k set. A pair's documents are the bits of all its planes together, its
links the planes' bits weighted by 1, 2, 4, ... The bitmaps then lead the pairs' corpus-wide
counts back to the documents.

Texts are cut at single spaces, where neither tokenizer has a token across, so that each
different piece is encoded about once per task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.columns import text_slices
from farelens.llm.word_counts import carried, restored
from farelens.session import settled
from farelens.sources.tables import table_path

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Documents of one bitmap, and the most links held in a task before they are written.
_BLOCK_BITS = 16
_HELD_LINKS = 4_000_000
_HELD_PIECES = 300_000
_HELD_CHARACTERS = 50_000_000
_BETWEEN_PIECES = re.compile(r"(?<=[^ ])(?= \S)")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ADDED = [*_COUNTS, "n_best", "count_sum", "groups_sha256"]


class Alignment(NamedTuple):
    documents: DataFrame
    pairs: DataFrame  # (a, b, n_docs, n_links, best)


def _byte_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Bytes of every token of a byte-level vocabulary.

    Printable Latin-1 characters stand for their own bytes, the others for the remaining
    bytes in order, from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in own]
    byte_of = {chr(byte): byte for byte in own} | {chr(0x100 + i): byte for i, byte in enumerate(rest)}
    found = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, number in vocabulary.items():
        found[number] = bytes(byte_of[c] for c in token)
    return found


def _piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]


class _Aligner:
    """Both tokenizers with the pieces aligned so far."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.a = tokenizers.Tokenizer.from_str(byte_model.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = _byte_tokens(json.loads(byte_model)["model"]["vocab"])
        self.bytes_b = _piece_tokens(self.b)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str] = []
        # Per piece: tokens of A, tokens of B, links, and whether both spell the piece.
        self.counts = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Aligns new pieces, each of which begins with a space."""
        if not pieces:
            return
        counts, links = [], []
        encoded = self.a.encode_batch_fast(pieces, add_special_tokens=False)
        for piece, left, right in zip(pieces, encoded, self.b.encode([p[1:] for p in pieces], num_threads=1), strict=True):
            groups, pairs = self._align(piece.encode(), left.ids, right)
            self.places[piece] = len(self.groups)
            self.characters += len(piece)
            self.groups.append(groups)
            counts.append((len(left.ids), len(right), len(pairs), bool(pairs)))
            links += pairs
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64)])
        self.links = np.concatenate([self.links, np.array(links, np.int64)])

    def _align(self, spelt: bytes, left: list[int], right: list[int]) -> tuple[str, list[int]]:
        """Groups as text, and the pairs that end them; nothing if a tokenizer changes the text."""
        size_a, size_b = self.bytes_a, self.bytes_b
        if b"".join([size_a[i] for i in left]) != spelt or b"".join([size_b[i] for i in right]) != spelt:
            return "", []
        groups, pairs = [], []
        from_a = from_b = i = j = 0
        end_a = end_b = 0
        while i < len(left):
            # The side that is behind takes its next token.
            end_a += len(size_a[left[i]])
            i += 1
            while end_b < end_a:
                end_b += len(size_b[right[j]])
                j += 1
            if end_a == end_b:
                groups.append(f"{','.join(map(str, left[from_a:i]))}|{','.join(map(str, right[from_b:j]))}")
                pairs.append(left[i - 1] << 32 | right[j - 1])
                from_a, from_b = i, j
        return ";".join(groups), pairs


@cache
def _aligner(byte_model: bytes, piece_model: bytes) -> _Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Aligner(byte_model, piece_model)


def _spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _align_texts(aligner: _Aligner, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Per text n_a, n_b and n_links and the digest of its groups; and all links as (text, pair)."""
    cut = [_BETWEEN_PIECES.split(f" {text}") if text else [] for text in texts]
    if len(aligner.places) > _HELD_PIECES or aligner.characters > _HELD_CHARACTERS:
        aligner.forget()
    aligner.learn([p for p in dict.fromkeys(p for pieces in cut for p in pieces) if p not in aligner.places])
    sizes = np.array([len(pieces) for pieces in cut], np.int64)
    places = np.fromiter((aligner.places[p] for pieces in cut for p in pieces), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    spelt = np.bincount(owner, weights=1 - aligner.counts[places, 3], minlength=len(texts)) == 0
    kept = spelt[owner]
    places, owner = places[kept], owner[kept]
    found = aligner.counts[places]
    counts = np.stack([np.bincount(owner, weights=found[:, k], minlength=len(texts)) for k in range(3)], axis=1)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    groups = aligner.groups
    digests = [
        sha256(";".join([groups[i] for i in places[low:high].tolist()]).encode()).hexdigest() if high > low else ""
        for low, high in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    starts = np.cumsum(aligner.counts[:, 2]) - aligner.counts[:, 2]
    links = _spread(aligner.links, starts[places], found[:, 2])
    return counts.astype(np.int64), digests, np.repeat(owner, found[:, 2]), links


def _bitmap(positions: np.ndarray) -> bytes:
    """Sorted 16-bit positions, or 65,536 bits where those are shorter."""
    if len(positions) * 2 < 1 << _BLOCK_BITS - 3:
        return positions.astype(np.uint16).tobytes()
    bits = np.zeros(1 << _BLOCK_BITS, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _positions(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < 1 << _BLOCK_BITS - 3:
        return np.frombuffer(bitmap, np.uint16)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _postings(rows: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """(block, a, b, planes) for every pair and block of rows; a row and pair occur once."""
    order = np.lexsort((rows, pairs, rows >> _BLOCK_BITS))
    rows, pairs, times = rows[order], pairs[order], times[order]
    blocks, places = rows >> _BLOCK_BITS, rows & (1 << _BLOCK_BITS) - 1
    borders = np.flatnonzero((np.diff(pairs) != 0) | (np.diff(blocks) != 0)) + 1
    for low, high in zip([0, *borders.tolist()], [*borders.tolist(), len(rows)], strict=True):
        part, count = places[low:high], times[low:high]
        planes = [_bitmap(part[count >> k & 1 == 1]) for k in range(int(count.max()).bit_length())]
        yield int(blocks[low]), int(pairs[low]) >> 32, int(pairs[low]) & 0xFFFFFFFF, planes


def _encoded(docs: DataFrame, text: str, byte_path: str, piece_path: str) -> DataFrame:
    """One row per document with its own counts, and one per posting; the others' columns are null."""
    with open(byte_path, "rb") as byte_file, open(piece_path, "rb") as piece_file:
        shared = docs.sparkSession.sparkContext.broadcast((byte_file.read(), piece_file.read()))
    rows = carried(docs, text)
    doc_type = rows.schema["doc"].dataType.simpleString()
    names = ["row", "doc", *_COUNTS, "groups_sha256", "block", "a", "b", "planes"]

    def posted(held: list[tuple[np.ndarray, ...]], doc: pa.DataType) -> pa.RecordBatch:
        found = list(_postings(*(np.concatenate(part) for part in zip(*held, strict=True))))
        block, a, b, planes = zip(*found, strict=True) if found else ((), (), (), ())
        empty = [pa.nulls(len(found), kind) for kind in (pa.int64(), doc, *[pa.int64()] * 4, pa.string())]
        own = [pa.array(block, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(planes, pa.list_(pa.binary()))]
        return pa.RecordBatch.from_arrays([*empty, *own], names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        held, links, doc = [], 0, None
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts, digests, owner, pairs = _align_texts(aligner, part.column(1).to_pylist())
                doc = part.column(2).type
                own = [pa.array(counts[:, k]) for k in (0, 1, 2, 2)]
                blank = [pa.nulls(len(part), kind) for kind in (*[pa.int64()] * 3, pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *own, pa.array(digests), *blank], names)
                order = np.lexsort((pairs, owner))
                pairs, owner = pairs[order], owner[order]
                first = np.flatnonzero(np.append(True, (np.diff(pairs) != 0) | (np.diff(owner) != 0))[: len(pairs)])
                times = np.diff(np.append(first, len(pairs)))
                held.append((part.column(0).to_numpy()[owner[first]], pairs[first], times))
                links += len(first)
                if links > _HELD_LINKS:
                    yield posted(held, doc)
                    held, links = [], 0
        if links:
            yield posted(held, doc)

    counts = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"row long, doc {doc_type}, {counts}, groups_sha256 string, block long, a long, b long, planes array<binary>"
    return settled(rows.mapInArrow(encode, schema), "aligned-texts")


def _pair_counts(postings: DataFrame) -> DataFrame:
    """(a, b, n_docs, n_links, best): best pairs have their B token's highest number of links."""

    def popcount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, links = [], []
            for planes in batch.column(2).to_pylist():
                found = [_positions(plane) for plane in planes]
                merged = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
                docs.append(len(merged))
                links.append(sum(len(plane) << k for k, plane in enumerate(found)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(docs), pa.array(links)], ["a", "b", "docs", "links"])

    counted = (
        postings.select("a", "b", "planes")
        .mapInArrow(popcount, "a long, b long, docs long, links long")
        .groupBy("a", "b")
        .agg(F.sum("docs").alias("n_docs"), F.sum("links").alias("n_links"))
    )
    highest = F.max("n_links").over(Window.partitionBy("b"))
    return settled(counted.withColumn("best", F.col("n_links") == highest), "aligned-pairs")


def _scores(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) of all documents with links, added up block by block."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, np.zeros((2, 1 << _BLOCK_BITS), np.int64)
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("block", "planes", "n_links", "best"))
            for at, planes, links, best in zip(*columns, strict=True):
                if at != block:
                    if block is not None:
                        yield told(block, sums)
                    block, sums = at, np.zeros_like(sums)
                for k, plane in enumerate(planes):
                    positions = _positions(plane)
                    sums[1, positions] += links << k
                    if best:
                        sums[0, positions] += 1 << k
        if block is not None:
            yield told(block, sums)

    def told(block: int, sums: np.ndarray) -> pa.RecordBatch:
        found = np.flatnonzero(sums[1])
        rows = pa.array((block << _BLOCK_BITS) + found)
        return pa.RecordBatch.from_arrays([rows, *(pa.array(s[found]) for s in sums)], ["row", "n_best", "count_sum"])

    joined = postings.select("block", "a", "b", "planes").join(pairs, ["a", "b"]).select("block", "planes", "n_links", "best")
    return joined.repartition("block").sortWithinPartitions("block").mapInArrow(add, "row long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text") -> Alignment:
    """Links between the tokens of two tokenizers over all whole texts.

    ``documents`` are the rows of ``docs`` without the text but with their numbers of tokens,
    groups and links; ``n_best``, links whose pair is the most frequent of its B token;
    ``count_sum``, the corpus-wide counts summed over the links; and a digest of the groups.
    Null and empty texts, and those that a tokenizer doesn't reproduce byte for byte, have no
    tokens: zeros and an empty digest. Input columns with these names are replaced. Special
    tokens written in a text are plain text. ``pairs`` has the counts of every linked pair.
    """
    found = _encoded(docs, text, byte_path, piece_path)
    postings = found.where("block is not null")
    pairs = _pair_counts(postings)
    rows = found.where("block is null").join(_scores(postings, pairs), "row", "left")
    sums = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    documents = rows.select(*restored(docs, text, _ADDED), *_COUNTS, *sums, "groups_sha256")
    return Alignment(documents, pairs)


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of every document; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return align_tokenizers(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)).documents
