"""Joining texts whose sets of word n-grams are similar (Jaccard), with Bayesian pruning.

Texts with the same words are one class and are compared once. Classes that share a
band of MinHash values are candidates. The MinHash values of a candidate pair are
compared a few at a time; the pair is dropped as soon as the posterior probability
that it reaches the threshold falls below a tolerance. What remains is verified on
the n-gram sets themselves, so every reported link is exact.

Work and shuffles grow with the texts, not with the pairs: links leave a task only as
counts per text and as one link to the smallest text they lead to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.columns import add_from_text, quoted
from farelens.llm.components import connected_components
from farelens.llm.words import hash_words, mix, runs_of_words
from farelens.session import settled
from farelens.sources.tables import table_path

NGRAM_WORDS = 5
SIMILARITY = 0.8
TOLERANCE = 1e-6
BANDS, BAND_VALUES = 25, 5
_VALUES = BANDS * BAND_VALUES
_STEP = 25
_LOOSE, _CLOSE = 0.5, 0.7
_BLOCK = 4096
_CELLS = 1 << 22


@cache
def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(5).integers(0, 1 << 63, (2, _VALUES), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def minhash(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16-bit MinHash values, one row per text; a text without runs gets zeros."""
    out = np.zeros((len(bounds) - 1, _VALUES), np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        starts = bounds[filled]
        for k, (factor, shift) in enumerate(zip(*_hash_family(), strict=True)):
            low = np.minimum.reduceat(runs * factor + shift, starts)
            out[filled, k] = (mix(low) >> np.uint64(48)).astype(np.uint16)
    return out


@cache
def fewest_matches(compared: int, similarity: float, tolerance: float) -> int:
    """The fewest equal values, of ``compared``, with which a pair stays a candidate.

    From a uniform prior the posterior of the similarity is Beta(m + 1, n - m + 1), and
    the chance that it reaches the threshold is a binomial sum.
    """
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        if chance >= tolerance:
            return matches
    return compared


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _VALUES)


def _text_classes(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(id, row, words) per document, and (node, members, signature) per class of equal word sequences."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = hash_words(texts)
        runs, bounds = runs_of_words(words, NGRAM_WORDS)
        counts = np.diff(words.bounds)
        place = (np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], counts)).astype(np.uint64)
        sums = []
        for salt in (0x9E3779B1, 0x85EBCA77):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + mix(place * np.uint64(salt) + np.uint64(1))))])
            sums.append((total[words.bounds[1:]] - total[words.bounds[:-1]]).astype(np.uint64))
        digest = [b"" if n == 0 else a.tobytes() + b.tobytes() for a, b, n in zip(*sums, counts, strict=True)]
        signatures = [row.tobytes() for row in minhash(runs, bounds)]
        return [pa.array(digest, pa.binary()), pa.array(signatures, pa.binary())]

    added = [T.StructField("words", T.BinaryType()), T.StructField("signature", T.BinaryType())]
    rows = docs.select(F.col(quoted(key)).alias("id"), F.col(quoted(text)).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    signed = settled(add_from_text(rows, "text", added, compute, keep_text=False), "text-signatures")
    classes = (
        signed.where("length(words) > 0")
        .groupBy("words")
        .agg(
            F.min("row").alias("node"), F.count(F.lit(1)).alias("members"),
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
            F.min("signature").alias("signature"),
        )
    )
    return signed.select("id", "row", "words"), settled(classes, "text-classes")


def _bands(classes: DataFrame) -> DataFrame:
    """(bucket, node): texts with an equal band of MinHash values share a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bands = _signatures(batch.column(1)).reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
            bucket = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
            for k in range(BAND_VALUES):
                bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
            nodes = np.repeat(batch.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.reshape(-1).view(np.int64)), pa.array(nodes)], ["bucket", "node"]
            )

    return classes.select("node", "signature").mapInArrow(run, "bucket long, node long")


def _closeness(pairs: DataFrame) -> DataFrame:
    """Of pairs (node, leader) with both signatures: whether loosely linked, and whether close."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            equal = (_signatures(batch.column(2)) == _signatures(batch.column(3))).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1),
                    pa.array(equal >= fewest_matches(_VALUES, _LOOSE, TOLERANCE)),
                    pa.array(equal >= ceil(_VALUES * (_CLOSE + 0.12))),
                ],
                ["node", "leader", "linked", "close"],
            )

    return pairs.mapInArrow(run, "node long, leader long, linked boolean, close boolean")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """(node, root): every pair of texts that shares a bucket and may be similar has one root.

    In each bucket all texts are compared with one leader. Those close to it (0.7) need
    no more comparisons there: by the triangle inequality any text that is similar to
    them (0.8) has at least 0.5 with the leader and was linked to it as well. The others
    choose a new leader; after two such passes what is left of a bucket is linked as it is.
    """
    members = _bands(classes)
    links = None
    signatures = classes.select("node", "signature")
    for last in (False, False, True):
        led = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
        members = settled(members.join(led.drop("n"), "bucket").where("node <> leader"), "bucket-members")
        pairs = members.select("node", "leader").distinct()
        if last:
            found = pairs
        else:
            signed = pairs.join(signatures, "node").join(
                signatures.select(F.col("node").alias("leader"), F.col("signature").alias("other")), "leader"
            )
            compared = settled(_closeness(signed.select("node", "leader", "signature", "other")), "leader-comparisons")
            found = compared.where("linked").select("node", "leader")
            members = members.join(compared.where("close"), ["node", "leader"], "left_anti").drop("leader")
        links = found if links is None else links.union(found)
    return connected_components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))


def _links_between(
    signatures: tuple[np.ndarray, np.ndarray], runs: tuple[list[np.ndarray], list[np.ndarray]], similarity: float
) -> np.ndarray:
    """Boolean matrix of the pairs (one of the first texts, one of the second) that are similar."""
    first, second = (np.ascontiguousarray(s.T) for s in signatures)
    alive = np.ones((first.shape[1], second.shape[1]), bool)
    matches = np.zeros(alive.shape, np.uint8)
    for start in range(0, _VALUES, _STEP):
        for k in range(start, start + _STEP):
            matches += first[k][:, None] == second[k][None, :]
        alive &= matches >= fewest_matches(start + _STEP, similarity, TOLERANCE)
        if not alive.any():
            return alive
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    sizes = [np.array([len(side[i]) for i in part]) for side, part in zip(runs, (rows, columns), strict=True)]
    sides = [np.concatenate([side[i] for i in part]) for side, part in zip(runs, (rows, columns), strict=True)]
    common = np.intersect1d(*sides)
    shared = np.zeros((len(rows), len(columns)), np.float32)
    width = max(1, _CELLS // (len(rows) + len(columns)))
    places = [np.searchsorted(common, side) for side in sides]
    owners = [np.repeat(np.arange(len(size)), size) for size in sizes]
    for at, side in zip(places, sides, strict=True):
        at[at == len(common)] = 0
        at[common[at] != side if len(common) else slice(None)] = -1
    for low in range(0, len(common), width):
        high = min(low + width, len(common))
        parts = []
        for at, owner, size in zip(places, owners, sizes, strict=True):
            inside = (at >= low) & (at < high)
            part = np.zeros((len(size), high - low), np.float32)
            part[owner[inside], at[inside] - low] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    alive[np.ix_(rows, columns)] &= shared >= similarity * union - 1e-3
    return alive


def _verify(similarity: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["node", "block"]).sort_values("node")
        pair = [group[group["block"] == group[side].iloc[0]] for side in ("low", "high")]
        same = group["low"].iloc[0] == group["high"].iloc[0]
        empty = pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        if len(pair[0]) < 1 + same or not len(pair[1]):
            return empty
        nodes = [p["node"].to_numpy() for p in pair]
        members = [p["members"].to_numpy() for p in pair]
        signatures = [np.frombuffer(b"".join(p["signature"]), np.uint16).reshape(-1, _VALUES) for p in pair]
        runs = [[np.frombuffer(r, np.uint64) for r in p["runs"]] for p in pair]
        linked = np.zeros((len(nodes[0]), len(nodes[1])), bool)
        step = max(1, _CELLS // len(nodes[1]))
        for start in range(0, len(nodes[0]), step):
            part = slice(start, start + step)
            linked[part] = _links_between((signatures[0][part], signatures[1]), (runs[0][part], runs[1]), similarity)
        if same:
            np.fill_diagonal(linked, False)
        counts = [linked @ members[1], members[0] @ linked]
        # The smallest text that each one leads to within these blocks.
        roots = [nodes[0].copy(), nodes[1].copy()]
        far = np.iinfo(np.int64).max
        changed = True
        while changed:
            changed = False
            for here, there, matrix in ((0, 1, linked), (1, 0, linked.T)):
                for start in range(0, len(roots[here]), step):
                    part = slice(start, start + step)
                    best = np.where(matrix[part], roots[there], far).min(axis=1, initial=far)
                    better = np.minimum(roots[here][part], best)
                    changed |= bool((better < roots[here][part]).any())
                    roots[here][part] = better
            if same:
                roots[0] = roots[1] = np.minimum(*roots)
        sides = (0,) if same else (0, 1)
        out = pd.DataFrame({
            "node": np.concatenate([nodes[s] for s in sides]),
            "links": np.concatenate([counts[s] for s in sides]),
            "root": np.concatenate([roots[s] for s in sides]),
        })
        return out[out["links"] > 0]

    return run


def _with_runs(texts: DataFrame) -> DataFrame:
    """Replaces the text by ``runs``, its distinct n-gram hashes in ascending order."""

    def compute(values: pa.Array) -> list[pa.Array]:
        runs, bounds = runs_of_words(hash_words(values), NGRAM_WORDS)
        lists = [np.unique(runs[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return [pa.array(lists, pa.binary())]

    return add_from_text(texts, "text", [T.StructField("runs", T.BinaryType())], compute, keep_text=False)


def _label_rows(docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """(id, row, words, node, members, links, class_id, kept_row, class_size) for every document."""
    rows, classes = _text_classes(docs, key, text)
    groups = settled(_candidate_groups(classes), "candidate-groups")
    blocks = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"))
    grouped = groups.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = settled(grouped.join(classes.select("node", "members", "signature"), "node"), "candidate-texts")
    texts = docs.select(F.xxhash64(F.col(quoted(key)), F.col(quoted(text))).alias("node"), F.col(quoted(text)).alias("text"))
    # Texts are moved as they are, since their n-gram hashes are larger, and by the same join at every size.
    # A row that is repeated whole is one text.
    known = _with_runs(texts.join(members.hint("merge"), "node").dropDuplicates(["node"]))
    # A large group is verified block against block, each pair of blocks in a task of its own.
    paired = known.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner"))
    found = settled(
        paired.select("root", "low", "high", "block", "node", "members", "signature", "runs")
        .groupBy("root", "low", "high")
        .applyInPandas(_verify(similarity), "node long, links long, root long"),
        "verified-links",
    )
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (
        classes.select("words", "node", "members", "first")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    names = placed.groupBy("root").agg(F.min("first").alias("kept"), F.sum("members").alias("class_size"))
    names = names.select("root", F.col("kept.id").alias("class_id"), F.col("kept.row").alias("kept_row"), "class_size")
    labelled = settled(placed.join(names, "root").drop("first"), "text-groups")
    return rows.join(labelled, "words", "left")


def label_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: its id, class_id, n_links, class_size and text_node.

    Documents are linked when the Jaccard similarity of their sets of five-word runs is
    at least ``similarity`` (0.8 or more); a text of one to four words is one run. A
    class is what links connect, named by its smallest id. ``n_links`` counts the
    document's own links, copies included; documents with equal ``text_node`` have the
    same words. Texts without words, null ones too, are alone. Whole texts are compared;
    ties and repeated rows are ordinary copies; other columns are ignored.
    """
    return _label_rows(docs, key, text, similarity).select(
        F.col("id").alias(key),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("members") - 1, F.col("members") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce("node", "row").alias("text_node"),
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The documents of which one per class stays, the one with the smallest id, in all their columns.

    A null id comes last, and of several texts with the smallest id one stays. Texts
    without words all stay. Rows with the same id and text are one document: they stay or go together.
    """
    labels = _label_rows(docs, key, text, similarity).where("class_size > 1 and row <> kept_row")
    dropped = settled(labels.select(F.col("row").alias("_row")).distinct(), "near-duplicates")
    marked = docs.withColumn("_row", F.xxhash64(F.col(quoted(key)), F.col(quoted(text))))
    return marked.join(dropped, "_row", "left_anti").drop("_row")


def label_document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes over the whole ``documents`` table."""
    return label_near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
