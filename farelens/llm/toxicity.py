"""Toxicity scores learnt by weak supervision.

Many voters, each a lexicon word or a word-beginning pattern, say whether a text looks
toxic. A generative label model estimates how accurate each voter is and how far
voters repeat one another, and turns their votes into posterior labels. A linear
classifier trained on those labels scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.columns import add_from_text, quoted, text_slices
from farelens.llm.words import hash_words, text_of_each
from farelens.session import settled
from farelens.sources.tables import table_path

TRAINING_TEXTS = 10_000
THRESHOLD = 0.3
#: Insults that vote from the start; more voters are found in the labelled texts.
LEXICON = (
    "clown", "disgusting", "dumb", "filth", "fool", "garbage", "idiot", "imbecile", "loser",
    "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
_BEGINNINGS = (4, 5, 6)
_VOTERS = 96
_FEATURES = 1024


class ToxicityModel(NamedTuple):
    features: np.ndarray  # ascending hashes of words and word beginnings
    weights: np.ndarray
    bias: float


def _present(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct (text number, feature hash) pairs; with ``known``, of those features alone."""
    words = hash_words(texts, _BEGINNINGS)
    owner = text_of_each(words.bounds)
    owners, found = [], []
    for kind in (words.hashes, *words.prefixes):
        hashes = (kind >> np.uint64(32)).astype(np.uint32)
        if known is None:
            owners.append(owner)
            found.append(hashes)
            continue
        at = np.searchsorted(known, hashes)
        at[at == len(known)] = 0
        hit = np.flatnonzero(known[at] == hashes) if len(known) else np.zeros(0, np.int64)
        owners.append(owner[hit])
        found.append(at[hit].astype(np.uint32))
    pairs = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(32)) | np.concatenate(found))
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), len(texts)


def posterior_labels(votes: np.ndarray, start: np.ndarray, trust: float = 0.98, rounds: int = 20) -> np.ndarray:
    """Probability of label 1 per text, from a 0/1 vote matrix and given labels.

    Expectation maximisation over a two-class model. ``start`` holds the given labels,
    which count as one more voter that is right with probability ``trust``. Voters that
    agree within a class more than independent ones would share their weight.
    """
    votes = votes.astype(np.float64)
    given = np.where(start > 0.5, 1, -1) * np.log(trust / (1 - trust))
    posterior = np.clip(start.astype(np.float64), 0.02, 0.98)
    for _ in range(rounds):
        rates, shared = [], np.zeros((votes.shape[1],) * 2)
        for weight in (posterior, 1 - posterior):
            rate = (weight @ votes + 0.1) / (weight.sum() + 1)
            centred = (votes - rate) * np.sqrt(weight)[:, None]
            cover = centred.T @ centred
            spread = np.sqrt(np.maximum(np.diag(cover), 1e-9))
            shared = np.maximum(shared, cover / np.outer(spread, spread))
            rates.append(rate)
        np.fill_diagonal(shared, 0)
        share = 1 / (1 + np.where(shared > 0.1, shared, 0).sum(axis=0))
        toxic, clean = rates
        evidence = votes @ (share * np.log(toxic / clean)) + (1 - votes) @ (share * np.log((1 - toxic) / (1 - clean)))
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        logit = np.log(prior / (1 - prior)) + given + evidence
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _fit_linear(matrix: np.ndarray, labels: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression on soft labels by adaptive gradient steps; the last weight is the bias."""
    matrix = np.hstack([matrix, np.ones((len(matrix), 1), np.float32)])
    weights, first, second = (np.zeros(matrix.shape[1], np.float32) for _ in range(3))
    weights[-1] = np.log(max(labels.mean(), 1e-4) / max(1 - labels.mean(), 1e-4))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30))) - labels
        slope = matrix.T @ error.astype(np.float32) / len(labels) + penalty * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights = weights - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return weights


def _telling_features(rows: DataFrame) -> np.ndarray:
    """Hashes of the features most typical of toxic texts, the most telling first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, found, _ = _present(part.column(0))
                toxic = part.column(1).to_numpy()[owner] > 0.5
                hashes, place = np.unique(found, return_inverse=True)
                counts = [np.bincount(place[chosen], minlength=len(hashes)) for chosen in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.astype(np.int64)), *(pa.array(c) for c in counts)], ["feature", "toxic", "clean"]
                )

    totals = rows.agg(F.sum((F.col("label") > 0.5).cast("long")).alias("t"), F.count("label").alias("n")).first()
    n_toxic, n_clean = totals.t or 0, totals.n - (totals.t or 0)
    counted = rows.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature")
    lift = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    best = (
        counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("feature", (lift * F.sqrt("toxic")).alias("strength"))
        .where("strength > 0").orderBy(F.desc("strength"), "feature").limit(_FEATURES)
    )
    return np.array([r.feature for r in best.collect()], np.uint32)


def training_texts(labelled: DataFrame, text: str, label: str, max_texts: int) -> DataFrame:
    """About ``max_texts`` different labelled texts at most, as (text, label), written once.

    They are chosen by a hash, and copies count once, so however often a text is repeated
    the sample keeps its bound.
    """
    rows = labelled.select(
        F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"), F.col(quoted(label)).cast("double").alias("label")
    ).where("label is not null")
    share = min(1.0, max_texts / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return settled(chosen.dropDuplicates(), "toxicity-training")


def learn_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_texts: int = TRAINING_TEXTS,
    lexicon: Sequence[str] = LEXICON,
) -> ToxicityModel:
    """A scoring model from labelled texts.

    Learns from about ``max_texts`` different texts with a label (all, if there are no
    more). Without any the model knows the lexicon alone.
    """
    rows = training_texts(labelled, text, label, max_texts)
    lexical = np.unique((hash_words(pa.array(list(lexicon), pa.string())).hashes >> np.uint64(32)).astype(np.uint32))
    telling = _telling_features(rows)
    features = np.unique(np.concatenate([lexical, telling]))
    voters = np.isin(features, np.concatenate([lexical, telling[:_VOTERS]]))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, found, n = _present(part.column(0), features)
                cuts = np.searchsorted(owner, np.arange(n + 1))
                lists = [found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(lists, pa.binary())], ["label", "found"])

    sample = rows.mapInArrow(votes, "label double, found binary").toPandas()
    if sample.empty:
        return ToxicityModel(lexical, np.full(len(lexical), 3.0, np.float32), -3.0)
    labels = (sample["label"].to_numpy() > 0.5).astype(np.float64)
    matrix = np.zeros((len(sample), len(features)), np.float32)
    for row, found in enumerate(sample["found"]):
        matrix[row, np.frombuffer(found, np.uint32)] = 1
    weights = _fit_linear(matrix, posterior_labels(matrix[:, voters], labels))
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
    keep_text: bool = True,
    drop_toxic: bool = False,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted``, 1 from ``threshold`` on.

    Every whole text is scored; null and empty texts get the model's base rate. Input
    columns with these names are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        owner, found, n = _present(texts, model.features)
        weights = model.weights[found] if len(found) else np.zeros(0, np.float32)
        total = model.bias + np.bincount(owner, weights=weights, minlength=n)
        score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    clean = (lambda values: pc.equal(values[1], 0)) if drop_toxic else None
    return add_from_text(docs, text, added, compute, keep_text, clean)


def held_out(key: str = "doc_id"):
    """A quarter of the documents, never learnt from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def learn_from_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model of the ``labels`` table, without the held-out documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    return learn_toxicity(docs.where(~held_out()).join(labels, "doc_id"))


def label_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return score_toxicity(rows, learn_from_tables(spark, tables_dir), keep_text=False)
