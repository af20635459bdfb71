"""Scoring whole texts with a recurrent language model learnt from the corpus.

Every different word of the training texts is counted, however many there are. The most
frequent ones are the vocabulary of a gated recurrent network; all others share one of its
symbols, and their own counts tell them apart. So each word of a text has a probability,
given all words before it, and a text's score is the sum of their logarithms.

Counts stay a distributed table. Only the most frequent words (``FREQUENT_WORDS`` of at most
64 bytes) are sent to the tasks; the rest of a text's words meets the table in a join.
"""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.columns import quoted, text_slices
from farelens.llm.recurrent import Recurrent
from farelens.llm.word_counts import carried, count_words, restored
from farelens.session import settled
from farelens.sources.tables import table_path

NETWORK_WORDS = 2048
FREQUENT_WORDS = 1 << 18
STARTING_TEXTS = 4096
_WORKERS = 8
_STARTING_RATES = (0.02, 0.02)
_RATE = 0.006
_WEIGHED = "seen long, weights binary"
# The end of a text is counted as a word of its own.
_END = b""
_ADDED = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
_SCORED = "row long, doc {doc}, n long, known long, counted double, model double, others long, tail map<string, long>"


class WordModel(NamedTuple):
    counts: DataFrame  # (word, n) of all training texts
    tokens: int
    distinct: int
    texts: int
    frequent: dict[bytes, int]  # the most frequent words, numbered by frequency
    frequent_counts: np.ndarray
    network: Recurrent


def words_of(text: str) -> list[bytes]:
    """Words between white space, with A to Z in lower case."""
    return text.encode().lower().split()


def _most_frequent(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """The words above the lowest count that at most ``most`` words reach, found without sorting them all."""
    level = F.floor(F.log2("n") * 64)
    short = counts.where((F.octet_length("word") <= 64) & (F.col("word") != ""))
    levels = short.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect()
    lowest, held = None, 0
    for row in sorted(levels, reverse=True):
        held += row.words
        if held > most:
            break
        lowest = row.level
    if lowest is None:
        return []
    found = short.where(level >= lowest).toArrow()
    return sorted(zip(*(column.to_pylist() for column in found.columns), strict=True), key=lambda pair: (-pair[1], pair[0]))


def _packed(weights: dict[str, np.ndarray]) -> bytes:
    file = io.BytesIO()
    np.savez(file, **weights)
    return file.getvalue()


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as stored:
        return dict(stored)


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of trained weights, each counting by the words it has seen; holds one set at a time."""
    total, sums = 0, {}
    for batch in batches:
        for seen, weights in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            total += seen
            for name, value in _unpacked(weights.as_py()).items():
                sums[name] = sums.get(name, 0) + value.astype(np.float64) * seen
    if total:
        mean = {name: (value / total).astype(np.float32) for name, value in sums.items()}
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([_packed(mean)], pa.binary())], ["seen", "weights"])


def _train(network: Recurrent, words: dict[bytes, int], texts: DataFrame, rate: float, n_lanes: int = 128) -> Recurrent:
    """Trains copies of the network side by side, each on its share of the texts, and averages them."""
    n_words = network.n_words
    shared = texts.sparkSession.sparkContext.broadcast((words, network.weights))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights = shared.value
        copy = Recurrent(n_words, {name: value.copy() for name, value in weights.items()})
        found = (words_of(text.as_py()) for batch in batches for text in batch.column(0))
        symbols = (np.fromiter(map(numbers.get, text, repeat(n_words)), np.int64, len(text)) for text in found)
        if seen := copy.train(symbols, rate, n_lanes):
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([_packed(copy.weights)])], ["seen", "weights"])

    trained = settled(texts.mapInArrow(train, _WEIGHED), "trained-networks")
    # Averaged in steps, so that no task reads all of them.
    for n_tasks in (16, 1):
        trained = trained.mapInArrow(_average, _WEIGHED).repartition(n_tasks)
    mean = trained.mapInArrow(_average, _WEIGHED).first()
    return network if mean is None else Recurrent(n_words, _unpacked(mean.weights))


def learn_word_model(
    training: DataFrame,
    text: str = "text",
    network_words: int = NETWORK_WORDS,
    starting_texts: int = STARTING_TEXTS,
) -> WordModel:
    """Counts all words of the training texts and trains the network.

    Counts and weights come from every text. The network first learns quickly from about
    ``starting_texts`` different ones, chosen by a hash, and then goes through all of them.
    Null texts are empty. Without any training text all texts get the score 0 per word.
    """
    texts = training.select(F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    counts = settled(count_words(texts, "text", lambda t: [*words_of(t), _END]), "word-counts")
    totals = counts.agg(F.sum("n"), F.count("n"), F.sum(F.when(F.col("word") == "", F.col("n")))).first()
    tokens, distinct, ends = (value or 0 for value in totals)
    found = _most_frequent(counts, FREQUENT_WORDS)
    frequent = {word.encode(): number for number, (word, _) in enumerate(found)}
    frequent_counts = np.array([n for _, n in found], np.float64)
    inner = frequent_counts[:network_words]
    network = Recurrent.fresh(inner, tokens - ends - inner.sum(), ends)
    numbers = dict(list(frequent.items())[:network_words])
    share = min(1.0, starting_texts / max(1, ends))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).dropDuplicates()
    first = settled(chosen, "first-training-texts").repartition(_WORKERS, F.xxhash64("text"))
    for rate in _STARTING_RATES:
        network = _train(network, numbers, first, rate)
    network = _train(network, numbers, texts, _RATE, n_lanes=256)
    return WordModel(counts, tokens, distinct, ends, frequent, frequent_counts, network)


def score_texts(docs: DataFrame, model: WordModel, text: str = "text") -> DataFrame:
    """``docs`` without its text column, with how likely the model finds each whole text.

    ``n_tokens`` counts its words and its end, ``n_known`` those seen in training, of whose
    ``train_tokens`` words the model knows. ``base_score`` is the text's log10 probability by
    word counts alone, with one added to each, and ``score`` that by the network. Null texts
    count as empty. Input columns with these names are replaced; repeated rows stay.
    """
    n_words, missing = model.network.n_words, len(model.frequent)
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.frequent_counts, model.network.weights))
    rows = carried(docs, text)
    schema = _SCORED.format(doc=rows.schema["doc"].dataType.simpleString())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts, weights = shared.value
        network = Recurrent(n_words, weights)
        logs = np.append(np.log10(counts + 1), 0.0)
        for batch in batches:
            for part in text_slices(batch, "text", 16 << 20):
                symbols, found = [], []
                for value in part.column(1):
                    words = words_of(value.as_py() or "")
                    places = np.fromiter(map(numbers.get, words, repeat(missing)), np.int64, len(words))
                    symbols.append(np.minimum(places, n_words))
                    others = places[places >= n_words]
                    unlisted = Counter(words[i] for i in np.flatnonzero(places == missing))
                    found.append((
                        len(words) + 1, len(words) - unlisted.total(), logs[places].sum(), logs[others].sum(),
                        len(others), [(word.decode(), n) for word, n in unlisted.items()],
                    ))
                n, known, counted, extra, others, tail = zip(*found, strict=True)
                likely = network.log_likelihoods(symbols) / np.log(10) + np.array(extra)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(n), pa.array(known), pa.array(counted), pa.array(likely),
                     pa.array(others, pa.int64()), pa.array(tail, pa.map_(pa.string(), pa.int64()))],
                    ["row", "doc", "n", "known", "counted", "model", "others", "tail"],
                )

    scored = settled(rows.mapInArrow(score, schema), "scored-texts")
    rare = (
        scored.select("row", F.explode("tail").alias("word", "times"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counted"))
    )
    return _summed(scored.join(rare, "row", "left"), docs, text, model)


def _summed(scored: DataFrame, docs: DataFrame, text: str, model: WordModel) -> DataFrame:
    """Puts the shares of frequent, rare and unseen words together."""
    ends, inner = model.texts, model.frequent_counts[: model.network.n_words]
    # All words outside the network, each counted once more, and one for words never seen.
    other_total = model.tokens - ends - inner.sum() + model.distinct - len(inner) - bool(ends) + 1
    rare = F.coalesce("rare_counted", F.lit(0.0))
    known = F.col("known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))
    base = F.col("counted") + rare + F.lit(float(np.log10(ends + 1)))
    return scored.select(
        *restored(docs, text, _ADDED),
        F.col("n").alias("n_tokens"),
        known.alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (base - F.col("n") * F.lit(float(np.log10(model.tokens + model.distinct + 1)))).alias("base_score"),
        (F.col("model") + rare - F.col("others") * F.lit(float(np.log10(other_total)))).alias("score"),
    )


def held_out(key: str = "doc_id") -> Column:
    """A seventh of the documents, never learnt from; a null key counts as an empty one."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", held_out().alias("held_out"), "text")
    return score_texts(docs, learn_word_model(docs.where("not held_out")))
