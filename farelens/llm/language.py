"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is bound by
multiplying its letters' vectors, each rotated by its place in the n-gram. A text's
profile bundles (adds) the vectors of all its n-grams; a language prototype bundles
the profiles of its texts. The prototype with the highest cosine names the language.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.columns import add_from_text, quoted
from farelens.sources.tables import table_path

DIMENSIONS = 1024
TRAINING_TEXTS = 20_000  # per language
UNKNOWN = "und"
_SYMBOLS = 128
_TEXTS_AT_ONCE = 256
_GRAMS_AT_ONCE = 1 << 14


@cache
def _symbols() -> np.ndarray:
    """Per code point: 0 for what is no letter, else one of the letter symbols."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letters, 1 + points % (_SYMBOLS - 1), 0).astype(np.int32)


@cache
def _letter_vectors(dimensions: int) -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (_SYMBOLS, dimensions))


def profiles(texts: list[str], dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bundled trigram vectors, and how many letters each has."""
    lowered = [t.lower() for t in texts]
    lengths = np.array([len(t) + 1 for t in lowered])
    points = np.frombuffer((" ".join(lowered) + " ").encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbols()[points]
    owner = np.repeat(np.arange(len(texts)), lengths)
    kept = (symbols > 0) | (np.concatenate([[1], symbols[:-1]]) > 0)  # one gap between words
    symbols, owner = symbols[kept], owner[kept]
    letters = np.bincount(owner[symbols > 0], minlength=len(texts))
    if len(symbols) < 3:
        return np.zeros((len(texts), dimensions), np.float32), letters
    grams = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
    whole = owner[:-2] == owner[2:]
    grams, owner = grams[whole], owner[:-2][whole]
    number = np.zeros(_SYMBOLS**3, np.int32)
    number[grams] = 1
    distinct = np.flatnonzero(number)
    number[distinct] = np.arange(len(distinct))
    grams = number[grams]
    base = _letter_vectors(dimensions)
    bundled = np.zeros((len(texts), dimensions), np.float32)
    # A long text in a script of many letters has millions of different trigrams.
    for start in range(0, len(distinct), _GRAMS_AT_ONCE):
        part = distinct[start : start + _GRAMS_AT_ONCE]
        here = (grams >= start) & (grams < start + len(part))
        counts = np.bincount(owner[here] * len(part) + grams[here] - start, minlength=len(texts) * len(part))
        bound = np.roll(base, 2, axis=1)[part // _SYMBOLS**2]
        bound *= np.roll(base, 1, axis=1)[part // _SYMBOLS % _SYMBOLS]
        bound *= base[part % _SYMBOLS]
        bundled += counts.reshape(len(texts), len(part)).astype(np.float32) @ bound
    return bundled, letters


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_prototypes(
    labelled: DataFrame, text: str = "text", language: str = "lang", max_texts: int = TRAINING_TEXTS
) -> dict[str, np.ndarray]:
    """A unit prototype vector per language.

    Learns from about ``max_texts`` different texts of each language, chosen by a hash;
    from all of them if there are no more, so that no language is lost in a large
    table. Copies of a text count once. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(quoted(text)).alias("text"), F.col(quoted(language)).cast("string").alias("lang"))
    rows = rows.dropna().withColumn("hash", F.xxhash64("text"))
    shares = (
        rows.select("lang", "hash").distinct().groupBy("lang").count()
        .select("lang", (F.least(F.lit(1.0), max_texts / F.col("count")) * (1 << 30)).alias("below"))
    )
    drawn = rows.join(F.broadcast(shares), "lang").where(F.pmod("hash", F.lit(1 << 30)) < F.col("below"))
    chosen = drawn.select("text", "lang").distinct()

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist())
            for start in range(0, len(texts), _TEXTS_AT_ONCE):
                part = slice(start, start + _TEXTS_AT_ONCE)
                vectors = _unit(profiles(texts[part])[0])
                for name in np.unique(names[part]):
                    sums[str(name)] = sums.get(str(name), 0) + vectors[names[part] == name].sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                ["lang", "vector"],
            )

    parts = chosen.mapInArrow(bundle, "lang string, vector array<double>")
    summed = (
        parts.select("lang", F.posexplode("vector").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("vector"))
    )
    return {r.lang: _unit(np.array([r.vector], np.float32))[0] for r in summed.orderBy("lang").collect()}


def identify_language(
    docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that prototype (0 to 1).

    Whole texts are read. A null text, one without a letter, and every text when there
    are no prototypes gets ``und`` and 0. On ties the first language by name wins.
    Input columns with these names are replaced.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), -1)

    def compute(texts: pa.Array) -> list[pa.Array]:
        predicted: list[str] = []
        scores: list[float] = []
        values = texts.to_pylist()
        for start in range(0, len(values), _TEXTS_AT_ONCE):
            part = values[start : start + _TEXTS_AT_ONCE]
            if not names:
                predicted += [UNKNOWN] * len(part)
                scores += [0.0] * len(part)
                continue
            vectors, letters = profiles(part)
            cosines = _unit(vectors) @ matrix.T
            best = cosines.argmax(axis=1)
            top = np.clip(cosines.max(axis=1), 0, 1)
            predicted += [names[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
            scores += np.where(letters > 0, top, 0).astype(float).tolist()
        return [pa.array(predicted, pa.string()), pa.array(scores, pa.float64())]

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_from_text(docs, text, added, compute, keep_text)


def label_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learnt from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    prototypes = learn_prototypes(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(rows, prototypes, keep_text=False)
