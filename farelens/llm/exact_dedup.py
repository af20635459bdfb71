"""Exact deduplication of texts with counting quotient filters.

Each task summarises the fingerprints of its texts in counting quotient filters.
Filters of the same fingerprint range merge without loss, as their remainders are
sorted. Only texts whose fingerprint occurs more than once are then compared byte
by byte; all others are known to be unique.

Texts are equal when they agree in everything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.columns import quoted
from farelens.session import settled
from farelens.sources.tables import table_path

FILTER_SCHEMA = (
    "shard int, remainder_bits int, occupieds binary, runends binary, "
    "remainders binary, repeated binary, counts binary"
)
# Fingerprints that one task merges at a time.
SHARD_VALUES = 1 << 20


class QuotientFilter(NamedTuple):
    """A multiset of integers: the high bits (quotient) choose a slot, the rest is stored.

    Remainders of one quotient form a sorted run at or after its slot. One bit per
    quotient says whether it has a run, one bit per slot whether a run ends there. These
    bits tell which slots are in use, so only the used ones are kept, in slot order.
    """

    remainder_bits: int
    occupieds: np.ndarray
    runends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @staticmethod
    def build(values: np.ndarray, counts: np.ndarray, value_bits: int) -> QuotientFilter:
        """From distinct ascending values below 2 ** value_bits."""
        quotient_bits = min(value_bits, max(3, int(len(values) * 1.25).bit_length()))
        remainder_bits = value_bits - quotient_bits
        quotients = (values >> np.uint64(remainder_bits)).astype(np.int64)
        order = np.arange(len(values))
        slots = np.maximum.accumulate(quotients - order) + order
        size = max(1 << quotient_bits, int(slots[-1]) + 1 if len(slots) else 0)
        occupieds, runends = np.zeros(1 << quotient_bits, bool), np.zeros(size, bool)
        occupieds[quotients] = True
        runends[slots[np.diff(quotients, append=-1) != 0]] = True
        return QuotientFilter(remainder_bits, occupieds, runends, values & np.uint64((1 << remainder_bits) - 1), counts)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct values in ascending order and their counts."""
        quotients, ends = np.flatnonzero(self.occupieds), np.flatnonzero(self.runends)
        starts = np.maximum(quotients, np.concatenate([[-1], ends[:-1]]) + 1)[: len(ends)]
        high = np.repeat(quotients, ends - starts + 1).astype(np.uint64) << np.uint64(self.remainder_bits)
        return high | self.remainders, self.counts

    def packed(self) -> dict[str, int | bytes]:
        """The filter in fewer bytes than its values: whole bytes per remainder, counts only where above one."""
        width = max(1, -(-self.remainder_bits // 8))
        repeated = self.counts > 1
        return {
            "remainder_bits": self.remainder_bits,
            "occupieds": np.packbits(self.occupieds).tobytes(), "runends": np.packbits(self.runends).tobytes(),
            "remainders": self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
            "repeated": np.packbits(repeated).tobytes(), "counts": self.counts[repeated].astype("<i8").tobytes(),
        }

    @staticmethod
    def unpacked(
        remainder_bits: int, occupieds: bytes, runends: bytes, remainders: bytes, repeated: bytes, counts: bytes
    ) -> QuotientFilter:
        bits = [np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in (occupieds, runends, repeated)]
        width = max(1, -(-remainder_bits // 8))
        size = len(remainders) // width
        wide = np.zeros((size, 8), np.uint8)
        wide[:, :width] = np.frombuffer(remainders, np.uint8).reshape(size, width)
        held = np.ones(size, np.int64)
        held[bits[2][:size]] = np.frombuffer(counts, "<i8")
        return QuotientFilter(remainder_bits, bits[0], bits[1], wide.view("<u8").reshape(size), held)


def count_values(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ascending values with their summed counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def _build_filters(shard_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        values, counts = count_values(found := np.concatenate(held), np.ones(len(found), np.int64))
        shards = (values >> np.uint64(64 - shard_bits)).astype(np.int64)
        low = values & np.uint64((1 << (64 - shard_bits)) - 1)
        cuts = np.searchsorted(shards, np.arange((1 << shard_bits) + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[shard], cuts[shard + 1])
            built = QuotientFilter.build(low[own], counts[own], 64 - shard_bits)
            row = {"shard": int(shard)} | built.packed()
            types = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row)
            )

    return run


def _merge_filters(shard_bits: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        packed = rows.drop(columns="shard").itertuples(index=False)
        parts = [QuotientFilter.unpacked(*row).items() for row in packed]
        values, counts = count_values(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        high = np.uint64(int(rows["shard"].iloc[0]) << (64 - shard_bits))
        return pd.DataFrame({"fingerprint": (values[counts > 1] | high).view(np.int64)})

    return run


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values that occur more than once in a table of one long column."""
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(partitions, fingerprints.count() // SHARD_VALUES + 1)
    shard_bits = max(1, (shards - 1).bit_length())
    filters = fingerprints.mapInArrow(_build_filters(shard_bits), FILTER_SCHEMA)
    return filters.groupBy("shard").applyInPandas(_merge_filters(shard_bits), "fingerprint long")


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _first_of_group(text: Column, key: Column) -> list[Column]:
    """Sort key of the row that stays: the longest original text, then the smallest id, null last."""
    return [(-F.length(F.coalesce(text, F.lit("")))).alias("length"), key.isNull().alias("no_id"), key.alias("id")]


def label_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts the longest original stays, then the smallest id. Null texts
    equal empty ones, texts are compared whole, and other columns are ignored. Rows
    repeated with their id can't be told apart and share one decision;
    ``drop_exact_copies`` leaves one of them. An empty table gives no rows.
    """
    id_column, value = F.col(quoted(key)), F.col(quoted(text))
    texts = docs.select(*_first_of_group(value, id_column), normalised(value).alias("same"))
    texts = texts.withColumn("fingerprint", F.xxhash64("same"))
    digests = settled(texts.select("id", "fingerprint", F.sha2("same", 256).alias("text_sha256")), "text-digests")
    repeated = settled(repeated_fingerprints(digests.select("fingerprint")), "repeated-fingerprints")
    groups = (
        texts.join(repeated, "fingerprint", "left_semi")
        .groupBy("same")
        .agg(F.min(F.struct("length", "no_id", "id")).alias("first"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("same", 256).alias("text_sha256"), F.col("first.id").alias("keep_id"), "group_size")
        .where("group_size > 1")
    )
    alone = F.col("group_size").isNull()
    return digests.join(settled(groups, "copy-groups"), "text_sha256", "left").select(
        F.col("id").alias(key),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, by the rule of ``label_exact_copies``, in all their columns."""
    value = F.col(quoted(text))
    rows = docs.select(
        F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"),
        F.struct(*_first_of_group(value, F.col(quoted(key)))).alias("rank"),
        normalised(value).alias("same"),
    ).withColumn("fingerprint", F.xxhash64("same"))
    repeated = settled(repeated_fingerprints(rows.select("fingerprint")), "repeated-fingerprints")
    unique = rows.join(repeated, "fingerprint", "left_anti").select("row.*")
    copied = rows.join(repeated, "fingerprint", "left_semi")
    return unique.unionByName(copied.groupBy("same").agg(F.min_by("row", "rank").alias("row")).select("row.*"))


def label_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-copy groups over the whole ``documents`` table."""
    return label_exact_copies(spark.read.parquet(table_path(tables_dir, "documents")))
