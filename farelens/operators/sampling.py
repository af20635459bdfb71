"""Repeatable random extracts of a table.

Every copy of a row is drawn by a hash of the seed, the row's values and the copy's number.
So the same rows, fraction and seed give the same extract, in whatever files, order or
partitions the rows come.

Rows that occur once are drawn while they are read. Repeated rows are found by a 128-bit
digest, and only those of them that are drawn at all are looked up again. So whole rows are
moved in proportion to the extract, not to the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.session import settled

_MANTISSA = 2**53
#: Copies of a row that one task expands at once; more of them are spread over the cluster.
CHUNK_COPIES = 4096


def row_uniform(seed: int, key: list[Column]) -> Column:
    """A number in [0, 1) fixed by the seed and the key, spread uniformly."""
    # A null would leave the hash as it was, so every column also says whether it is one.
    h = F.xxhash64(F.lit(seed).cast("long"), *key, *[k.isNull() for k in key])
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def _with_digest(df: DataFrame) -> DataFrame:
    """(digest, row): the row's values in one struct, beside two independent hashes of them."""
    columns = [F.col(c) for c in df.columns]
    digest = F.struct(*[F.xxhash64(F.lit(part), *columns, *[c.isNull() for c in columns]).alias(f"h{part}") for part in (1, 2)])
    return df.select(digest.alias("digest"), F.struct(*columns).alias("row"))


def _each_copy(counted: DataFrame) -> DataFrame:
    """(digest, copy) for every copy from 1 to ``copies``; many copies of one row are spread over tasks."""
    few = counted.where(F.col("copies") <= CHUNK_COPIES).withColumn("first", F.lit(0).cast("long"))
    chunks = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(CHUNK_COPIES).cast("long"))
    many = counted.where(F.col("copies") > CHUNK_COPIES).withColumn("first", F.explode(chunks)).repartition("digest", "first")
    last = F.least(F.col("first") + CHUNK_COPIES, F.col("copies"))
    return few.unionByName(many).select("digest", F.explode(F.sequence(F.col("first") + 1, last)).alias("copy"))


def sample_extracts(df: DataFrame, fractions: list[float], seed: int) -> DataFrame:
    """One extract per fraction: the kept rows with their ``fraction``.

    Each copy of a row is kept independently with the extract's probability.
    """
    if not all(0.0 <= f <= 1.0 for f in fractions):
        raise ValueError("a fraction must lie in [0, 1]")
    rows = _with_digest(df)
    counted = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = settled(counted, "repeated-rows")

    def drawn(copies: DataFrame, copy: Column) -> DataFrame:
        draw = row_uniform(seed, [F.col("digest.h1"), F.col("digest.h2"), copy])
        kept = F.filter(F.array(*[F.lit(float(f)) for f in fractions]), lambda f: draw < f)
        # The filter, unlike the generator, also runs before a join that follows.
        return copies.where(draw < max(fractions)).withColumn("fraction", F.explode(kept))

    single = drawn(rows, F.lit(1).cast("long")).join(repeated, "digest", "left_anti")
    copies = drawn(_each_copy(repeated), F.col("copy")).select("digest", "fraction")
    # One row stands for all its copies, and is multiplied only where copies were drawn.
    source = rows.join(copies.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"])
    several = copies.join(settled(source, "drawn-rows"), "digest")
    return single.select("fraction", "row.*").union(several.select("fraction", "row.*"))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keeps each row with probability ``fraction``."""
    return sample_extracts(df, [fraction], seed).drop("fraction")
