"""Mixing sources to target weights by fair scheduling of blocks.

Each source's rows are cut into equal blocks, and one block is placed per slot.
A source's share of a cycle is seldom a whole number of full blocks, so its blocks
are made a little smaller: a share of 8.39 full blocks becomes 9 blocks of 0.93.
Within a cycle of ``n`` rows in which a source places ``c`` blocks, its block ``j``
(from 1) is released at row ``(j-1)*n/c`` and due by row ``j*n/c``; the released
block with the earliest deadline goes next. Such a schedule stays within a full block
of the target, and at the end of a cycle it is exact to the row, so one computed
cycle can be repeated for as long as the sources last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.columns import quoted, without
from farelens.session import settled
from farelens.sources.tables import table_path

BLOCK_ROWS = 16
CYCLE_BLOCKS = 200
GROUP_ROWS = 2048
MAX_SOURCES = 10_000


def smoothed_weights(docs: DataFrame, source: str = "source", exponent: float = 0.7) -> DataFrame:
    """Target weights (source, weight) proportional to rows ** exponent: small sources count for more."""
    counts = docs.groupBy(F.col(quoted(source)).alias("source")).count()
    return counts.select("source", F.pow("count", F.lit(exponent)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    source: str = "source",
    order_by: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
    cycle_blocks: int = CYCLE_BLOCKS,
) -> DataFrame:
    """All rows of ``docs`` in mixed order, with ``mix_block`` and ``mix_row`` (place in the block).

    ``weights`` holds one positive weight per source. A block has ``block_rows`` rows
    at most; a source with less than a row per cycle leaves some block numbers
    unused. Every row appears once: a source that runs out is spread evenly over its
    last cycle, and the others go on in their own proportions. A null source is a
    source; one without a weight gets the smallest one. Rows of a source are shuffled by a hash of ``order_by``, so ties, nulls
    and repeated rows are fine. Input columns called mix_block or mix_row are
    replaced. An empty table stays empty.
    """
    docs = without(docs, ["mix_block", "mix_row"]).withColumn("_key", _source_key(source))
    plan = _mixing_plan(docs, weights, block_rows, cycle_blocks)
    # Rows are numbered inside small groups of a source; a hot source has many groups.
    groups = plan.select("_key", F.ceil(F.col("rows") / GROUP_ROWS).alias("groups"))
    hashed = docs.withColumn("_hash", F.xxhash64(F.col(quoted(order_by)))).join(F.broadcast(groups), "_key")
    grouped = hashed.withColumn("_group", F.pmod("_hash", "groups")).drop("groups")
    before = Window.partitionBy("_key").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        grouped.groupBy("_key", "_group")
        .count()
        .select("_key", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    in_group = Window.partitionBy("_key", "_group").orderBy("_hash", F.col(quoted(order_by)))
    numbered = (
        grouped.withColumn("_number", F.row_number().over(in_group) - 1)
        .join(offsets, ["_key", "_group"])
        .withColumn("_number", F.col("_number") + F.col("_offset"))
        .join(F.broadcast(plan.select("_key", "per_cycle", "block_size", "phases")), "_key")
        .withColumn("_block", _block_of(F.col("_number"), F.col("block_size")))
        .withColumn("_cycle", F.expr("_block div per_cycle"))
    )
    phase = F.element_at(F.filter("phases", lambda p: p["first_cycle"] <= F.col("_cycle")), -1)
    placed = numbered.withColumn("_phase", phase).select(
        *[F.col(quoted(c)) for c in docs.columns if c != "_key"],
        (
            F.col("_phase.first_slot")
            + (F.col("_cycle") - F.col("_phase.first_cycle")) * F.col("_phase.size")
            + F.get("_phase.slots", F.expr("cast(_block % per_cycle as int)"))
        ).alias("mix_block"),
        (F.col("_number") - _first_row(F.col("_block"), F.col("block_size"))).cast("int").alias("mix_row"),
    )
    return placed.orderBy("mix_block", "mix_row")


def _source_key(source: str) -> Column:
    """The source as text that tells null from every name."""
    return F.to_json(F.struct(F.col(quoted(source)).cast("string").alias("s")))


def _first_row(block: Column, size: Column) -> Column:
    """The number of a block's first row, when blocks have ``size`` rows on average."""
    return F.ceil(block * size)


def _block_of(number: Column, size: Column) -> Column:
    """The block that holds a source's row ``number``."""
    near = F.floor(number / size)  # a division may round across the border of two blocks
    return near + (_first_row(near + 1, size) <= number).cast("long") - (_first_row(near, size) > number).cast("long")


def _mixing_plan(docs: DataFrame, weights: DataFrame, block_rows: int, cycle_blocks: int) -> DataFrame:
    """Per source: its rows, its blocks per cycle and its slots in every phase.

    A phase is a stretch of cycles in which every source places the same number of
    blocks; a new one begins where a source reaches its last cycle or has ended.
    """
    rows = docs.groupBy("_key").agg(F.count(F.lit(1)).alias("rows"))
    wanted = weights.groupBy(_source_key("source").alias("_key")).agg(F.max("weight").cast("double").alias("weight"))
    everything = Window.partitionBy(F.lit(0))
    shares = (
        rows.join(wanted, "_key", "left")
        .withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")))
        .withColumn("weight", F.coalesce("weight", F.min("weight").over(everything), F.lit(1.0)))
        .withColumn("share", F.col("weight") / F.sum("weight").over(everything) * cycle_blocks)
        .withColumn("per_cycle", F.greatest(F.ceil(F.col("share") - 1e-9), F.lit(1)))
        .withColumn("fill", F.col("share") / F.col("per_cycle"))
        .withColumn("block_size", F.when(F.abs(F.col("fill") - 1) < 1e-9, 1.0).otherwise(F.col("fill")) * block_rows)
        .withColumn("blocks", _block_of(F.col("rows") - 1, F.col("block_size")) + 1)
    )
    planned = settled(shares.select("_key", "rows", "per_cycle", "block_size", "blocks"), "mixing-plan")
    if planned.count() > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources to mix; group them into fewer")

    source = F.struct("_key", "rows", "per_cycle", "block_size", "blocks")
    together = planned.agg(F.sort_array(F.collect_list(source)).alias("sources"))
    ends = F.transform("sources", lambda s: F.floor(s["blocks"] / s["per_cycle"]))
    cycles = F.array_sort(
        F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), ends, F.transform(ends, lambda n: n + 1)))
    )
    phases = (
        together.select("sources", F.posexplode(cycles).alias("phase", "first_cycle"))
        .withColumn(
            "counts",
            F.transform(
                "sources",
                lambda s: F.greatest(
                    F.least(s["per_cycle"], s["blocks"] - F.col("first_cycle") * s["per_cycle"]), F.lit(0)
                ),
            ),
        )
        .withColumn("size", F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n))
        .where("size > 0")
        .withColumn("order", earliest_deadline_first(F.col("counts"), F.col("size"), F.col("sources.block_size")))
        .withColumn(
            "first_slot",
            F.aggregate(
                "sources",
                F.lit(0).cast("long"),
                lambda total, s: total + F.least(s["blocks"], F.col("first_cycle") * s["per_cycle"]),
            ),
        )
        .select("first_cycle", "first_slot", "size", "order", F.posexplode("sources").alias("number", "source"))
        .withColumn(
            "slots",
            F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda t: F.get("order", t.cast("int")) == F.col("number")),
        )
    )
    return settled(
        phases.groupBy("source._key", "source.rows", "source.per_cycle", "source.block_size").agg(
            F.sort_array(F.collect_list(F.struct("first_cycle", "first_slot", "size", "slots"))).alias("phases")
        ),
        "mixing-phases",
    )


def earliest_deadline_first(counts: Column, size: Column, lengths: Column | None = None) -> Column:
    """The source number placed in each of ``size`` slots; source ``i`` places ``counts[i]`` blocks.

    Its blocks have ``lengths[i]`` rows, or all blocks are equally long.
    """
    lengths = F.transform(counts, lambda n: F.lit(1.0)) if lengths is None else lengths
    rows = F.aggregate(F.zip_with(counts, lengths, lambda n, length: n * length), F.lit(0.0), lambda a, b: a + b)

    def place(state: Column, slot: Column) -> Column:
        ready = F.transform(
            state["left"],
            lambda s, i: F.when(
                (s["placed"] < s["count"])
                & (s["placed"] * state["rows"] < (state["passed"] + s["length"]) * s["count"] - 1e-9),
                F.struct(((s["placed"] + 1) / s["count"]).alias("due"), i.alias("source")),
            ),
        )
        return F.get(
            F.transform(
                F.array(F.array_min(ready)["source"]),
                lambda chosen: F.struct(
                    F.transform(
                        state["left"],
                        lambda s, i: F.struct(
                            s["count"].alias("count"), s["length"].alias("length"),
                            (s["placed"] + (i == chosen).cast("long")).alias("placed"),
                        ),
                    ).alias("left"),
                    state["rows"].alias("rows"),
                    (state["passed"] + F.get(state["left"], chosen)["length"]).alias("passed"),
                    F.concat(state["order"], F.array(chosen)).alias("order"),
                ),
            ),
            F.lit(0),
        )

    start = F.struct(
        F.zip_with(
            counts, lengths,
            lambda n, length: F.struct(n.alias("count"), length.alias("length"), F.lit(0).cast("long").alias("placed")),
        ).alias("left"),
        rows.alias("rows"),
        F.lit(0.0).alias("passed"),
        F.array().cast("array<int>").alias("order"),
    )
    return F.aggregate(F.sequence(F.lit(0).cast("long"), size - 1), start, place)["order"]


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed to weights that favour small sources."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_sources(docs, smoothed_weights(docs))
