"""Chat formatting with Spark expressions only.

Every conversation becomes one training string. Adjacent turns of one role form
one block, with a separator between their texts:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

A text that itself holds a control string is escaped reversibly: ``<|`` becomes
``<\\|`` (and ``<\\|`` becomes ``<\\\\|``), so ``<|`` only ever starts a control string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.columns import quoted

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``formatted``.

    ``segments`` are the pieces of the string in order, each with its ``loss`` flag,
    which is true for the texts of assistant turns alone; ``formatted`` joins them.
    Turns are ordered by number, then role, then text, so ties and repeated rows
    have one defined order; a null number comes first. Null texts and roles are
    empty. A null id is a conversation of its own. Unusual characters in a role are
    percent-encoded. An empty table gives no rows, and other columns are ignored.
    """
    rows = turns.select(
        F.col(quoted(conversation)).alias("id"),
        F.struct(
            F.col(quoted(turn)).alias("turn"),
            F.url_encode(F.coalesce(F.col(quoted(role)), F.lit(""))).alias("role"),
            escape(F.coalesce(F.col(quoted(text)), F.lit(""))).alias("text"),
        ).alias("said"),
    )
    ordered = rows.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    # Where a block of equal roles begins; one past the last turn closes the last block.
    begins = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.col("turns")[i]["role"] != F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"]),
    )
    ordered = ordered.withColumn("begins", F.concat(begins, F.array(F.size("turns"))))
    blocks = F.transform(
        F.slice("begins", F.lit(1), F.size("begins") - 1),
        lambda start, k: F.struct(
            F.col("turns")[start]["role"].alias("role"),
            F.slice("turns", start + 1, F.col("begins")[k + 1] - start)["text"].alias("texts"),
        ),
    )

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def block_segments(block: Column) -> Column:
        spoken = F.flatten(
            F.transform(
                block["texts"],
                lambda said, k: F.array(
                    piece(F.when(k == 0, F.lit("")).otherwise(F.lit(SEPARATOR)), F.lit(False)),
                    piece(said, block["role"] == LOSS_ROLE),
                ),
            )
        )
        opening = piece(F.concat(F.lit(START), block["role"], F.lit("\n")), F.lit(False))
        return F.concat(F.array(opening), spoken, F.array(piece(F.lit(END), F.lit(False))))

    return (
        ordered.withColumn("blocks", blocks)
        .select(F.col("id"), F.flatten(F.transform("blocks", block_segments)).alias("segments"))
        .select(
            F.col("id").alias(conversation),
            "segments",
            F.array_join(F.col("segments")["text"], "").alias("formatted"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted string was made of."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        said = F.substr(block, F.length(role) + 2)
        return F.transform(
            F.split(said, r"<\|im_sep\|>"),
            lambda text: F.struct(
                F.url_decode(F.substr(role, F.lit(len(START) + 1))).alias("role"), unescape(text).alias("text")
            ),
        )

    return F.flatten(F.transform(blocks, turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back.

    Per conversation: the number and SHA-256 of the turns found in the string, the
    length and SHA-256 of the text that the loss covers, and the string's length.
    """
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
