"""Exact token-length statistics for every context limit.

Documents are counted by encoded length. Running sums over the ordered lengths then
answer, for any limit, how many documents fit, how many tokens there are in all and
how many remain when longer documents are cut at the limit.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.columns import add_from_text
from farelens.session import settled
from farelens.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPAN = 1024
# White space (as the split pattern means it) that is too long for the pattern's look-ahead.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "documents",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Encoded length of a text.

    The split pattern takes all but the last character of a run of white space as one piece.
    It fails on very long runs, so their pieces are cut out and encoded without it.
    """
    total = start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : run.start()]))
        total += len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def with_token_counts(docs: DataFrame, ranks_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, the encoded length of the whole text; null texts have none.

    ``ranks_path`` is a byte-pair rank file, read here and sent to the tasks. Special
    tokens written in a text are ordinary text. An input column n_tokens is replaced.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = _encoding(shared.value)
        return [pa.array([count_tokens(encoding, t) for t in texts.to_pylist()], pa.int64())]

    return add_from_text(docs, text, [T.StructField("n_tokens", T.LongType())], compute, keep_text)


def length_table(counted: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length, which also serves as a context limit.

    ``documents`` have exactly this length and ``documents_longer`` exceed it;
    ``share_fitting`` is the fraction that fits (so a quantile is the first length
    that reaches it); ``tokens_fitting`` are the tokens of documents that fit, and
    ``tokens_truncated`` what all documents keep when cut at this length. Null
    lengths are left out, and an empty table gives no rows.
    """
    lengths = (
        counted.where(F.col(length).isNotNull())
        .groupBy(F.col(length).alias("length"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("span", F.expr(f"length div {_SPAN}"))
    )
    lengths = settled(lengths, "token-lengths")
    # Running sums in two steps, so that no task orders all lengths.
    tokens = F.col("length") * F.col("documents")
    spans = lengths.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    whole = Window.partitionBy(F.lit(0))
    before = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        "span",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("d_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"),
        F.sum("d").over(whole).alias("d_all"),
    )
    inside = Window.partitionBy("span").orderBy("length")
    fitting = F.col("d_before") + F.sum("documents").over(inside)
    tokens_fitting = F.col("t_before") + F.sum(tokens).over(inside)
    longer = F.col("d_all") - F.col("fitting")
    return (
        lengths.join(offsets, "span")
        .select("length", "documents", "d_all", fitting.alias("fitting"), tokens_fitting.alias("tokens_fitting"))
        .select(
            "length",
            "documents",
            longer.alias("documents_longer"),
            (F.col("fitting") / F.col("d_all")).alias("share_fitting"),
            "tokens_fitting",
            (F.col("tokens_fitting") + F.col("length") * longer).alias("tokens_truncated"),
        )
    )


def document_length_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token-length table of all documents; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("text")
    return length_table(with_token_counts(docs, os.path.join(folder, RANKS_FILE), keep_text=False))
