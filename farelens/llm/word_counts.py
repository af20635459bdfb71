"""Counting the words of all texts, and carrying a table's columns past a step on its texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Different words counted in a task before it passes them on; bounds its memory.
_HELD_WORDS = 400_000


def count_words(docs: DataFrame, text: str, find: Callable[[str], Iterable[str | bytes]]) -> DataFrame:
    """(word, n): how often ``find`` yields each word over all whole texts; null texts have none.

    Words are counted inside the tasks first, so a frequent one is shuffled once per task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                if (whole := value.as_py()) is not None:
                    held.update(find(whole))
                if len(held) > _HELD_WORDS:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    texts = docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))).select(f"c{docs.columns.index(text)}")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(held: Counter) -> pa.RecordBatch:
    words, counts = pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())
    return pa.RecordBatch.from_arrays([words, counts], ["word", "n"])


def carried(docs: DataFrame, text: str) -> DataFrame:
    """(row, text, doc): a number for every row, its text, and its other columns in one struct.

    Fields of the struct are numbered, so no name of the input can clash with one that is
    added beside it. Row numbers hold once the table is written.
    """
    renamed = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    at = docs.columns.index(text)
    others = [F.col(c) for i, c in enumerate(renamed.columns) if i != at]
    return renamed.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"c{at}").alias("text"),
        F.struct(F.lit(0).alias("none"), *others).alias("doc"),
    )


def restored(docs: DataFrame, text: str, added: list[str]) -> list[Column]:
    """The columns of ``docs`` taken back from ``doc``, without the text and those named in ``added``."""
    hidden = {name.lower() for name in added}
    at = docs.columns.index(text)
    return [
        F.col(f"doc.c{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if i != at and name.lower() not in hidden
    ]
