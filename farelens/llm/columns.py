"""Adding columns computed from Arrow batches, safely for any input schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text handled at once inside a task; bounds the working arrays, not the input.
SLICE_BYTES = 4 << 20


def quoted(name: str) -> str:
    """A column name that may hold dots or back-ticks, as a plain reference."""
    return "`" + name.replace("`", "``") + "`"


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drops columns by name, ignoring case as Spark's resolution does."""
    taken = {name.lower() for name in names}
    return df.select(*[F.col(quoted(c)) for c in df.columns if c.lower() not in taken])


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with at most ``most`` bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def add_from_text(
    df: DataFrame,
    text: str,
    added: Sequence[T.StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    keep_text: bool = True,
    keep: Callable[[list[pa.Array]], pa.Array] | None = None,
) -> DataFrame:
    """The rows of ``df`` with columns that ``compute`` derives from their whole texts.

    Null texts reach ``compute`` as empty strings. An input column whose name is
    also an added one is replaced. ``keep`` may return a mask of the rows to keep.
    """
    names = {field.name.lower() for field in added}
    passed = [
        field for field in df.schema.fields
        if field.name.lower() not in names and (keep_text or field.name != text)
    ]
    schema = T.StructType([*passed, *added])
    out_names = [field.name for field in schema.fields]
    at = df.columns.index(text)
    positions = [df.columns.index(field.name) for field in passed]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, batch.schema.names[at]):
                values = compute(pc.fill_null(part.column(at), ""))
                out = pa.RecordBatch.from_arrays([*(part.column(i) for i in positions), *values], out_names)
                yield out if keep is None else out.filter(keep(values))

    # Columns are taken by place, since a name may hold dots.
    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(run, schema)
