"""Finding benchmark passages in training documents with a suffix automaton.

One generalised suffix automaton recognises every run of words of every benchmark
item. The words of a document are streamed through it; the length of the longest
match that ends at each word tells which words lie inside a benchmark window.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.columns import add_from_text, quoted
from farelens.llm.words import hash_words
from farelens.sources.tables import table_path

WINDOW_WORDS = 13
MAX_BENCHMARK_CHARS = 50_000_000
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = (
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("longest_match", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("hit_words", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("contaminated", T.BooleanType()),
)


class BenchmarkAutomaton:
    """Suffix automaton over the word sequences of all items.

    A state stands for word runs that end at the same places; ``size`` is its
    longest run, ``link`` the state of the longest shorter suffix elsewhere.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW_WORDS):
        ids, texts = zip(*[(i, t or "") for i, t in items], strict=True) if items else ((), ())
        words = hash_words(pa.array(texts, pa.string()))
        self.window = window
        self.vocabulary, coded = np.unique(words.hashes, return_inverse=True)
        runs = [coded[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        for run in runs:
            last = 0
            for word in run:
                last = self._extend(last, word)
        self.owners: list[list[str]] = [[] for _ in self.next]
        self.whole: list[list[tuple[int, str]]] = [[] for _ in self.next]
        seen = [-1] * len(self.next)
        for number, (item, run) in enumerate(zip(ids, runs, strict=True)):
            state = 0
            for word in run:
                state = self.next[state][word]
                above = state
                while above > 0 and seen[above] != number:
                    seen[above] = number
                    self.owners[above].append(item)
                    above = self.link[above]
            if 0 < len(run) < window:
                self.whole[state].append((len(run), item))
        # Short items that end wherever a state's longest run ends.
        for state in sorted(range(1, len(self.next)), key=self.size.__getitem__):
            self.whole[state] = self.whole[state] + self.whole[self.link[state]]
        self.shortest = min([min(len(run), window) for run in runs if run], default=window)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.size[known] == self.size[last] + 1:
            return known
        if known is None:
            state = self._add({}, self.size[last] + 1, 0)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = state
                last = self.link[last]
            if last < 0:
                return state
            known = self.next[last][word]
            if self.size[known] == self.size[last] + 1:
                self.link[state] = known
                return state
        else:
            state = -1
        copy = self._add(dict(self.next[known]), self.size[last] + 1, self.link[known])
        self.link[known] = copy
        if state >= 0:
            self.link[state] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return state if state >= 0 else copy

    def _add(self, moves: dict[int, int], size: int, link: int) -> int:
        self.next.append(moves)
        self.size.append(size)
        self.link.append(link)
        return len(self.next) - 1

    @cached_property
    def _steps(self) -> tuple[list[dict[int, int]], list[int], list[int]]:
        return self.next, self.link, self.size

    def matches(self, run: list[int]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Word ranges inside windows, the items they come from, and the longest match."""
        moves, link, size = self._steps
        window, shortest, whole = self.window, self.shortest, self.whole
        found: list[tuple[int, int]] = []
        items: set[str] = set()
        state = length = longest = 0
        for at, word in enumerate(run):
            target = moves[state].get(word)
            while target is None and state:
                state = link[state]
                length = size[state]
                target = moves[state].get(word)
            if target is None:
                continue
            state, length = target, length + 1
            if length < shortest:
                continue
            longest = max(longest, length)
            if length >= window:
                above = state
                while size[link[above]] >= window:
                    above = link[above]
                items.update(self.owners[above])
                found.append((at + 1 - window, at + 1))
            for words, item in whole[state]:
                if words <= length:
                    items.add(item)
                    found.append((at + 1 - words, at + 1))
        return found, items, longest


def _joined(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping or touching ranges as one, in order."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    min_share: float = 0.05,
    keep_text: bool = True,
    drop_contaminated: bool = False,
) -> DataFrame:
    """``docs`` with what each document shares with the benchmark.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    ``n_hit`` counts the document's words inside any window, ``hit_words`` holds
    their ranges (from, to), ``items`` the items met, in text order, and a document
    is ``contaminated`` when hit words make up ``min_share`` of its words. Null and
    empty texts have no words and no hits; whole texts are read whatever their
    length. Repeated items count once per id. Input columns with these names are
    replaced. An empty benchmark finds nothing.

    The benchmark is sent to every task; one of more than MAX_BENCHMARK_CHARS is refused.
    """
    items = benchmark.select(F.col(quoted(item)).cast("string").alias("item"), F.col(quoted(item_text)).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {chars} characters; split it into parts of {MAX_BENCHMARK_CHARS}")
    rows = [(r.item or "", r.text) for r in items.collect()]
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkAutomaton(rows, window))

    def compute(texts: pa.Array) -> list[pa.Array]:
        automaton = shared.value
        words = hash_words(texts)
        counts = np.diff(words.bounds)
        hits: dict[int, list[tuple[int, int]]] = {}
        met: dict[int, set[str]] = {}
        longest = np.zeros(len(counts), np.int64)
        vocabulary = automaton.vocabulary
        if len(vocabulary) and len(words.hashes):
            codes = np.searchsorted(vocabulary, words.hashes)
            codes[codes == len(vocabulary)] = 0
            known = vocabulary[codes] == words.hashes
            # An unknown word, like the end of a text, takes the automaton back to its start.
            begins = known.copy()
            begins[1:] &= ~known[:-1]
            inner = words.bounds[1:-1]
            inner = inner[(inner > 0) & (inner < len(known))]
            begins[inner] = known[inner]
            ends = known.copy()
            ends[:-1] &= ~known[1:]
            ends[inner - 1] = known[inner - 1]
            first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            long_enough = last - first >= automaton.shortest
            first, last = first[long_enough], last[long_enough]
            owner = np.searchsorted(words.bounds, first, "right") - 1
            for start, end, number in zip(first.tolist(), last.tolist(), owner.tolist(), strict=True):
                found, items_met, best = automaton.matches(codes[start:end].tolist())
                longest[number] = max(longest[number], best)
                if found:
                    shift = start - int(words.bounds[number])
                    hits.setdefault(number, []).extend((a + shift, b + shift) for a, b in found)
                    met.setdefault(number, set()).update(items_met)
        ranges = [_joined(hits[i]) if i in hits else [] for i in range(len(counts))]
        n_hit = np.array([sum(b - a for a, b in r) for r in ranges], np.int64)
        return [
            pa.array(counts), pa.array(n_hit), pa.array(longest),
            pa.array([sorted(met.get(i, ())) for i in range(len(counts))], pa.list_(pa.string())),
            pa.array(ranges, pa.list_(pa.list_(pa.int64()))),
            pa.array((n_hit > 0) & (n_hit >= min_share * counts - 1e-9)),
        ]

    clean = (lambda values: pc.invert(values[-1])) if drop_contaminated else None
    return add_from_text(docs, text, FOUND, compute, keep_text, clean)


def remove_passages(text: str, hit_words: Iterable[tuple[int, int]]) -> str:
    """The text without the given ranges of words, for one document."""
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data)]
    at, kept = 0, []
    for start, end in hit_words:
        kept.append(data[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def cut_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    min_words: int = 0,
    max_share: float = 0.5,
) -> DataFrame:
    """``docs`` with benchmark passages of at least ``min_words`` words cut out of their texts.

    A document of which more than ``max_share`` of all words is benchmark text goes whole,
    since little of use would be left. Everything between the cut words stays as it is, other
    columns and texts without a passage too; null texts stay null.
    """
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), F.col(quoted(text)).alias("text"))
    found = find_benchmark_passages(rows, benchmark, "text", item, item_text, window)
    spans = F.filter("hit_words", lambda span: span[1] - span[0] >= min_words)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t and remove_passages(t, r) for t, r in zip(texts, ranges, strict=True)], dtype=object)

    left = found.where(F.col("n_hit") <= max_share * F.col("n_words")).withColumn("spans", spans)
    touched = F.when(F.size("spans") > 0, F.col("text"))
    cleaned = left.withColumn("text", F.coalesce(cut(touched, "spans"), "text"))
    return cleaned.select(
        *[F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    )


def label_document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_benchmark_passages(docs, benchmark, keep_text=False).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )
