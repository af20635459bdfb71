"""Grouping spelling variants of a corpus' words through permuterm rotations.

Two words are near when one inserted, deleted or replaced character turns one into the
other. Every word, closed by a terminator, is rotated so that one character comes last, and
sorted without it: words that differ in that character alone stand together, next to the word
that lacks it. One scan over each such group tells every word its near words, so no pair of
words is ever compared. A group has one word per character of the alphabet at most.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.word_counts import count_words
from farelens.session import settled

_LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_TERMINATOR = "\x00"


def count_letter_runs(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters in all whole texts, A to Z in lower case.

    Shorter words and those with fewer occurrences are left out. Null texts have no words.
    """

    def find(whole: str) -> list[str]:
        return [run for run in _LETTERS.findall(whole.encode().lower().decode()) if len(run) >= min_length]

    return count_words(docs, text, find).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """(key, word, n, whole, first): a word's rotations, and those without their last character.

    ``whole`` rotations are complete. ``first`` tells whether the missing character differs
    from the one before it: leaving out either letter of a double one gives the same word,
    which counts once.
    """
    at = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("i"))
    before = F.expr("substring(word, 1, i - 1)")
    whole = F.struct(
        F.concat(F.expr("substring(word, i)"), F.lit(_TERMINATOR), before).alias("key"),
        F.lit(True).alias("whole"),
        F.lit(False).alias("first"),
    )
    shortened = F.struct(
        F.concat(F.expr("substring(word, i + 1)"), F.lit(_TERMINATOR), before).alias("key"),
        F.lit(False).alias("whole"),
        F.expr("i = 1 or substring(word, i, 1) <> substring(word, i - 1, 1)").alias("first"),
    )
    shapes = F.when(F.col("i") <= F.length("word"), F.array(whole, shortened)).otherwise(F.array(whole))
    return at.select("word", "n", "i", F.inline(shapes))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, near, near_n) for every row of (word, n), whose words are all different.

    ``n_near`` counts the near words; ``near`` is the most frequent of them, on ties the
    first in code point order, and null where there is none. Empty words have no near ones
    but single characters.
    """
    group = Window.partitionBy("key").orderBy(F.desc("n"), "word")
    every = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leader, second = (F.nth_value(F.struct("word", "n"), k).over(every) for k in (1, 2))
    scanned = _rotations(words).select(
        "word", "n", "i", "whole", "first",
        F.count(F.lit(1)).over(every).alias("members"),
        F.sum(F.col("whole").cast("int")).over(every).alias("wholes"),
        F.sum(F.col("first").cast("int")).over(every).alias("firsts"),
        F.when(leader["word"] == F.col("word"), second).otherwise(leader).alias("other"),
    )
    # A shortened word is near all others of its group, but the whole one may count elsewhere.
    found = F.when(F.col("whole"), F.col("firsts")).otherwise(
        F.col("members") - 1 - F.when(F.col("first"), 0).otherwise(F.col("wholes"))
    )
    # The first whole rotation stays in any case, so that every word keeps a row.
    told = scanned.where("members > 1 or whole and i = 1").select("word", "n", found.alias("found"), "other")
    best = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other.n")).alias("n"), F.col("other.word").alias("word"))))
    return (
        told.groupBy("word", "n")
        .agg(F.sum("found").alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), following forms to the last; each pass doubles the distance."""
    chains = settled(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = chains.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        moved = settled(moved, "spelling-roots")
        chains = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return chains


def group_variants(words: DataFrame, dominance: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of (word, n).

    A word's ``form`` is its most frequent near word, if that occurs at least ``dominance``
    times as often, which must be more than once; else null. ``root`` is the last of the
    forms that follow from each other: the word itself, if it has none.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, or forms could lead back to a word")
    taken = F.col("near_n") >= dominance * F.col("n")
    named = settled(
        near_words(words).select(
            "word", F.when(taken, F.col("near")).alias("form"), "n", "n_near", F.when(taken, F.col("near_n")).alias("form_n")
        ),
        "near-words",
    )
    return named.join(_roots(named.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
