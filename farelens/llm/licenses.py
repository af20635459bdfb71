"""Finding licence notices with a trained paragraph classifier.

A softmax regression over sparse word n-grams assigns a passage to a licence family or
to none. It is trained on known notices, cut and embedded in other text, on notices of other
licences and on ordinary paragraphs; its probabilities are calibrated on variants it has not
seen. A family counts once the passage also resembles one of its notices, has the licence's
whole name and none of the words that would make it another licence's name. Passages are single lines and
overlapping windows of a paragraph's words, so that wrapped notices are found as well; a
passage is read again without the names found in it, as it may cite several licences.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.columns import add_from_text, quoted
from farelens.llm.words import Words, hash_words, runs_of_words, text_of_each
from farelens.sources.tables import table_path

UNKNOWN = "unknown"
#: Names under which each licence family is cited.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "AGPL-3.0 license", "AGPL"),
    "Apache": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license"),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause license"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0": ("CC0 1.0 Universal", "Creative Commons Zero public domain dedication"),
    "GPL": ("GNU General Public License, version 3", "GNU General Public License, version 2", "GPL-3.0 license"),
    "LGPL": ("GNU Lesser General Public License", "LGPL-2.1 license"),
    "MIT": ("MIT License", "MIT license terms"),
    "MPL": ("Mozilla Public License, version 2.0", "MPL-2.0 license"),
}
#: Short identifiers, as source files state them.
IDENTIFIERS = {
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"), "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"), "CC-BY": ("CC-BY-4.0",), "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",), "CC0": ("CC0-1.0",), "GPL": ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only"), "MIT": ("MIT",), "MPL": ("MPL-2.0",),
}
#: Licences of no listed family. Their notices count as none.
OTHER_LICENSES = (
    "Eclipse Public License 2.0", "EPL-2.0", "ISC License", "Unlicense", "zlib License", "Boost Software License 1.0",
    "Artistic License 2.0", "European Union Public Licence 1.2", "Common Development and Distribution License 1.0",
    "SIL Open Font License 1.1", "Academic Free License 3.0", "Server Side Public License",
    "CC BY-ND 4.0", "CC BY-NC-ND 4.0", "CC BY-NC-SA 4.0",
    "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
)
#: Words that turn one licence's name into another's.
DISTINGUISHING = (
    "affero lesser noncommercial nc sharealike sa noderivatives noderivs nd eclipse mozilla apache mit bsd isc boost "
    "artistic zlib agpl lgpl gpl mpl epl cc0 zero gnu creative"
)
SPDX_PHRASE = "SPDX-License-Identifier: {}"
#: How a text usually cites its licence.
PHRASES = (
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.",
    "Distributed under the terms of the {}.", "This software is available under the {}.", "License: {}",
)
#: Opening words of full licence texts.
OPENINGS = {
    "Apache": ("Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",),
    "AGPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation",),
    "GPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",),
    "LGPL": ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation",),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",),
}
#: Sentences about licences that are no notice.
OTHER_USES = (
    "You need a driver's license to rent a car.", "The license plate was stolen.", "The doctor lost her license.",
    "The general public is invited.", "He was released under the terms of his parole.", "This work is distributed to all.",
)
BACKGROUND_TEXTS = 1000
_VARIANTS = 24
#: Words per window and between the starts of two; every notice fits into one whole.
WINDOW_WORDS, WINDOW_STEP = 48, 16


class LicenseModel(NamedTuple):
    families: list[str]  # the first is unknown
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    notices: list[list[np.ndarray]]  # per family, the word pairs of each notice
    names: list[list[np.ndarray]]  # per family, the distinguishing words of each notice
    known: np.ndarray  # the word pairs of all notices
    naming: np.ndarray  # those that are more than a usual phrase
    least: np.ndarray  # per naming pair, the number of pairs in the shortest notice that has it


class Notice(NamedTuple):
    family: int
    probability: float
    resemblance: float
    words: np.ndarray  # places of the words shared with the known notice
    name: np.ndarray  # those that name the licence


def _ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of single words, pairs and triples, each with the number of its text."""
    words = hash_words(texts)
    grams = [(words.hashes, text_of_each(words.bounds))]
    for length in (2, 3):
        runs, bounds = runs_of_words(words, length)
        grams.append((runs, text_of_each(bounds)))
    return grams


def _present(grams: list[tuple[np.ndarray, np.ndarray]], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of known features."""
    pairs = [np.zeros(0, np.int64)]
    for hashes, owner in grams:
        at = np.searchsorted(features, hashes)
        at[at == len(features)] = 0
        hit = np.flatnonzero(features[at] == hashes)
        pairs.append(owner[hit] * len(features) + at[hit])
    found = np.unique(np.concatenate(pairs))
    return found // len(features), found % len(features)


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def notices() -> dict[str, list[str]]:
    """All known notices per family."""
    return {
        family: [p.format(name) for p in PHRASES for name in names]
        + [SPDX_PHRASE.format(name) for name in IDENTIFIERS[family]]
        + list(OPENINGS.get(family, ()))
        for family, names in NAMES.items()
    }


def learn_licenses(background: list[str]) -> LicenseModel:
    """Trains the classifier on the known notices and on ordinary paragraphs of the corpus."""
    known = notices()
    families = [UNKNOWN, *known]
    draw = np.random.default_rng(3)
    pairs = {f: [np.unique(runs_of_words(hash_words(pa.array([t])), 2)[0]) for t in texts] for f, texts in known.items()}
    every = np.unique(np.concatenate([p for family in pairs.values() for p in family]))
    plain = [t for t in background if not np.isin(runs_of_words(hash_words(pa.array([t])), 2)[0], every).any()]
    others = [p.format(name) for name in OTHER_LICENSES for p in (*PHRASES, SPDX_PHRASE)]
    texts = [*plain, *OTHER_USES, *others]
    labels = [0] * len(texts)
    filler = " ".join(plain[:200]).split() or ["text"]
    for label, family in enumerate(families[1:], 1):
        for notice in known[family]:
            for variant in range(_VARIANTS):
                words = notice.split()
                if variant and len(words) > 12:
                    cut = draw.integers(0, len(words) // 3)
                    words = words[cut : cut + max(10, len(words) // 2)]
                around = [draw.choice(filler, draw.integers(0, 12)).tolist() if variant % 3 else [] for _ in range(2)]
                texts.append(" ".join([*around[0], *words, *around[1]]))
                labels.append(label)
    target = np.array(labels)
    grams = _ngrams(pa.array(texts, pa.string()))
    notice_grams = _ngrams(pa.array([*others, *(t for ts in known.values() for t in ts)], pa.string()))
    features = np.unique(np.concatenate([hashes for hashes, _ in notice_grams]))
    rows, columns = _present(grams, features)
    matrix = np.zeros((len(texts), len(features) + 1), np.float32)
    matrix[rows, columns] = 1
    matrix[:, -1] = 1
    held = draw.random(len(texts)) < 0.2
    goal = np.eye(len(families), dtype=np.float32)[target]
    balance = (1 / np.bincount(target, minlength=len(families)))[target]
    balance = (balance * len(texts) / balance.sum()).astype(np.float32)[:, None]
    weights = np.zeros((matrix.shape[1], len(families)), np.float32)
    speed = np.zeros_like(weights)
    train, weight = matrix[~held], balance[~held]
    for _ in range(300):
        slope = train.T @ ((_softmax(train @ weights) - goal[~held]) * weight) / len(train) + 1e-4 * weights
        speed = 0.9 * speed - 1.0 * slope
        weights += speed
    # Calibration: the temperature with the best likelihood on unseen variants.
    scores = matrix[held] @ weights
    likelihood = {
        heat: np.log(np.maximum((_softmax(scores / heat) * goal[held]).sum(axis=1), 1e-9)).mean()
        for heat in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
    }
    weights /= max(likelihood, key=likelihood.get)
    phrases = np.concatenate([runs_of_words(hash_words(pa.array([p.format("\n")])), 2)[0] for p in (*PHRASES, SPDX_PHRASE)])
    naming = np.setdiff1d(every, phrases)
    least = np.full(len(naming), len(every))
    for notice in (n for family in pairs.values() for n in family):
        least[np.isin(naming, notice)] = np.minimum(least[np.isin(naming, notice)], len(notice))
    telling = _word_set((DISTINGUISHING,))
    names = [[np.intersect1d(hash_words(pa.array([t])).hashes, telling) for t in ts] for ts in known.values()]
    return LicenseModel(families, features, weights[:-1], weights[-1], [[], *pairs.values()], [[], *names], every, naming, least)


def _among(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in an ordered array, and whether it is there."""
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


@cache
def _word_set(texts: tuple[str, ...]) -> np.ndarray:
    return np.unique(hash_words(pa.array(texts)).hashes)


def _is_whole_name(
    hashes: np.ndarray, name: np.ndarray, names: list[np.ndarray], known: int, telling: np.ndarray, joining: np.ndarray
) -> bool:
    """Whether a passage has all distinguishing words of a notice, and near its name none of another licence's."""
    low, high = max(0, int(name[0]) - 2), int(name[-1]) + 3
    joints = np.flatnonzero(np.isin(hashes[low:high], joining)) + low
    low = max([low, *joints[joints < name[0]]])
    high = min([high, *joints[joints > name[-1]]])
    found = np.intersect1d(hashes[low:high], telling)
    return bool(np.isin(names[known], found).all() and np.isin(found, np.concatenate(names)).all())


def _notices_in(
    hashes: np.ndarray, model: LicenseModel, min_probability: float, min_resemblance: float
) -> list[Notice]:
    """The licences that a passage cites, each with its words' places in the passage."""
    usual, joining = _word_set((*PHRASES, SPDX_PHRASE)), _word_set(("and", "or"))
    telling = _word_set((DISTINGUISHING,))
    found: list[Notice] = []
    places = np.arange(len(hashes))
    while len(places) > 1:
        words = Words(hashes[places], np.array([0, len(places)]), [])
        pairs = runs_of_words(words, 2)[0]
        grams = [words.hashes, pairs, runs_of_words(words, 3)[0]]
        _, columns = _present([(g, np.zeros(len(g), np.int64)) for g in grams], model.features)
        chances = _softmax((model.weights[columns].sum(axis=0) + model.bias)[None])[0]
        names = np.isin(pairs, model.naming)
        confirmed = None
        for family in np.argsort(-chances, kind="stable"):
            # Against no licence at all, since several licences share the rest.
            probability = float(chances[family] / (chances[family] + chances[0]))
            if family == 0 or probability < min_probability:
                break
            alike, known = max(((float(np.isin(n, pairs).mean()), i) for i, n in enumerate(model.notices[family])))
            shared = np.isin(pairs, model.notices[family][known])
            if alike >= min_resemblance and (shared & names).any():
                at = np.flatnonzero(shared & names)
                name = np.union1d(at, at + 1)
                own = np.flatnonzero(~np.isin(words.hashes[name], usual))
                if len(own) and _is_whole_name(words.hashes, name[own], model.names[family], known, telling, joining):
                    at = np.flatnonzero(shared)
                    confirmed = Notice(int(family), probability, alike, places[np.union1d(at, at + 1)], places[name[own[0] :]])
                    break
        if confirmed is None:
            break
        found.append(confirmed)
        places = places[~np.isin(places, confirmed.name) & ~np.isin(hashes[places], joining)]
    return found


def find_licenses(
    docs: DataFrame, model: LicenseModel, text: str = "text", min_probability: float = 0.5, min_resemblance: float = 0.6
) -> DataFrame:
    """``docs`` with ``licenses``: the notices found in each whole text, in order.

    Each has the number of the line it begins in, the licence family, its probability,
    the share of a known notice's word pairs that it has, and the text of its lines. A
    paragraph ends at a line without words. Null and empty texts have none. An input
    column called licenses is replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = pc.split_pattern(texts, "\n")
        lines, parents = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy()
        hashes, bounds, _ = hash_words(lines)
        found: list[list[dict[str, object]]] = [[] for _ in range(len(texts))]
        filled = np.diff(bounds) > 0
        begins = filled.copy()
        begins[1:] &= ~filled[:-1] | (parents[1:] != parents[:-1])
        paragraphs = np.append(bounds[:-1][begins], len(hashes))
        pairs, pair_bounds = runs_of_words(Words(hashes, paragraphs, []), 2)
        # The place of each pair's first word; a paragraph's last word begins none.
        places = np.arange(len(pairs)) + np.repeat(paragraphs[:-1] - pair_bounds[:-1], np.diff(pair_bounds))
        # Only pairs with enough other known ones around them can belong to a notice.
        known = np.flatnonzero(_among(pairs, model.known)[1])
        at, names = _among(pairs[known], model.naming)
        near = places[known]
        around = np.searchsorted(near, near + WINDOW_WORDS, "right") - np.searchsorted(near, near - WINDOW_WORDS)
        naming = near[names & (around >= min_resemblance * model.least[at] - 1e-9)]
        taken: set[int] = set()

        def read(start: int, end: int) -> None:
            for notice in _notices_in(hashes[start:end], model, min_probability, min_resemblance):
                name = range(start + int(notice.name[0]), start + int(notice.name[-1]) + 1)
                if not taken.isdisjoint(name):
                    continue
                taken.update(name)
                first, last = np.searchsorted(bounds, start + notice.words[[0, -1]], "right") - 1
                parent = int(parents[first])
                found[parent].append({
                    "paragraph": int(first - np.searchsorted(parents, parent)), "family": model.families[notice.family],
                    "probability": notice.probability, "resemblance": notice.resemblance,
                    "notice": "\n".join(lines.slice(first, last - first + 1).to_pylist()),
                })

        for line in np.unique(np.searchsorted(bounds, naming, "right") - 1):
            if bounds[line + 1] - bounds[line] <= WINDOW_WORDS:
                read(int(bounds[line]), int(bounds[line + 1]))
        left = np.array([p for p in naming.tolist() if p not in taken and p + 1 not in taken], np.int64)
        windows: set[tuple[int, int]] = set()
        for place, number in zip(left.tolist(), (np.searchsorted(paragraphs, left, "right") - 1).tolist(), strict=True):
            low, high = int(paragraphs[number]), int(paragraphs[number + 1])
            step = (place - low) // WINDOW_STEP
            for start in range(max(0, step - WINDOW_WORDS // WINDOW_STEP + 1), step + 1):
                windows.add((low + start * WINDOW_STEP, min(high, low + start * WINDOW_STEP + WINDOW_WORDS)))
        for start, end in sorted(windows):
            read(start, end)
        for notices_found in found:
            notices_found.sort(key=lambda n: n["paragraph"])
        fields = [("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
                  ("resemblance", pa.float64()), ("notice", pa.string())]
        return [pa.array(found, pa.list_(pa.struct(fields)))]

    notice = T.StructType.fromDDL("paragraph int, family string, probability double, resemblance double, notice string")
    return add_from_text(docs, text, [T.StructField("licenses", T.ArrayType(notice))], compute, keep_text=False)


def background_paragraphs(docs: DataFrame, text: str = "text", max_texts: int = BACKGROUND_TEXTS) -> list[str]:
    """The first paragraph of about ``max_texts`` documents, chosen by a hash of it."""
    lines = docs.select(F.split(F.col(quoted(text)), "\n")[0].alias("line")).where("length(line) between 20 and 1000")
    lines = lines.distinct()
    share = min(1.0, max_texts / max(1, lines.count()))
    chosen = lines.where(F.pmod(F.xxhash64("line"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return sorted(r.line for r in chosen.collect())


def list_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per licence notice in the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_licenses(docs, learn_licenses(background_paragraphs(docs)))
    return found.select("doc_id", F.inline("licenses"))
