"""Deduplication, decontamination, counting and classification against brute-force versions.

All texts are invented for these tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelens.llm import decontamination, exact_dedup, language, licenses, near_duplicates, token_counts, toxicity
from farelens.llm.components import connected_components
from farelens.llm.words import hash_words, runs_of_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, score string, `n.words` int"


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "xx", "kept", 7) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def sentence(draw, n, vocabulary=400):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def test_word_hashes_follow_the_pattern():
    texts = ["", "A b a", "É-é x9", "--", "naïve word", "b" * 3_000_000 + " b", "end"]
    found = hash_words(pa.array(texts), (2,))
    expected = [words_of(t) for t in texts]
    assert np.diff(found.bounds).tolist() == [len(w) for w in expected]
    names = {}
    for word, value in zip([w for ws in expected for w in ws], found.hashes.tolist(), strict=True):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)
    runs, bounds = runs_of_words(found, 2)
    assert np.diff(bounds).tolist() == [max(len(w) - 1, min(len(w), 1)) for w in expected]
    assert runs[0] != runs[1]


def test_sliced_and_empty_arrays_hash_alike():
    whole = hash_words(pa.array(["x", "one two", "three"])).hashes
    assert hash_words(pa.array(["x", "one two", "three"]).slice(1, 1)).hashes.tolist() == whole[1:3].tolist()
    assert hash_words(pa.array([], pa.string())).bounds.tolist() == [0]


@pytest.mark.parametrize("bits", [8, 20, 60])
def test_quotient_filters_merge_without_loss(bits):
    draw = np.random.default_rng(bits)
    total, parts = Counter(), []
    for size in (0, 1, 60, 200):
        values = draw.integers(0, min(1 << bits, 300), size).astype(np.uint64) * np.uint64(max(1, (1 << bits) // 300))
        total.update(values.tolist())
        distinct, counts = np.unique(values, return_counts=True)
        built = exact_dedup.QuotientFilter.build(distinct, counts, bits)
        assert [x.tolist() for x in built.items()] == [distinct.tolist(), counts.tolist()]
        parts.append(built.items())
    values, counts = exact_dedup.count_values(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    assert dict(zip(values.tolist(), counts.tolist(), strict=True)) == dict(total)


def test_exact_copies(spark):
    texts = ["a b", "ab", None, "", " \t\n", "a b", "a  b", "c" * 100_000, "c" * 100_000 + "\n", "a  b"]
    found = {r.doc_id: r for r in exact_dedup.label_exact_copies(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    for same, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), i == keep)
            assert row.text_sha256 == hashlib.sha256(same.encode()).hexdigest()
    left = exact_dedup.drop_exact_copies(table(spark, texts))
    assert left.columns == ["doc_id", "text", "lang", "score", "n.words"]
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, r in found.items() if r.kept)


def test_rows_repeated_with_their_id_leave_one(spark):
    left = exact_dedup.drop_exact_copies(table(spark, ["x", "x", "x"], [5, 5, None]))
    assert [r.doc_id for r in left.collect()] == [5]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [None, "", "one two", "One, two!", "--"]
    for _ in range(12):
        base = sentence(draw, 120).split()
        for edits in (0, 0, 1, 2, 3, 4, 6, 30):
            changed = list(base)
            for at in draw.sample(range(len(base)), edits):
                changed[at] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, root = Counter(), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.label_near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_links, r.class_id) for r in found} == {
        i: (links[i], root[i]) for i in range(len(texts))
    }
    left = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(root))
    assert left.columns == ["doc_id", "text", "lang", "score", "n.words"]


def test_large_groups_are_verified_in_blocks(spark, monkeypatch):
    draw = random.Random(8)
    base = sentence(draw, 200).split()
    texts = [" ".join([*base[:-2], f"a{i}", f"b{i}"]) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "_BLOCK", 16)
    found = near_duplicates.label_near_duplicates(table(spark, texts)).collect()
    assert {(r.class_id, r.n_links, r.class_size) for r in found} == {(0, 59, 60)}


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    limits = [near_duplicates.fewest_matches(n, 0.8, 1e-6) for n in (25, 50, 75, 100, 125)]
    assert limits == sorted(limits)
    assert 0 < limits[0] < 20 < limits[-1] < 100


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_decontamination_equals_brute_force(spark):
    draw = random.Random(6)
    items = [(str(i), sentence(draw, n, 5)) for i, n in enumerate((0, 1, 3, 13, 14, 30))] + [("9", None), ("3", "w1 w1")]
    texts = [sentence(draw, 300, 5) for _ in range(20)] + [None, "", "W1", "x " * 5000 + items[5][1], items[4][1]]
    windows = defaultdict(set)
    for item, text in items[2:]:
        words = words_of(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[start : start + 13])].add(item)
    benchmark = spark.createDataFrame(items[2:], "item_id string, text string")
    found = decontamination.find_benchmark_passages(table(spark, texts), benchmark)
    assert "text" in found.columns and "n.words" in found.columns
    for row in found.collect():
        words = words_of(texts[row.doc_id])
        hit, met = set(), set()
        for window, owners in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start : start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    met |= owners
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(met))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        left = decontamination.remove_passages(texts[row.doc_id] or "", row.hit_words)
        assert len(words_of(left)) == len(words) - len(hit)


def test_empty_benchmark_finds_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_benchmark_passages(table(spark, ["a b c"]), benchmark)
    assert [(r.n_words, r.n_hit, r.contaminated) for r in found.collect()] == [(3, 0, False)]


def test_token_length_table(spark, tmp_dir):
    path = f"{tmp_dir}/ranks"
    with open(path, "w") as file:
        import base64

        file.writelines(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256))
    texts = ["abc", "", None, "de", "é", "x" * 5000, "<|endoftext|>"]
    counted = token_counts.with_token_counts(table(spark, texts), path)
    lengths = [len((t or "").encode()) for t in texts]
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == dict(enumerate(lengths))
    for row in token_counts.length_table(counted).collect():
        assert row.documents == lengths.count(row.length)
        assert row.documents_longer == sum(n > row.length for n in lengths)
        assert row.tokens_fitting == sum(n for n in lengths if n <= row.length)
        assert row.tokens_truncated == sum(min(n, row.length) for n in lengths)
    assert token_counts.length_table(counted.limit(0)).count() == 0


def test_toxicity_of_unseen_texts(spark):
    draw = random.Random(2)
    insults = ("grumf", "grumfo", "zokk", "idiot")
    rows = []
    for i in range(600):
        words = sentence(draw, draw.randrange(5, 80)).split()
        toxic = i % 5 == 0
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(insults) + draw.choice(("", "en", "s")[: 1 + 2 * (i % 2)])
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled.where("doc_id < 400"))
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 400"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.95
    odd = toxicity.score_toxicity(table(spark, [None, "", "-" * 10]), model)
    assert all(0 <= r.score < 0.3 and r.predicted == 0 for r in odd.collect())
    assert odd.columns.count("score") == 1


def test_copies_do_not_fill_the_toxicity_sample(spark):
    rows = [("the same words", 1)] * 500 + [(None, 0), ("", 0), ("unlabelled", None), ("other words", 0)]
    sample = toxicity.training_texts(spark.createDataFrame(rows, "text string, toxic int"), "text", "toxic", 10_000)
    assert sorted(map(tuple, sample.collect())) == [("", 0.0), ("other words", 0.0), ("the same words", 1.0)]


def test_toxicity_without_labels_knows_the_lexicon(spark):
    model = toxicity.learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    found = toxicity.score_toxicity(table(spark, ["you idiot, you moron", "good day"]), model).collect()
    assert [r.predicted for r in found] == [1, 0]


def test_label_model_outvotes_a_wrong_label_and_discounts_repeated_voters():
    draw = np.random.default_rng(1)
    truth = draw.random(2000) < 0.3
    votes = np.stack([np.where(draw.random(2000) < 0.9, truth, ~truth) for _ in range(5)], axis=1)
    given = np.where(draw.random(2000) < 0.97, truth, ~truth)
    posterior = toxicity.posterior_labels(votes, given, trust=0.9)
    assert ((posterior > 0.5) == truth).mean() > (given == truth).mean()
    repeated = toxicity.posterior_labels(np.repeat(votes[:, :1], 20, axis=1), given, trust=0.98)
    assert ((repeated > 0.5) == given).mean() > 0.95


def test_language_of_unseen_texts(spark):
    draw = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "eit"], "cc": ["éau", "que", "ion"]}
    rows = []
    for i in range(300):
        lang = "abc"[i % 3] * 2
        text = " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(20))
        rows.append((i, text, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language.learn_prototypes(docs.where("doc_id < 200"))
    found = language.identify_language(docs.where("doc_id >= 200"), prototypes).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found)
    odd = language.identify_language(table(spark, [None, "", "123 !?", "x"]), prototypes).collect()
    assert [(r.lang_pred, r.score) for r in odd[:3]] == [("und", 0.0)] * 3
    assert language.learn_prototypes(docs.limit(0)) == {}


def test_rare_languages_and_copies_in_the_language_sample(spark):
    draw = random.Random(4)
    common = [("".join(draw.choices("abcdefgh ", k=60)), "common") for _ in range(3000)]
    rare = [("".join(draw.choices("opqrstuv ", k=60)), "rare") for _ in range(3)]
    docs = spark.createDataFrame(common + rare, "text string, lang string")
    prototypes = language.learn_prototypes(docs, max_texts=20)
    assert sorted(prototypes) == ["common", "rare"]
    copied = spark.createDataFrame(common + rare + rare[:1] * 2000, "text string, lang string")
    again = language.learn_prototypes(copied, max_texts=20)
    assert all(abs(again[name] - prototypes[name]).max() < 1e-5 for name in prototypes)


def test_licence_notices(spark):
    draw = random.Random(5)
    model = licenses.learn_licenses([sentence(draw, 12) for _ in range(200)])
    lines = {
        "MIT": "Released under the MIT License.",
        "GPL": "This file is licensed under the GNU General Public License, version 3, see below.",
        "CC-BY-NC": "Text and pictures are licensed under CC BY-NC 4.0.",
        "Apache": "Copyright 2020 the authors. Licensed under the Apache License, Version 2.0.",
    }
    texts = [f"{sentence(draw, 30)}\n\n{line}\n{sentence(draw, 9)}" for line in lines.values()]
    texts += [None, "", "My driver's license plate is old.", sentence(draw, 5000), "\n\n"]
    found = licenses.find_licenses(table(spark, texts), model).select("doc_id", F.inline("licenses")).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in sorted(found)] == [(i, 2, f) for i, f in enumerate(lines)]
    assert [r.notice for r in sorted(found)] == list(lines.values())


def test_wrapped_and_joint_licence_notices(spark):
    draw = random.Random(6)
    model = licenses.learn_licenses([sentence(draw, 12) for _ in range(200)])
    wrapped = (
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:"
    )
    cases = {
        f"{sentence(draw, 9)}\n\n{wrapped}\n\n{sentence(draw, 9)}": ["BSD"],
        "Licensed under MIT or Apache-2.0": ["Apache", "MIT"],
        "Licensed under the Apache License, Version 2.0 or the MIT License.": ["Apache", "MIT"],
        "Licensed under the GNU Lesser General Public License, version 3.": ["LGPL"],
        f"{sentence(draw, 300)} Released under the MIT License. {sentence(draw, 300)} "
        f"Licensed under the Mozilla Public License, version 2.0. {sentence(draw, 90)}": ["MIT", "MPL"],
    }
    found = licenses.find_licenses(table(spark, list(cases)), model).select("doc_id", F.inline("licenses")).collect()
    assert [sorted(r.family for r in found if r.doc_id == i) for i in range(len(cases))] == list(cases.values())
    assert [(r.paragraph, r.notice) for r in found if r.doc_id == 0] == [(2, wrapped)]
