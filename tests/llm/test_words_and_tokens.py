"""Word-model scores, tokenizer alignment and spelling variants against brute-force versions.

All texts are invented for these tests.
"""

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from farelens.llm import alignment, spelling, word_model
from farelens.llm.recurrent import Recurrent

SCHEMA = "doc_id long, text string, score string, `n.a` int, doc int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "old", 7, 8) for i, t in enumerate(texts)], SCHEMA)


def small_network(seed=1):
    network = Recurrent.fresh(np.arange(70, 0, -1.0), 30, 20, width=6, seed=seed)
    draw = np.random.default_rng(seed)
    for name in ("class_out", "word_out"):
        network.weights[name] += draw.normal(0, 0.5, network.weights[name].shape).astype(np.float32)
    return network


def test_word_probabilities_add_up_to_one():
    network = small_network()
    states = np.random.default_rng(0).normal(0, 1, (1, 6)).astype(np.float32)
    found, _ = network._output(np.repeat(states, 72, axis=0), np.arange(72))
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-5)


def test_word_probabilities_add_up_to_one_however_far_apart_they_are():
    network = small_network()
    for name in ("class_out", "word_out"):
        network.weights[name] *= 300
    states = np.random.default_rng(0).normal(0, 1, (1, 6)).astype(np.float32)
    found, _ = network._output(np.repeat(states, 72, axis=0), np.arange(72))
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-5)


def test_training_reads_every_word_of_long_texts_once(monkeypatch):
    draw, read = np.random.default_rng(6), []

    def train_window(self, wanted, real, state, before, slopes):
        read.append(wanted[real])
        return state, before

    monkeypatch.setattr(Recurrent, "_train_window", train_window)
    texts = [draw.integers(0, 71, n) for n in (3000, 5, 1023, 1024, 2500, 0)]
    seen = small_network().train(texts, n_lanes=4)
    every = np.concatenate([*texts, np.full(len(texts), 71)])
    assert seen == len(every)
    assert np.bincount(np.concatenate(read)).tolist() == np.bincount(every).tolist()


def test_state_is_carried_over_windows_whatever_stands_beside_a_text():
    network, draw = small_network(), np.random.default_rng(4)
    texts = [draw.integers(0, 71, n) for n in (0, 1, 31, 32, 33, 500, 64)]
    together = network.log_likelihoods(texts)
    assert together == pytest.approx([network.log_likelihoods([t])[0] for t in texts], rel=1e-4)
    # A word near the end of a window tells on the probability of those in the next.
    changed = texts[5].copy()
    changed[28] = (changed[28] + 1) % 70
    tail = [network.log_likelihoods([t[:40]])[0] - network.log_likelihoods([t[:32]])[0] for t in (texts[5], changed)]
    assert tail[0] != tail[1]


def test_training_slopes_equal_finite_differences():
    network = small_network()
    wanted = np.random.default_rng(2).integers(0, 72, (5, 3))
    start = np.zeros((3, 6), np.float32), np.full(3, 71)
    slopes = {name: np.zeros_like(value) for name, value in network.weights.items()}
    network._train_window(wanted, wanted >= 0, *start, slopes)

    def loss():
        state, before, total = *start, 0.0
        table = network.weights["embed"] @ network.weights["enter"] + network.weights["gate_bias"]
        for row in wanted:
            state = network._step(table[before], state)[0]
            total -= network._output(state, row)[0].sum()
            before = row
        return total

    for name, value in network.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        kept, step = value[place], 1e-2
        value[place] = kept + step
        above = loss()
        value[place] = kept - step
        below = loss()
        value[place] = kept
        assert (above - below) / (2 * step) == pytest.approx(slopes[name][place], rel=0.05), name


def test_scores_count_every_word_and_learn_what_follows(spark, monkeypatch):
    monkeypatch.setattr(word_model, "FREQUENT_WORDS", 12)
    draw = random.Random(5)
    # Every word but the rare ones is followed by its successor.
    def chain(n):
        first = draw.randrange(10)
        return " ".join([f"W{(first + i) % 10}" for i in range(n)] + [f"rare{draw.randrange(40)}"])

    texts = [chain(draw.randrange(20, 60)) for _ in range(3000)]
    odd = [None, "", " \t\n", "w1" * 50_000, "unseen É é \x1c\xa0x w1", texts[0], texts[0]]
    model = word_model.learn_word_model(table(spark, texts), network_words=10)
    rows = word_model.score_texts(table(spark, odd + texts), model).orderBy("doc_id").collect()
    assert list(rows[0].asDict()) == ["doc_id", "n.a", "doc", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    counts = Counter(w for t in texts for w in [*t.lower().split(), "</s>"])
    total = sum(counts.values())
    for row, text in zip(rows, odd + texts, strict=True):
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + ["</s>"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    learnt = rows[len(odd) :]
    assert sum(r.score for r in learnt) > 0.8 * sum(r.base_score for r in learnt)
    assert rows[5].score == pytest.approx(rows[6].score)


def test_the_network_learns_from_all_texts(spark):
    # Every word is followed by its successor; hardly any text is among those that training begins with.
    texts = [" ".join(f"w{(first + i) % 10}" for i in range(400)) for first in range(2000)]
    docs = table(spark, texts).coalesce(1)
    model = word_model.learn_word_model(docs, "text", 10, 1)
    scores = word_model.score_texts(docs, model).agg({"score": "sum", "base_score": "sum"}).first()
    assert scores["sum(score)"] > 0.8 * scores["sum(base_score)"]


def test_an_empty_training_table_gives_defined_scores(spark):
    none = table(spark, ["x"]).where("false")
    model = word_model.learn_word_model(none)
    row = word_model.score_texts(table(spark, ["a b"]), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert math.isfinite(row.score)
    assert word_model.score_texts(none, model).count() == 0


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, alignment.PIECE_FILE)


def test_alignment_equals_brute_force(spark, tokenizer_files):
    draw = random.Random(3)
    parts = ["the", "Über", "naïve", " ", "  ", "\n", "\t x", "don't", "漢字仮名", "<|endoftext|>", "<s>", "😀", "12345", "　", "á", "\x1c", "--"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "   ", "an ▁ underline", "x" * 30_000, "y " * 20_000, " " * 3_000 + "z", texts[0], texts[0]]
    found = alignment.align_tokenizers(table(spark, texts), *tokenizer_files)
    left = tokenizers.Tokenizer.from_file(tokenizer_files[0])
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=tokenizer_files[1])
    bytes_a, bytes_b = alignment._byte_tokens(left.get_vocab(with_added_tokens=False)), alignment._piece_tokens(right)
    expected, counts, documents = {}, Counter(), defaultdict(set)
    for doc, text in enumerate(texts):
        a = left.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        if not text or not b"".join(bytes_a[i] for i in a) == f" {text}".encode() == b"".join(bytes_b[i] for i in b):
            continue
        ends_a, ends_b = (list(accumulate(len(sizes[i]) for i in ids)) for sizes, ids in ((bytes_a, a), (bytes_b, b)))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(f"{','.join(map(str, a[i:to_a]))}|{','.join(map(str, b[j:to_b]))}")
            links.append((a[to_a - 1], b[to_b - 1]))
            i, j = to_a, to_b
        counts.update(links)
        for pair in links:
            documents[pair].add(doc)
        expected[doc] = len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest()
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = found.documents.orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_a, n_b, n_groups, links, digest = expected.get(row.doc_id, (0, 0, 0, [], ""))
        best = sum(counts[pair] == highest[pair[1]] for pair in links)
        assert tuple(row)[4:] == (n_a, n_b, n_groups, len(links), best, sum(counts[p] for p in links), digest)
    pairs = {(r.a, r.b): (r.n_docs, r.n_links) for r in found.pairs.collect()}
    assert pairs == {pair: (len(documents[pair]), n) for pair, n in counts.items()}


def test_alignment_of_an_empty_table(spark, tokenizer_files):
    found = alignment.align_tokenizers(table(spark, [""]).where("false"), *tokenizer_files)
    assert found.documents.count() == found.pairs.count() == 0


def test_full_bitmaps_keep_their_positions():
    for positions in ([], [0, 65535], [*range(0, 65536, 3)]):
        assert alignment._positions(alignment._bitmap(np.array(positions, np.int64))).tolist() == positions


def distance_one(u, v):
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v, strict=True)) == 1
    short, long = sorted((u, v), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    draw = random.Random(8)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(1, 7))): draw.choice([1, 1, 5, 5, 25, 130]) for _ in range(260)}
    found = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = sorted((other for other in words if distance_one(word, other)), key=lambda w: (-words[w], w))
        forms[word] = near[0] if near and words[near[0]] >= 5 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
        assert found[word].form_n == words.get(forms[word])
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_letter_runs_of_odd_texts(spark):
    texts = [None, "", "Straße-STRAße straße9straße", "ÀÉÎ àéîàéî", "x" * 100_000, "kleine Kleine"] * 2
    found = {r.word: r.n for r in spelling.count_letter_runs(table(spark, texts), min_count=4).collect()}
    assert found == {"straße": 8, "kleine": 4}
    assert spelling.group_variants(spelling.count_letter_runs(table(spark, [None]))).count() == 0
