"""A gated recurrent word model with a class-factored softmax, in NumPy.

The probability of a word is that of its class, given all words before it, times its
probability within the class. Words are numbered by frequency and classes are runs of
CLASS_SIZE numbers, so that two small softmaxes replace one over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

CLASS_SIZE = 48
_WINDOW = 32
_SCORED_LANES = 2048
_SCORED_AT_ONCE = 1 << 15
_TRAINED_PIECE = 1024
# States that meet a softmax at once; their logits stay in the cache.
_BLOCK = 1024


def _squash(values: np.ndarray) -> np.ndarray:
    """Softsign: from -1 to 1 like the hyperbolic tangent, at a tenth of its time."""
    return values / (1 + np.abs(values))


def _squash_slope(squashed: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(squashed))


def _add_choices(states, out, choices, found, back=None, slopes=None) -> None:
    """Adds the log-probability (base e) of each state's choice under a softmax to ``found``.

    The last row of ``out`` is the bias, and the last column of ``states`` is one. With ``slopes``,
    adds the loss's slopes by ``out`` to them, and those by state to ``back``.
    """
    for start in range(0, len(states), _BLOCK):
        part = slice(start, start + _BLOCK)
        inner, at = states[part], (choices[part], np.arange(len(states[part])))
        # Choices come first, so that sums over them run along unbroken memory.
        shares = out.T @ inner.T
        log_chosen = shares[at]
        np.exp(shares, out=shares)
        total = shares.sum(axis=0)
        if not (total.min() > 1e-30 and total.max() < 1e30):
            # Beyond what floats hold, all are taken relative to the largest.
            shares = out.T @ inner.T
            shares -= shares.max(axis=0)
            log_chosen = shares[at]
            np.exp(shares, out=shares)
            total = shares.sum(axis=0)
        found[part] += log_chosen - np.log(total)
        if slopes is not None:
            shares /= total
            shares[at] -= 1
            slopes += (shares @ inner).T
            back[part] += shares.T @ out[:-1].T


class Recurrent:
    """Weights of one model.

    Words have the numbers 0 to n_words - 1. Two more symbols are predicted as classes of
    their own: n_words is any other word, n_words + 1 the end of a text, which is also
    what every text begins after.
    """

    def __init__(self, n_words: int, weights: dict[str, np.ndarray]):
        self.n_words = n_words
        self.weights = weights

    @staticmethod
    def fresh(counts: np.ndarray, other: float, end: float, width: int = 24, seed: int = 11) -> Recurrent:
        """A model that gives every word its share of the corpus, whatever came before.

        ``counts`` are the words' corpus counts, ``other`` and ``end`` those of the two symbols.
        """
        draw = np.random.default_rng(seed)
        n_words = len(counts)
        n_classes = -(-n_words // CLASS_SIZE)
        padded = np.zeros(n_classes * CLASS_SIZE)
        padded[:n_words] = counts
        by_class = padded.reshape(n_classes, CLASS_SIZE)
        with np.errstate(divide="ignore"):
            within = np.log(by_class / np.maximum(by_class.sum(axis=1, keepdims=True), 1))
        outer = np.append(by_class.sum(axis=1), [other, end]) + 0.5
        weights = {
            "embed": draw.normal(0, 0.3, (n_words + 2, width)),
            "enter": draw.normal(0, width**-0.5, (width, 3 * width)),
            "carry": draw.normal(0, width**-0.5, (width, 3 * width)),
            "gate_bias": np.zeros(3 * width),
            "class_out": np.zeros((width, n_classes + 2)),
            "class_bias": np.log(outer / outer.sum()),
            "word_out": np.zeros((n_classes, width, CLASS_SIZE)),
            # Places after the last word can't be drawn.
            "word_bias": np.maximum(within, -1e4),
        }
        return Recurrent(n_words, {name: value.astype(np.float32) for name, value in weights.items()})

    def _class_of(self, symbols: np.ndarray) -> np.ndarray:
        n_classes = len(self.weights["word_bias"])
        return np.where(symbols < self.n_words, symbols // CLASS_SIZE, n_classes + symbols - self.n_words)

    def _step(self, entered: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what its slope needs; ``entered`` is the symbol's share of the gates.

        Fastest where both lie column by column in memory, as the gates are then unbroken.
        """
        width = state.shape[1]
        carried = (self.weights["carry"].T @ state.T).T
        gates = _squash(entered[:, : 2 * width] + carried[:, : 2 * width]) * np.float32(0.5) + np.float32(0.5)
        keep, reset = gates[:, :width], gates[:, width:]
        offer = _squash(entered[:, 2 * width :] + reset * carried[:, 2 * width :])
        return offer + keep * (state - offer), keep, reset, offer, carried[:, 2 * width :]

    def _output(self, states: np.ndarray, symbols: np.ndarray, slopes: dict[str, np.ndarray] | None = None):
        """Log-probability (base e) of each symbol after its state; with ``slopes``, adds the loss's to them.

        Returns the slope by state too, which is None without ``slopes``.
        """
        weights = self.weights
        # Words of one class are handled together.
        classes = self._class_of(symbols)
        order = np.argsort(classes.astype(np.min_scalar_type(len(weights["class_bias"]))), kind="stable")
        classes, places = classes[order], symbols[order] % CLASS_SIZE
        inner = np.ones((len(order), states.shape[1] + 1), np.float32)
        inner[:, :-1] = np.take(states, order, axis=0)
        class_out = np.vstack([weights["class_out"], weights["class_bias"]])
        word_out = np.concatenate([weights["word_out"], weights["word_bias"][:, None]], axis=1)
        found = np.zeros(len(order), np.float32)
        cuts = np.searchsorted(classes, np.arange(len(word_out) + 1))
        parts = [(number, slice(cuts[number], cuts[number + 1])) for number in np.flatnonzero(np.diff(cuts))]
        returned = np.empty_like(order)
        returned[order] = np.arange(len(order))
        with np.errstate(over="ignore"):
            if slopes is None:
                _add_choices(inner, class_out, classes, found)
                for number, part in parts:
                    _add_choices(inner[part], word_out[number], places[part], found[part])
                return found[returned], None
            back = np.zeros_like(states)
            by_class, by_word = np.zeros_like(class_out), np.zeros_like(word_out)
            _add_choices(inner, class_out, classes, found, back, by_class)
            for number, part in parts:
                _add_choices(inner[part], word_out[number], places[part], found[part], back[part], by_word[number])
        slopes["class_out"] += by_class[:-1]
        slopes["class_bias"] += by_class[-1]
        slopes["word_out"] += by_word[:, :-1]
        slopes["word_bias"] += by_word[:, -1]
        return found[returned], np.take(back, returned, axis=0)

    def log_likelihoods(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Natural logarithm of the probability of every text, its end included.

        Texts are arrays of symbols without the end. They are read side by side in windows,
        the state carried from one window to the next, so memory doesn't grow with length.
        """
        scores = np.zeros(len(texts))
        table = self.weights["embed"] @ self.weights["enter"] + self.weights["gate_bias"]
        lengths = np.array([len(t) + 1 for t in texts], np.int64)
        by_length = np.argsort(-lengths, kind="stable")
        for first in range(0, len(texts), _SCORED_LANES):
            lanes = by_length[first : first + _SCORED_LANES]
            state = np.zeros((len(lanes), self.weights["carry"].shape[0]), np.float32)
            before = np.full(len(lanes), self.n_words + 1, np.int64)
            read, held = [], 0
            for start in range(0, int(lengths[lanes[0]]), _WINDOW):
                # The longest come first, so the lanes still running are a prefix.
                live = int(np.searchsorted(-lengths[lanes], -start, "left"))
                steps = int(min(_WINDOW, lengths[lanes[0]] - start))
                wanted = np.full((steps, live), -1, np.int64)
                for lane in range(live):
                    piece = texts[lanes[lane]][start : start + steps]
                    wanted[: len(piece), lane] = piece
                    if len(piece) < steps:
                        wanted[len(piece), lane] = self.n_words + 1
                state, before = state[:live], before[:live]
                states = np.empty((steps, live, state.shape[1]), np.float32)
                for step in range(steps):
                    state = self._step(np.asfortranarray(np.take(table, before, axis=0)), state)[0]
                    states[step] = state
                    before = np.maximum(wanted[step], 0)
                real = wanted >= 0
                read.append((states[real], wanted[real], lanes[np.nonzero(real)[1]]))
                held += len(read[-1][1])
                if held >= _SCORED_AT_ONCE or start + steps == lengths[lanes[0]]:
                    states, symbols, owners = (np.concatenate(part) for part in zip(*read, strict=True))
                    found, _ = self._output(states, symbols)
                    scores += np.bincount(owners, weights=found, minlength=len(texts))
                    read, held = [], 0
        return scores

    def train(self, texts: Iterable[np.ndarray], rate: float = 0.01, n_lanes: int = 128) -> int:
        """One pass of gradient steps over the texts; returns the number of symbols seen.

        ``n_lanes`` texts are read side by side; more take less time a word, in fewer steps.

        Slopes go back through one window and stop there (truncated backpropagation), while
        the state goes on. Texts are taken as places become free. One of more than
        _TRAINED_PIECE words is read in several pieces, so that no place runs on alone.
        """
        weights = self.weights
        source = (piece for text in texts for piece in self._pieces(text))
        first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        width = weights["carry"].shape[0]
        state = np.zeros((n_lanes, width), np.float32)
        lanes: list[Iterator[np.ndarray] | None] = [None] * n_lanes
        before = np.full(n_lanes, self.n_words + 1, np.int64)
        seen = rounds = 0
        while True:
            wanted = np.full((_WINDOW, n_lanes), -1, np.int64)
            for lane in range(n_lanes):
                piece = next(lanes[lane], None) if lanes[lane] is not None else None
                if piece is None:
                    before[lane], lanes[lane] = next(source, (0, None))
                    if lanes[lane] is None:
                        continue
                    piece = next(lanes[lane])
                    state[lane] = 0
                wanted[: len(piece), lane] = piece
            real = wanted >= 0
            if not real.any():
                return seen
            seen += int(real.sum())
            rounds += 1
            slopes = {name: np.zeros_like(value) for name, value in weights.items()}
            state, before = self._train_window(wanted, real, state, before, slopes)
            step = rate / (1 - 0.9**rounds) * (1 - 0.99**rounds) ** 0.5
            for name, slope in slopes.items():
                slope /= int(real.sum())
                first[name] *= 0.9
                first[name] += 0.1 * slope
                slope *= slope
                second[name] *= 0.99
                second[name] += 0.01 * slope
                np.sqrt(second[name], out=slope)
                slope += 1e-6
                np.divide(first[name], slope, out=slope)
                slope *= step
                weights[name] -= slope

    def _pieces(self, text: np.ndarray) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Pieces of a text, each as the symbol before it and its windows."""
        text = np.append(text, self.n_words + 1)
        for start in range(0, len(text), _TRAINED_PIECE):
            piece = text[start : start + _TRAINED_PIECE]
            yield int(text[start - 1]), iter([piece[at : at + _WINDOW] for at in range(0, len(piece), _WINDOW)])

    def _train_window(self, wanted, real, state, before, slopes):
        """Adds the slopes of one window, and returns the state and symbols that the next one begins with."""
        weights, width = self.weights, state.shape[1]
        inputs = np.vstack([before, np.maximum(wanted[:-1], 0)])
        table = weights["embed"] @ weights["enter"] + weights["gate_bias"]
        trace, states = [], np.empty((*wanted.shape, width), np.float32)
        state = np.asfortranarray(state)
        for step in range(len(wanted)):
            after, *rest = self._step(np.asfortranarray(np.take(table, inputs[step], axis=0)), state)
            trace.append((state, *rest))
            states[step] = state = after
        _, back = self._output(states[real], wanted[real], slopes)
        slope_out = np.zeros_like(states)
        slope_out[real] = back
        by_input = np.empty_like(states)
        through = np.empty((3 * width, wanted.shape[1]), np.float32)
        slope = np.zeros((width, wanted.shape[1]), np.float32)
        for step in range(len(wanted) - 1, -1, -1):
            earlier, keep, reset, offer, carried = (part.T for part in trace[step])
            slope += slope_out[step].T
            by_offer = slope * (1 - keep) * _squash_slope(offer)
            through[:width] = slope * (earlier - offer) * _squash_slope(2 * keep - 1) * 0.5
            through[width : 2 * width] = by_offer * carried * _squash_slope(2 * reset - 1) * 0.5
            through[2 * width :] = by_offer
            slopes["enter"] += np.take(weights["embed"], inputs[step], axis=0).T @ through.T
            slopes["gate_bias"] += through.sum(axis=1)
            by_input[step] = (weights["enter"] @ through).T
            through[2 * width :] *= reset
            slopes["carry"] += earlier @ through.T
            slope = slope * keep + weights["carry"] @ through
        # Slopes of equal symbols are added up together.
        inputs = inputs.ravel()
        order = np.argsort(inputs.astype(np.min_scalar_type(self.n_words + 1)), kind="stable")
        symbols, starts = np.unique(inputs[order], return_index=True)
        slopes["embed"][symbols] += np.add.reduceat(np.take(by_input.reshape(-1, width), order, axis=0), starts, axis=0)
        return state, np.maximum(wanted[-1], 0)
