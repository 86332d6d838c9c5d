"""A character tagger in numpy: bidirectional LSTM with CRF transitions."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

WINDOW = 80


def character_classes() -> np.ndarray:
    """The input class of each code point: 0 is padding, signs used in personal data have their own."""
    classes = np.full(0x110000, 1, np.uint8)  # any other sign
    for code in range(0x250):
        if chr(code).isalpha():
            classes[code] = 3 if chr(code).isupper() else 2
    classes[0x250:0x2000] = 2
    classes[0x3000:0xE000] = 2
    for k, sign in enumerate("@.-+()_%/:, "):
        classes[ord(sign)] = 4 + k
    classes[[9, 10, 11, 12, 13]] = 16
    classes[ord("0"):ord("9") + 1] = 17
    return classes


CLASSES = 18


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def lstm_forward(x: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: bool = False):
    """Hidden states (time x rows x units) of class sequences ``x`` (time x rows)."""
    units = len(recurrent)
    h = c = np.zeros((x.shape[1], units), inputs.dtype)
    states, cache = [], []
    for step in x:
        gates = inputs[step] + h @ recurrent
        i, f, o = np.split(_sigmoid(gates[:, :3 * units]), 3, axis=1)
        g = np.tanh(gates[:, 3 * units:])
        before, last = c, h
        c = f * c + i * g
        t = np.tanh(c)
        h = o * t
        states.append(h)
        if keep:
            cache.append((i, f, o, g, t, before, last))
    return np.stack(states), cache


def lstm_backward(x, recurrent, cache, slope):
    """Gradients of the input table and the recurrent weights from those of the hidden states."""
    all_gates = np.empty((*x.shape, recurrent.shape[1]), slope.dtype)
    dh = dc = np.zeros_like(slope[0])
    for step in range(len(x) - 1, -1, -1):
        i, f, o, g, t, before, _ = cache[step]
        dh = dh + slope[step]
        dc = dc + dh * o * (1 - t * t)
        all_gates[step] = gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o),
                                dc * i * (1 - g * g)], axis=1)
        dh, dc = gates @ recurrent.T, dc * f
    flat = all_gates.reshape(-1, recurrent.shape[1])
    last = np.concatenate([c[-1] for c in cache])
    return np.eye(CLASSES, dtype=slope.dtype)[x.ravel()].T @ flat, last.T @ flat


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def crf_loss(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray):
    """Mean negative log-likelihood of the tags and its gradients for scores and transitions."""
    length, rows, _ = scores.shape
    ahead, back = [scores[0]], [np.zeros_like(scores[0])]
    for t in range(1, length):
        ahead.append(scores[t] + _logsumexp(ahead[-1][:, :, None] + moves, axis=1))
        back.append(_logsumexp(moves + (scores[-t] + back[-1])[:, None, :], axis=2))
    ahead, back = np.stack(ahead), np.stack(back[::-1])
    total = _logsumexp(ahead[-1], axis=1)
    at = np.arange(rows)
    right = sum(scores[t, at, tags[t]] for t in range(length)) + moves[tags[:-1], tags[1:]].sum(axis=0)
    d_scores = np.exp(ahead + back - total[:, None])
    np.subtract.at(d_scores, (np.arange(length)[:, None], at, tags), 1)
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None])
    d_moves = pairs.sum(axis=(0, 1))
    np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
    return (total - right).mean(), d_scores / rows, d_moves / rows


@dataclass
class Tagger:
    """The weights: input tables and recurrent weights of both directions, output layer, transitions."""

    inputs: np.ndarray
    recurrent: np.ndarray
    inputs_back: np.ndarray
    recurrent_back: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def fresh(cls, units: int, tags: int, seed: int = 0) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(size=shape) * 0.3
        model = cls(draw(CLASSES, 4 * units), draw(units, 4 * units), draw(CLASSES, 4 * units), draw(units, 4 * units),
                    draw(2 * units, tags), np.zeros(tags), np.zeros((tags, tags)))
        model.inputs[:, units:2 * units] += 1  # remember at first
        model.inputs_back[:, units:2 * units] += 1
        return model

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (time x rows x tags) of class sequences (time x rows)."""
        ahead, _ = lstm_forward(x, self.inputs, self.recurrent)
        back, _ = lstm_forward(x[::-1], self.inputs_back, self.recurrent_back)
        return np.concatenate([ahead, back[::-1]], axis=2) @ self.output + self.bias

    def loss(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The CRF loss and its gradients in the order of `weights`."""
        ahead, cache = lstm_forward(x, self.inputs, self.recurrent, keep=True)
        back, cache_back = lstm_forward(x[::-1], self.inputs_back, self.recurrent_back, keep=True)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        loss, slope, d_moves = crf_loss(states @ self.output + self.bias, self.moves, tags)
        d_states = slope @ self.output.T
        units = len(self.recurrent)
        return loss, [*lstm_backward(x, self.recurrent, cache, d_states[:, :, :units]),
                      *lstm_backward(x[::-1], self.recurrent_back, cache_back, d_states[::-1, :, units:]),
                      np.einsum("tbh,tbk->hk", states, slope), slope.sum(axis=(0, 1)), d_moves]

    def best_paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The most likely tags of sequences of any length from their scores (time x tags)."""
        lengths = np.array([len(s) for s in scores])
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        flat = np.concatenate(scores)
        # The sequences run side by side, the longest first.
        live = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        best, steps = flat[first], []
        for time, count in enumerate(live[1:].tolist(), 1):
            paths = best[:count, :, None] + self.moves
            steps.append(paths.argmax(axis=1).astype(np.uint8))
            best[:count] = paths.max(axis=1) + flat[first[:count] + time]
        tag, tags = best.argmax(axis=1), np.empty(len(flat), np.int64)
        for time in range(len(live) - 1, -1, -1):
            count = live[time]
            tags[first[:count] + time] = tag[:count]
            if time:
                tag[:count] = steps[time - 1][np.arange(count), tag[:count]]
        return np.split(tags, np.cumsum(lengths)[:-1])


def train_tagger(windows: np.ndarray, tags: np.ndarray, *, tag_count: int, units: int = 12, steps: int = 300,
                 rows: int = 32, rate: float = 0.04) -> Tagger:
    """Adam over random batches of windows (rows x time) and their tags."""
    model, rng = Tagger(*[w.astype(np.float32) for w in Tagger.fresh(units, tag_count).weights()]), np.random.default_rng(1)
    mean, square = [[np.zeros_like(w) for w in model.weights()] for _ in range(2)]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), rows)
        _, slopes = model.loss(windows[pick].T, tags[pick].T)
        size = np.sqrt(sum((g * g).sum() for g in slopes))
        for w, g, m, s in zip(model.weights(), slopes, mean, square):
            g = g / max(1.0, size / 5)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model
