"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Small enough to be trained on the driver within seconds from a few thousand windows,
and to be sent to every executor.
"""

from __future__ import annotations

import numpy as np

#: Characters are told apart by class: these one by one, the rest by kind.
SIGNS = "@.+-() _%"
CLASSES = len(SIGNS) + 5
HIDDEN = 12


def char_classes(text: str) -> np.ndarray:
    """The class of every character."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(code, len(_TABLE) - 1)]


def _class_of(char: str) -> int:
    if char in SIGNS:
        return SIGNS.index(char)
    kind = 0 if "0" <= char <= "9" else 1 if char.isascii() and char.isalpha() else 2 if char.isalpha() else 3 if char.isspace() else 4
    return len(SIGNS) + kind


_TABLE = np.array([_class_of(chr(c)) for c in range(0x250)], np.int8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Tags windows of character classes; ``tags`` counts the tags, 0 stands for none.

    Both directions run side by side: index 0 reads forwards, index 1 backwards.
    """

    def __init__(self, tags: int, seed: int = 3):
        random = np.random.default_rng(seed)
        self.tags = tags
        self.weights = {
            "x": random.normal(0, 0.3, (2, CLASSES, 4 * HIDDEN)),
            "h": random.normal(0, 0.3, (2, HIDDEN, 4 * HIDDEN)),
            "b": np.zeros((2, 1, 4 * HIDDEN)),
            "out": random.normal(0, 0.3, (2, HIDDEN, tags)),
            "bias": np.zeros(tags),
            "next": np.zeros((tags, tags)),
        }
        self.weights["b"][:, :, HIDDEN : 2 * HIDDEN] = 1.0  # remember at first

    def _read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores (windows, length, tags) and what the backward pass needs."""
        w, (count, length) = self.weights, x.shape
        h = np.zeros((2, count, HIDDEN), w["h"].dtype)
        c = np.zeros_like(h)
        both = np.stack([x, x[:, ::-1]])
        kept, states = [], np.empty((length, 2, count, HIDDEN), h.dtype)
        for t in range(length):
            z = np.stack([w["x"][d][both[d, :, t]] for d in (0, 1)]) + h @ w["h"] + w["b"]
            gate, new = _sigmoid(z[..., : 3 * HIDDEN]), np.tanh(z[..., 3 * HIDDEN :])
            i, f, o = gate[..., :HIDDEN], gate[..., HIDDEN : 2 * HIDDEN], gate[..., 2 * HIDDEN :]
            before, h_before = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            h = states[t] = o * squashed
            kept.append((i, f, o, new, before, h_before, squashed))
        scores = states[:, 0] @ w["out"][0] + states[::-1, 1] @ w["out"][1] + w["bias"]
        return scores.transpose(1, 0, 2), [both, kept, states]

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, seed: int = 5) -> None:
        """Learn from windows ``x`` and their tags ``y``, both (windows, length), by Adam on the CRF's likelihood.

        Steps shrink over the second half, so that the outcome does not hang on the last few
        batches, nor on how a machine rounds.
        """
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1 if len(x) else 1):
            chosen = random.integers(0, len(x), batch)
            slopes = self._slopes(x[chosen], y[chosen])
            size = np.sqrt(sum((s**2).sum() for s in slopes.values()))
            for k, s in slopes.items():
                s = s * min(1.0, 5.0 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * s
                square[k] = 0.99 * square[k] + 0.01 * s**2
                self.weights[k] -= rate * min(1.0, 2.02 - 2 * step / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, (count, length) = self.weights, x.shape
        scores, (both, kept, states) = self._read(x)
        # Forward and backward sums over all tag paths give each tag's and each step's probability.
        step = np.exp(w["next"])
        level = np.exp(scores - scores.max(2, keepdims=True))
        ahead, behind = np.empty_like(level), np.empty_like(level)
        ahead[:, 0] = level[:, 0] / level[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] @ step) * level[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        behind[:, -1] = 1
        for t in range(length - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * level[:, t + 1]) @ step.T
            behind[:, t] /= behind[:, t].sum(1, keepdims=True)
        tag = ahead * behind
        tag /= tag.sum(2, keepdims=True)
        pair = ahead[:, :-1, :, None] * step * (level[:, 1:] * behind[:, 1:])[:, :, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        truth = np.eye(self.tags)[y]
        error = (tag - truth) / count
        slope = {k: np.zeros_like(v) for k, v in w.items()}
        slope["next"] = (pair.sum((0, 1)) - np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])) / count
        slope["bias"] = error.sum((0, 1))
        by_time = error.transpose(1, 0, 2)
        from_out = np.stack([by_time, by_time[::-1]], 1)
        slope["out"] = np.einsum("tdnh,tdna->dha", states, from_out)
        dh, dc = np.zeros((2, count, HIDDEN)), np.zeros((2, count, HIDDEN))
        for t in range(length - 1, -1, -1):
            i, f, o, new, before, h_before, squashed = kept[t]
            dh = dh + from_out[t] @ w["out"].transpose(0, 2, 1)
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 2)
            for d in (0, 1):
                slope["x"][d] += np.eye(CLASSES)[both[d, :, t]].T @ dz[d]
            slope["h"] += h_before.transpose(0, 2, 1) @ dz
            slope["b"] += dz.sum(1, keepdims=True)
            dh, dc = dz @ w["h"].transpose(0, 2, 1), dc * f
        return slope

    def compact(self) -> Tagger:
        """The same tagger in single precision, for decoding."""
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window, by Viterbi."""
        scores = self._read(x)[0]
        total, come_from = scores[:, 0], []
        for t in range(1, x.shape[1]):
            ways = total[:, :, None] + self.weights["next"]
            come_from.append(ways.argmax(1))
            total = ways.max(1) + scores[:, t]
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = at = total.argmax(1)
        rows = np.arange(len(x))
        for t in range(x.shape[1] - 2, -1, -1):
            tags[:, t] = at = come_from[t][rows, at]
        return tags
