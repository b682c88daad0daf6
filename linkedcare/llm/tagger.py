"""A character tagger in numpy: a bidirectional LSTM scores tags, a chain of transitions joins them."""

from __future__ import annotations

import numpy as np

#: Characters with an input of their own; others share one for their class.
ALPHABET = "abcdefghijklmnopqrstuvwxyz@.-_+%()[]{}<>/:,;=#'\"\n "
DIGIT, UPPER, LETTER, OTHER = (len(ALPHABET) + k for k in range(1, 5))
INPUTS = OTHER + 1


def _table() -> np.ndarray:
    out = np.array([UPPER if chr(c).isupper() else LETTER if chr(c).isalpha() else OTHER for c in range(1024)])
    out[48:58] = DIGIT
    for k, c in enumerate(ALPHABET):
        out[ord(c)] = k + 1
    return out


CODES = _table()


def windows(text: str, starts: np.ndarray, size: int) -> np.ndarray:
    """Input codes of the windows of ``text`` that begin at ``starts``; 0 beyond its end."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.zeros(len(points) + 2 * size, np.int64)
    codes[:len(points)] = np.where(points < 1024, CODES[np.minimum(points, 1023)], LETTER)
    return codes[starts[:, None] + np.arange(size)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return top.squeeze(axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights of both directions, of the output layer and of the tag transitions."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float = 0.3) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.w = {"in0": draw(INPUTS, 4 * hidden), "rec0": draw(hidden, 4 * hidden, scale=0.2),
                  "in1": draw(INPUTS, 4 * hidden), "rec1": draw(hidden, 4 * hidden, scale=0.2),
                  "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32),
                  "next": np.eye(tags, dtype=np.float32)}
        self.hidden = hidden

    def _read(self, x: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for windows ``x``, and what their gradient needs."""
        n, size = x.shape
        h = c = np.zeros((n, self.hidden), np.float32)
        states, kept = np.empty((n, size, self.hidden), np.float32), []
        for t in range(size) if way == 0 else range(size - 1, -1, -1):
            z = self.w[f"in{way}"][x[:, t]] + h @ self.w[f"rec{way}"]
            gates = _sigmoid(z[:, :3 * self.hidden])
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * self.hidden:])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            kept.append((t, h, before, i, f, o, g, squashed))
            h = o * squashed
            states[:, t] = h
        return states, kept

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        (a, kept0), (b, kept1) = self._read(x, 0), self._read(x, 1)
        states = np.concatenate([a, b], axis=2)
        return states @ self.w["out"] + self.w["bias"], states, [kept0, kept1]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of tags ``y`` for windows ``x``, and its gradient."""
        scores, states, kept = self._scores(x)
        n, size, tags = scores.shape
        step = self.w["next"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, size):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + step, 1)
        for t in range(size - 2, -1, -1):
            behind[:, t] = _log_sum(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        truth = np.eye(tags, dtype=np.float32)[y]
        d_scores = (np.exp(ahead + behind - total[:, None, None]) - truth) / n
        pairs = np.exp(ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        grad = {"next": (pairs.sum(axis=(0, 1)) - np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])) / n,
                "out": np.einsum("nth,ntk->hk", states, d_scores), "bias": d_scores.sum(axis=(0, 1))}
        d_states = d_scores @ self.w["out"].T
        for way in (0, 1):
            part = d_states[:, :, way * self.hidden:(way + 1) * self.hidden]
            d_in, d_rec = np.zeros_like(self.w[f"in{way}"]), np.zeros_like(self.w[f"rec{way}"])
            dh = dc = np.zeros((n, self.hidden), np.float32)
            for t, h, before, i, f, o, g, squashed in reversed(kept[way]):
                dh = dh + part[:, t]
                dc = dc + dh * o * (1 - squashed ** 2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                     dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                d_in += np.eye(INPUTS, dtype=np.float32)[x[:, t]].T @ dz
                d_rec += h.T @ dz
                dh, dc = dz @ self.w[f"rec{way}"].T, dc * f
            grad |= {f"in{way}": d_in, f"rec{way}": d_rec}
        gold = (scores * truth).sum(axis=(1, 2)) + step[y[:, :-1], y[:, 1:]].sum(axis=1)
        return float((total - gold).mean()), grad

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int, batch: int = 64, rate: float = 0.02, seed: int = 11) -> float:
        """Adam over ``rounds`` passes; returns the loss of the last batch."""
        rng, step, loss = np.random.default_rng(seed), 0, 0.0
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for turn in range(rounds):
            order = rng.permutation(len(x))
            for start in range(0, len(x), batch):
                rows, step = order[start:start + batch], step + 1
                loss, grad = self.gradient(x[rows], y[rows])
                for k, g in grad.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.w[k] = (self.w[k] - rate * (1 - turn / rounds) * (mean[k] / (1 - 0.9 ** step))
                                 / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return loss

    def tags(self, x: np.ndarray) -> np.ndarray:
        """The best sequence of tags for each window."""
        scores = self._scores(x)[0]
        n, size, _ = scores.shape
        best, came = scores[:, 0], []
        for t in range(1, size):
            options = best[:, :, None] + self.w["next"]
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        out = np.empty((n, size), np.int64)
        out[:, -1] = best.argmax(axis=1)
        for t in range(size - 2, -1, -1):
            out[:, t] = came[t][np.arange(n), out[:, t + 1]]
        return out
